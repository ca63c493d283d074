"""Which messages earlier micro-batches have processed, as ranges of offsets.

Copies of a message can arrive in any later batch, and partitions can trail
each other by days.  A batch therefore drops the offsets that earlier batches
hold and no others.  Offsets are consecutive within a partition, so their ranges
merge into a row or a few for each, however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rechargescope.streaming.changelog import read_batches, write_batch

RANGES_SCHEMA = "topic string, kafka_partition int, first_offset long, next_offset long, updated_at timestamp"
PARTITION = ["topic", "kafka_partition"]
#: Offsets of one partition that a task merges at a time.
STRETCH = 1_000_000


def ranges_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Offset ranges that the batches before ``batch_id`` have processed. A replayed batch never sees its own."""
    return read_batches(spark, f"{path}/batch_id={batch_id - 1}", RANGES_SCHEMA).drop("updated_at")


def latest_load(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Number of the latest load that has stored its ranges, of all or of those before one. Loads may skip numbers."""
    stored = read_batches(spark, path, f"{RANGES_SCHEMA}, batch_id long")
    earlier = stored if before is None else stored.where(F.col("batch_id") < before)
    return earlier.agg(F.max("batch_id")).first()[0]


def ranges_of_loads(spark: SparkSession, path: str, latest: int | None) -> DataFrame:
    """Offset ranges that all loads up to ``latest`` have processed; none for None."""
    return ranges_before(spark, path, -1 if latest is None else latest + 1)


def unread(batch: DataFrame, done: DataFrame) -> DataFrame:
    """The batch's messages that lie in none of the processed ranges."""
    inside = (batch["kafka_offset"] >= done["first_offset"]) & (batch["kafka_offset"] < done["next_offset"])
    same = (batch["topic"] == done["topic"]) & (batch["kafka_partition"] == done["kafka_partition"])
    return batch.join(done, same & inside, "left_anti")


def merged(ranges: DataFrame, groups: list[str]) -> DataFrame:
    """Ranges that touch or overlap within a group, as one."""
    order = Window.partitionBy(*groups).orderBy("first_offset", "next_offset")
    reached = F.max("next_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = ranges.withColumn("opens", F.when(F.col("first_offset") <= reached, 0).otherwise(1))
    return opened.withColumn("island", F.sum("opens").over(order)).groupBy(*groups, "island").agg(
        F.min("first_offset").alias("first_offset"), F.max("next_offset").alias("next_offset")).drop("island")


def store_ranges(batch: DataFrame, done: DataFrame, path: str, batch_id: int) -> None:
    """Store the ranges of all batches up to this one: those before, merged with the batch's own offsets.

    Offsets are merged in stretches first, so that no task gets all offsets of a partition.
    """
    own = batch.select(*PARTITION, F.col("kafka_offset").alias("first_offset"), (F.col("kafka_offset") + 1).alias("next_offset"),
                       F.floor(F.col("kafka_offset") / STRETCH).alias("stretch")).distinct()
    parts = merged(own, [*PARTITION, "stretch"]).drop("stretch").unionByName(done)
    write_batch(merged(parts, PARTITION), path, batch_id)


def next_offsets(spark: SparkSession, path: str) -> DataFrame:
    """topic, kafka_partition and next_offset after all stored batches."""
    stored = read_batches(spark, path, f"{RANGES_SCHEMA}, batch_id long")
    return stored.groupBy(*PARTITION).agg(F.max("next_offset").alias("next_offset"))
