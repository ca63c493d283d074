"""Consumer read positions: where a group resumes, how far behind it is, and commits.

Positions are one row per (topic, group, partition), so every table here is
tiny; only the per-partition offset ranges are aggregated from the log, with
partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_GROUP = "topup-monitor"


def partition_ranges(messages: DataFrame) -> DataFrame:
    """Per (topic, kafka_partition): earliest retained offset and the end (last + 1)."""
    return messages.groupBy("topic", "kafka_partition").agg(
        F.min("kafka_offset").alias("earliest"),
        (F.max("kafka_offset") + 1).alias("latest_end"),
    )


def _start(saved: str, earliest: str):
    return F.when(F.col(saved).isNull(), F.col(earliest)).otherwise(F.greatest(F.col(saved), F.col(earliest)))


def restart_positions(messages: DataFrame, offsets: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Where ``group`` resumes per partition: its saved offset raised to the earliest retained one."""
    saved = offsets.where(F.col("groupid") == F.lit(group)).select(
        "topic", F.col("partitions").alias("kafka_partition"), F.col("offset").alias("saved")
    )
    ranges = partition_ranges(messages)
    return ranges.join(saved, ["topic", "kafka_partition"], "left").select(
        "topic", "kafka_partition", "saved", "earliest", "latest_end", _start("saved", "earliest").alias("start")
    )


def consumer_lag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per group and partition: distinct logged offsets at or above where the group resumes.

    The output is every saved group against every logged partition: each
    partition row is expanded by the set of group names (a scalar subquery
    bounded by the number of consumer groups).  The log side is reduced to
    distinct offsets (copies removed) and joined to the small start table on
    (topic, partition) with a range condition.
    """
    distinct_offsets = messages.select("topic", "kafka_partition", "kafka_offset").distinct()
    group_names = offsets.select(F.array_sort(F.collect_set("groupid"))).scalar()
    ranges = partition_ranges(distinct_offsets).withColumn("groupid", F.explode(group_names))
    saved = offsets.select(
        "groupid", "topic", F.col("partitions").alias("kafka_partition"), F.col("offset").alias("saved")
    )
    starts = (
        ranges.join(saved, ["groupid", "topic", "kafka_partition"], "left")
        .select("groupid", "topic", "kafka_partition", _start("saved", "earliest").alias("start"))
    )
    pending = (
        distinct_offsets.join(starts, ["topic", "kafka_partition"])
        .where(F.col("kafka_offset") >= F.col("start"))
        .groupBy("groupid", "topic", "kafka_partition")
        .agg(F.count(F.lit(1)).alias("pending"))
    )
    return starts.join(pending, ["groupid", "topic", "kafka_partition"], "left").select(
        "groupid", "topic", "kafka_partition", "start", F.coalesce("pending", F.lit(0).cast("long")).alias("pending")
    )


def processed_positions(messages: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Positions after processing every logged message: last offset + 1 per partition."""
    return partition_ranges(messages).select(
        "topic",
        F.lit(group).alias("groupid"),
        F.col("kafka_partition").alias("partitions"),
        F.col("latest_end").alias("offset"),
    )


def upsert_positions(offsets: DataFrame, new_positions: DataFrame) -> DataFrame:
    """Replace rows with the same (topic, groupid, partitions), insert the rest, keep all others.

    One aggregation over both tables: per key, a new position wins over a
    saved one, so each input is read once and the output has one row per key.
    """
    keys = ["topic", "groupid", "partitions"]
    rows = offsets.select(*keys, "offset", F.lit(0).alias("is_new")).unionByName(
        new_positions.select(*keys, "offset", F.lit(1).alias("is_new"))
    )
    winner = F.max_by(F.col("offset"), F.struct("is_new", "offset")).alias("offset")
    return rows.groupBy(*keys).agg(winner)
