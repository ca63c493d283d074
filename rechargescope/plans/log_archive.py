"""An archive of every raw message, kept by day of arrival after the broker has dropped it.

Archived files are never replaced, since the broker may no longer have their
messages.  A load that stops halfway leaves whole files behind; the next load
counts their messages as archived and adds the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rechargescope.session import configure, run_dir
from rechargescope.sources.tables import TableFolder
from rechargescope.streaming.changelog import read_batches
from rechargescope.streaming.positions import PARTITION, latest_load, ranges_of_loads, store_ranges, unread

ARCHIVE = ("topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_key string, value string, "
           "value_bytes long, arrival_day date, load long")
MESSAGE = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value"]
#: Messages of a partition that one task stores, and whose gaps one task counts.
STRETCH = 100_000


def _stretch() -> Column:
    return F.floor(F.col("kafka_offset") / STRETCH)


def archived_messages(spark: SparkSession, root: str) -> DataFrame:
    """All archived messages, each once, with their value's size, day of arrival and load."""
    return read_batches(spark, f"{root}/messages", ARCHIVE)


def replay_day(spark: SparkSession, root: str, day: str) -> DataFrame:
    """The messages that arrived on a day (yyyy-MM-dd), as they were delivered. Only that day's files are read."""
    return read_batches(spark, f"{root}/messages", ARCHIVE, f"arrival_day={day}").select(*MESSAGE)


def _finish(spark: SparkSession, root: str, latest: int | None) -> int | None:
    """Record the positions of stored messages whose load has not done so; return the latest load."""
    stored = archived_messages(spark, root).where(F.col("load") > (-1 if latest is None else latest))
    load = stored.agg(F.max("load")).first()[0]
    if load is None:
        return latest
    store_ranges(stored, ranges_of_loads(spark, f"{root}/positions", latest), f"{root}/positions", load)
    return load


def archive_messages(messages: DataFrame, root: str) -> None:
    """Add the messages that the archive below ``root`` lacks, unchanged and each once.

    One shuffle removes copies and lays out neighbouring messages in one file.
    """
    spark = messages.sparkSession
    latest = _finish(spark, root, latest_load(spark, f"{root}/positions"))
    new = unread(messages.select(*MESSAGE), ranges_of_loads(spark, f"{root}/positions", latest))
    size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")
    rows = new.withColumn("arrival_day", F.to_date("kafka_ts")).withColumn("stretch", _stretch())
    rows = rows.repartition("arrival_day", *PARTITION, "stretch").distinct().drop("stretch")
    rows.withColumn("value_bytes", size).withColumn("load", F.lit(0 if latest is None else latest + 1).cast("long")).write.mode(
        "append").partitionBy("arrival_day", "load").parquet(f"{root}/messages")
    _finish(spark, root, latest)


def manifest(archived: DataFrame) -> DataFrame:
    """Per day of arrival, topic and partition: messages, first and last offset, bytes, and offsets missing before its messages.

    Gaps are counted within stretches of offsets first and between stretches
    afterwards, so no task gets all messages of a partition.
    """
    before = F.lag("kafka_offset").over(Window.partitionBy(*PARTITION, "stretch").orderBy("kafka_offset"))
    rows = archived.select("arrival_day", *PARTITION, "kafka_offset", "value_bytes", _stretch().alias("stretch")).withColumn("before", before)
    parts = rows.groupBy("arrival_day", *PARTITION, "stretch").agg(
        F.count("*").alias("messages"), F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
        F.sum("value_bytes").alias("value_bytes"), F.sum(F.coalesce(F.col("kafka_offset") - F.col("before") - 1, F.lit(0))).alias("missing"),
        F.min(F.when(F.col("before").isNull(), F.col("kafka_offset"))).alias("opens"))
    reached = F.max("last_offset").over(Window.partitionBy(*PARTITION).orderBy("stretch").rangeBetween(Window.unboundedPreceding, -1))
    missing = F.col("missing") + F.coalesce(F.col("opens") - reached - 1, F.lit(0))
    return parts.withColumn("missing", missing).groupBy("arrival_day", *PARTITION).agg(
        F.sum("messages").alias("messages"), F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.sum("value_bytes").alias("value_bytes"), F.sum("missing").alias("missing_offsets"))


def log_archive(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Archive the whole log below ``root``, a fresh folder by default; return the archive's manifest."""
    configure(spark)
    root = root or run_dir(spark, "log_archive")
    archive_messages(TableFolder(spark, folder).raw_messages(), root)
    return manifest(archived_messages(spark, root))
