"""Publishing lines as keyless broker messages, to Kafka or to a message archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_messages(lines: DataFrame, topic: str) -> DataFrame:
    """Lines as messages of ``topic``: null key, value unchanged."""
    return lines.select(
        F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"), F.col("value").cast("string")
    )


def publish_log(lines: DataFrame, brokers: str, topic: str) -> None:
    """Publish every line unchanged as one keyless message with Spark's Kafka sink."""
    (
        as_messages(lines, topic)
        .select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .save()
    )


def publish_to_archive(lines: DataFrame, path: str, topic: str) -> None:
    """Append the same keyless messages to a Parquet message archive (offline stand-in for a topic)."""
    as_messages(lines, topic).write.mode("append").parquet(path)


def read_archive(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    archived = spark.read.parquet(path)
    return archived.where(F.col("topic") == topic) if topic else archived
