"""Idempotent per-batch tables: each micro-batch replaces its own partition of a Parquet table.

A batch that is replayed after a crash has the same id and the same input, so
writing it again replaces its rows instead of adding to them.  Readers sum the
batches' deltas or take the latest row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows under ``batch_id``, replacing any earlier attempt of that batch."""
    df.withColumn("updated_at", F.current_timestamp()).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def write_batch_by_day(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows below their ``day`` and then ``batch_id``, so that readers of a few days open no others.

    A replayed batch has rows of the same days and replaces each of them.
    """
    rows = df.withColumn("updated_at", F.current_timestamp()).withColumn("batch_id", F.lit(batch_id))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str, part: str = "") -> DataFrame:
    """All stored rows of a per-batch table; a table that no batch has written yet reads as empty.

    ``schema`` is a DDL string that includes ``batch_id``.  ``part`` is a
    pattern of folders below the table: only those are listed and read.
    """
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/{part}" if part else path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_per_key(changes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The row of the highest ``batch_id`` per key: the current state of an update-mode changelog."""
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_latest")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])
