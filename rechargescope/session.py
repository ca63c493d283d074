"""Session helpers: settings the library relies on, join guards and work folders."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the library's results depend on or that its plans are tuned for.
RECOMMENDED_CONF = {
    # Log times are wall-clock without a zone; UTC keeps them unshifted.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state (the copy filter, window totals) kept in RocksDB off the JVM heap,
    # with changelog checkpoints so each micro-batch uploads only what changed.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A dimension is broadcast only after a row count proves it is this small.
BROADCAST_ROW_LIMIT = 100_000


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library relies on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the side is proven to hold at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is returned
    unchanged and the planner picks a shuffle join for it.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Streaming checkpoints and job outputs go below it, never to a machine-local
    folder.  Raises when the session names none.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints and outputs")
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/rechargescope/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, job: str, folder: str) -> str:
    """The folder in which ``job`` keeps what it makes of one tables folder, the same in every run."""
    return f"{shared_dir(spark)}/rechargescope/{job}/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def stored(rows: DataFrame, job: str) -> DataFrame:
    """Write rows once to the cluster's shared folder and read them back from there.

    Later steps then neither compute them again nor lose them with an executor.
    """
    path = run_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
