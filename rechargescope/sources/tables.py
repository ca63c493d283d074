"""A folder of Parquet tables, one ``<name>.parquet`` per table.

The monitor's inputs are kept as such a folder: ``notify_log`` (messages as
read from the broker), ``province_names``, ``stream_offset`` (saved read
positions), ``counter_dump`` (counter store contents) and ``report_requests``
(dashboard requests).  Reads project only the needed columns so Parquet
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargescope.functions.timecodes import wall_clock
from rechargescope.session import configure


class TableFolder:
    """Reader for the monitor's tables below one folder. It sets the session to UTC, in which log times are kept."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def notify_log(self) -> DataFrame:
        """Messages as delivered: one row per delivery, copies included.

        ``kafka_ts`` becomes a session timestamp (wall-clock in UTC); the
        message key is dropped, since the monitor never uses it.
        """
        log = self.table("notify_log")
        return log.select(
            "topic", "kafka_partition", "kafka_offset", wall_clock(log["kafka_ts"]).alias("kafka_ts"), "value"
        )

    def raw_messages(self) -> DataFrame:
        """Messages as delivered, with their keys."""
        return self.table("notify_log").select(
            "topic", "kafka_partition", "kafka_offset", wall_clock(F.col("kafka_ts")).alias("kafka_ts"), "msg_key", "value"
        )

    def province_names(self) -> DataFrame:
        return self.table("province_names").select("province_code", "name")

    def stream_offset(self) -> DataFrame:
        return self.table("stream_offset").select("topic", "groupid", "partitions", "offset")

    def counter_dump(self) -> DataFrame:
        return self.table("counter_dump").select("key", "field", "value", "ttl_s", "dumped_at")

    def report_requests(self) -> DataFrame:
        """Dashboard requests; ``requested_at`` stays zone-free server wall-clock time."""
        return self.table("report_requests").select(
            "req_id", "requested_at", "path", "md", "day", "k", "client_addr"
        )
