"""Streaming and backfill jobs over a folder of the monitor's tables.

The log table stands for the retained messages of the topics and is read as a
file stream (``sources.messages.read_archive_stream``); a deployment points
the same jobs at ``sources.messages.read_topic``.  Each job runs on its
2-second trigger until the available input is processed, stops, writes its
stores below a fresh folder under the session's ``spark.checkpoint.dir`` and
returns the stored result as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargescope.operators.parse import distinct_messages
from rechargescope.operators.positions import DEFAULT_GROUP, processed_positions, restart_positions, upsert_positions
from rechargescope.operators.recharge import ROLLUP_INPUT, facts_of, rejects_of
from rechargescope.operators.rollup import recharge_rollup, regroup
from rechargescope.schema import ROLLUP_COLUMNS
from rechargescope.session import configure, lasting_dir, run_dir, stored
from rechargescope.sources.counter_store import CounterTable
from rechargescope.sources.messages import read_archive_stream
from rechargescope.sources.tables import TableFolder
from rechargescope.streaming import monitor, positions, totals
from rechargescope.streaming.counter_archive import archived_counters, start_counter_archive
from rechargescope.streaming.positions import ranges_of_loads, store_ranges, unread

LOG_FILE = "notify_log.parquet"
FILES_PER_TRIGGER = 1000


def _log_stream(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The log as a file stream, whether it is one Parquet file or a folder of them."""
    configure(spark)
    path = TableFolder(spark, folder).path("notify_log")
    some_file = spark.read.parquet(path).select("_metadata.file_path").first()
    if some_file is None or some_file[0].rstrip("/").endswith(f"/{LOG_FILE}"):
        return read_archive_stream(spark, folder, LOG_FILE, files_per_trigger)
    return read_archive_stream(spark, path, max_files_per_trigger=files_per_trigger)


def run_to_end(query) -> None:
    """Let a running query process everything available, then stop it (raises if it failed)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def run_monitor(spark: SparkSession, folder: str, job: str, export_counters: bool = False,
                files_per_trigger: int = FILES_PER_TRIGGER, totals: Sequence[monitor.BatchTotals] = (),
                base: str | None = None) -> monitor.MonitorStore:
    """Run the monitor on its 2-second trigger over the whole log; return where it stored its tables.

    They lie below ``base``, a fresh folder by default.  A monitor that has run there before goes on.
    """
    base = base or run_dir(spark, job)
    store = monitor.MonitorStore(f"{base}/store")
    query = monitor.start_monitor(
        _log_stream(spark, folder, files_per_trigger), store, f"{base}/checkpoint", trigger=monitor.DEFAULT_TRIGGER,
        export_counters=export_counters, totals=totals,
    )
    run_to_end(query)
    return store


def monitor_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute, per-province totals kept by the streaming monitor."""
    return monitor.stored_rollup(spark, run_monitor(spark, folder, "monitor_stream"))


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages appended per micro-batch by the streaming monitor."""
    return monitor.stored_quarantine(spark, run_monitor(spark, folder, "stream_quarantine"))


def stream_counter_export(spark: SparkSession, folder: str) -> DataFrame:
    """Counter rows written by the monitor's per-batch export, latest value per (key, field)."""
    store = run_monitor(spark, folder, "stream_counter_export", export_counters=True)
    return CounterTable(spark, store.counters).current().select("key", "field", "value")


def monitor_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Next offset per (topic, partition) that the monitor has recorded after its stored batches."""
    return monitor.stored_positions(spark, run_monitor(spark, folder, "monitor_positions"))


def resume_monitor(spark: SparkSession, folder: str, group: str = DEFAULT_GROUP, base: str | None = None,
                   files_per_trigger: int = FILES_PER_TRIGGER) -> monitor.MonitorStore:
    """Go on where the consumer group stopped: read each partition from its saved position and add to the dumped counters.

    Its new positions are below ``base`` with the other tables, written after each batch's results.
    """
    configure(spark)
    tables, base = TableFolder(spark, folder), base or run_dir(spark, "monitor_resume")
    starts = restart_positions(tables.notify_log(), tables.stream_offset(), group)
    monitor.seed_store(monitor.MonitorStore(f"{base}/store"), starts, tables.counter_dump())
    return run_monitor(spark, folder, "monitor_resume", export_counters=True, files_per_trigger=files_per_trigger, base=base)


def monitor_resume(spark: SparkSession, folder: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """The whole counter store after a restarted monitor has added the group's unread messages to it."""
    store = resume_monitor(spark, folder, group)
    return CounterTable(spark, store.counters).current().select("key", "field", "value")


def saved_positions(spark: SparkSession, folder: str, store: monitor.MonitorStore, group: str = DEFAULT_GROUP) -> DataFrame:
    """The table of all groups' positions after the monitor's stored batches."""
    own = monitor.stored_positions(spark, store).select(
        "topic", F.lit(group).alias("groupid"), F.col("kafka_partition").alias("partitions"), F.col("next_offset").alias("offset"))
    return upsert_positions(TableFolder(spark, folder).stream_offset(), own)


def _totals(spark: SparkSession, folder: str, job: str, duration: str, slide: str | None = None,
            by_province: bool = False, measures: Sequence[str] = tuple(totals.MEASURES)) -> DataFrame:
    """Current totals of windows that every batch has brought up to date."""
    base = run_dir(spark, job)
    running = totals.WindowTotals(f"{base}/windows", duration, slide, by_province, tuple(measures))
    run_monitor(spark, folder, job, totals=[running], base=base)
    return running.current(spark)


def stream_totals_minute(spark: SparkSession, folder: str) -> DataFrame:
    return _totals(spark, folder, "stream_totals_minute", "1 minute")


def stream_totals_hour_province(spark: SparkSession, folder: str) -> DataFrame:
    return _totals(spark, folder, "stream_totals_hour_province", "1 hour", by_province=True)


def stream_totals_day(spark: SparkSession, folder: str) -> DataFrame:
    return _totals(spark, folder, "stream_totals_day", "1 day")


def stream_totals_watermarked(spark: SparkSession, folder: str, delay: str = "10 minutes") -> DataFrame:
    """Minute totals with an event-time watermark: rows later than ``delay`` are dropped."""
    base = run_dir(spark, "stream_totals_watermarked")
    run_to_end(totals.start_watermarked_totals(_log_stream(spark, folder), f"{base}/out", f"{base}/checkpoint", "1 minute", delay))
    return totals.watermarked_totals(spark, f"{base}/out")


def sliding_ten_minute_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _totals(
        spark, folder, "sliding_ten_minute_totals", "10 minutes", "1 minute", measures=("total", "succ", "money")
    )


def counter_archive(spark: SparkSession, folder: str, base: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Last values of the counters that expired while the log streamed in.

    The archive lies below ``base``, a fresh folder by default.  A run that finds one there goes on with it.
    """
    base = base or run_dir(spark, "counter_archive")
    run_to_end(start_counter_archive(_log_stream(spark, folder, files_per_trigger), f"{base}/store", f"{base}/checkpoint"))
    return archived_counters(spark, f"{base}/store")


# --- batch backfill ------------------------------------------------------------------


def backfill(messages: DataFrame, root: str, load: int = 0, group: str = DEFAULT_GROUP) -> DataFrame:
    """Store the messages' rollup by day and their rejects below ``root``; return the positions to commit.

    Every load has its own part of both tables, so running it again replaces
    what it stored and touches no other.  A later load (1, 2, ...) adds only
    messages that the loads before it have not seen, stragglers of old days
    included.  A load with later ones cannot run again, since it would take
    messages that these have counted.  When the positions are returned, all
    results are stored.
    """
    spark = messages.sparkSession
    if (latest_load(spark, root) or 0) > load:
        raise ValueError(f"load {load} has a later load and cannot run again")
    done = ranges_of_loads(spark, f"{root}/positions", positions.latest_load(spark, f"{root}/positions", load))
    outcomes = stored(monitor.classified_messages(unread(messages, done)), "classified_messages")
    facts = distinct_messages(facts_of(outcomes, ["kafka_ts"]).select(*ROLLUP_INPUT, "kafka_ts"))
    rollup = recharge_rollup(facts, F.max("kafka_ts").alias("updated_at"))
    rollup.write.mode("overwrite").partitionBy("day").parquet(f"{root}/rollup/load={load}")
    distinct_messages(rejects_of(outcomes)).write.mode("overwrite").parquet(f"{root}/quarantine/load={load}")
    store_ranges(outcomes, done, f"{root}/positions", load)
    return processed_positions(messages, group)


def latest_load(spark: SparkSession, root: str) -> int | None:
    """Number of the latest finished load below ``root``."""
    return positions.latest_load(spark, f"{root}/positions")


BACKFILL_ROLLUP_SCHEMA = (
    "hour string, minute string, province_code string, total long, succ long, money decimal(28,2), "
    "timer long, updated_at timestamp, load int, day string"
)


def backfill_rows(spark: SparkSession, root: str) -> DataFrame:
    """What each load below ``root`` added to each minute and province, and when its last message arrived."""
    return spark.read.schema(BACKFILL_ROLLUP_SCHEMA).parquet(f"{root}/rollup")


def stored_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The rollup of all loads below ``root``."""
    return regroup(backfill_rows(spark, root), ["day", "hour", "minute", "province_code"]).select(*ROLLUP_COLUMNS)


def monitor_batch_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the whole log into the day-partitioned rollup and the quarantine table. A rerun replaces both."""
    root = lasting_dir(spark, "monitor_batch_backfill", folder)
    backfill(TableFolder(spark, folder).notify_log(), root)
    return stored_backfill(spark, root)
