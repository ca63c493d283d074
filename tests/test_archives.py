"""Archives and reports that grow load by load give the same rows however the log is cut."""

from __future__ import annotations

import datetime as dt
from rechargescope.operators.recharge import recharge_facts
from rechargescope.operators.rollup import recharge_rollup
from rechargescope.plans import log_archive, report_sql, stored_rollup, stream_jobs
from rechargescope.sources.tables import TableFolder
from rechargescope.streaming import counter_archive
from tests.builders import golden_messages, messages, write_tables
from tests.compare import assert_same_rows, normalized


def test_archive_keeps_every_message_once_and_unchanged(spark, small_tables, scratch, monkeypatch):
    raw, root = TableFolder(spark, small_tables).raw_messages(), f"{scratch}/archive"
    whole = normalized(raw.distinct().collect())
    log_archive.archive_messages(raw.where("kafka_ts < '2025-11-07'"), root)
    # A load that stops once its files are written, before it has saved its positions.
    with monkeypatch.context() as patched:
        patched.setattr(log_archive, "_finish", lambda spark, root, latest: latest if latest is not None else 0)
        log_archive.archive_messages(raw.where("kafka_ts < '2025-11-11' and kafka_partition < 2"), root)
    for _ in range(2):
        log_archive.archive_messages(raw, root)
        archived = log_archive.archived_messages(spark, root)
        assert normalized(archived.select(*raw.columns).collect()) == whole
    assert_same_rows(log_archive.manifest(archived), report_sql.LOG_ARCHIVE_SQL, small_tables)
    day = raw.where("to_date(kafka_ts) = '2025-11-09'").distinct()
    assert normalized(log_archive.replay_day(spark, root, "2025-11-09").collect()) == normalized(day.collect())


def test_manifest_counts_gaps_between_stretches(spark):
    """Made-up offsets far apart, on two days that take turns."""
    offsets = [5, 6, 99_999, 100_000, 350_000, 350_002]
    rows = [(dt.date(2017, 4, 12 + i % 2), "t", 0, offset, 1) for i, offset in enumerate(offsets)]
    archived = spark.createDataFrame(rows, "arrival_day date, topic string, kafka_partition int, kafka_offset long, value_bytes long")
    got = {r["arrival_day"].day: (r["messages"], r["missing_offsets"]) for r in log_archive.manifest(archived).collect()}
    assert got == {12: (3, 99_992 + 249_999), 13: (3, 1)}


def test_counters_are_archived_in_whatever_order_messages_come(spark, small_tables, scratch, monkeypatch):
    log = spark.read.parquet(f"{small_tables}/notify_log.parquet")
    for part in ("kafka_ts >= '2025-11-12'", "kafka_ts < '2025-11-08'", "kafka_ts >= '2025-11-07' and kafka_ts < '2025-11-12'"):
        log.where(part).coalesce(1).write.mode("append").parquet(f"{scratch}/notify_log.parquet")
    replayed, store_ranges = [], counter_archive.store_ranges

    def crash_once(*args):
        if args[-1] == 1 and not replayed:
            replayed.append(args[-1])
            raise RuntimeError("stopped before the batch was committed")
        store_ranges(*args)

    monkeypatch.setattr(counter_archive, "store_ranges", crash_once)
    try:
        stream_jobs.counter_archive(spark, scratch, f"{scratch}/run", files_per_trigger=1)
    except Exception:
        assert replayed
    got = stream_jobs.counter_archive(spark, scratch, f"{scratch}/run", files_per_trigger=1)
    assert replayed
    assert_same_rows(got, report_sql.COUNTER_ARCHIVE_SQL, small_tables)


def test_reports_are_the_same_wherever_refreshes_are_cut(spark, small_tables, scratch):
    cuts = ["2025-11-03", "2025-11-10", "2025-11-10", "2025-11-15"]
    for until in (cuts, []):  # the second run finds nothing new
        got = stored_rollup.report_refresh(spark, small_tables, f"{scratch}/store", until)
        assert_same_rows(got, report_sql.REPORT_REFRESH_SQL, small_tables)


def test_reports_of_an_empty_log(spark, scratch):
    folder = write_tables(spark, f"{scratch}/tables", golden_messages(spark).limit(0))
    assert stored_rollup.report_refresh(spark, folder).isEmpty()
    assert log_archive.log_archive(spark, folder).isEmpty()
