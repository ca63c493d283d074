"""Physical plans: no Python in transforms, pruned scans, hash-based dedupe, broadcast dimension."""

from __future__ import annotations

from rechargescope.plans import batch, report_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_transforms(spark, small_tables):
    for job in (batch.daily_kpis, batch.rejected_records, report_jobs.counter_sync, report_jobs.live_counters,
                report_jobs.trailing_minutes, report_jobs.duplicate_requests):
        text = plan(job(spark, small_tables))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, small_tables):
    text = plan(batch.daily_overview(spark, small_tables))
    assert "msg_key" not in text.split("ReadSchema")[1].split("\n")[0]


def test_copies_are_dropped_by_hash_aggregate(spark, small_tables):
    text = plan(batch.daily_overview(spark, small_tables))
    assert "SortAggregate" not in text


def test_dimension_join_is_broadcast(spark, small_tables):
    df = batch.daily_province_overview(spark, small_tables)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final or "BroadcastExchange" in final


def test_top_k_limits_rows_before_the_shuffle(spark, small_tables):
    text = plan(report_jobs.latency_outliers(spark, small_tables))
    assert "WindowGroupLimit" in text
