"""Every job with a reference SQL statement equals it on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from rechargescope.plans import batch, batch_sql, log_archive, report_jobs, report_sql, stored_rollup, stream_jobs
from tests.compare import assert_same_rows

CASES = [
    (batch.parse_log, batch_sql.PARSE_LOG_SQL),
    (batch.filter_recharge, batch_sql.FILTER_RECHARGE_SQL),
    (batch.recharge_facts, batch_sql.RECHARGE_FACTS_SQL),
    (batch.rejected_records, batch_sql.REJECTED_RECORDS_SQL),
    (batch.recharge_rollup, batch_sql.RECHARGE_ROLLUP_SQL),
    (batch.daily_overview, batch_sql.DAILY_OVERVIEW_SQL),
    (batch.daily_kpis, batch_sql.DAILY_KPIS_SQL),
    (batch.hourly_stats, batch_sql.HOURLY_STATS_SQL),
    (batch.hourly_overview, batch_sql.HOURLY_OVERVIEW_SQL),
    (batch.minute_stats, batch_sql.MINUTE_STATS_SQL),
    (batch.minute_outcomes, batch_sql.MINUTE_OUTCOMES_SQL),
    (batch.province_success, batch_sql.PROVINCE_SUCCESS_SQL),
    (batch.province_success_hourly, batch_sql.PROVINCE_SUCCESS_HOURLY_SQL),
    (batch.province_failures, batch_sql.PROVINCE_FAILURES_SQL),
    (batch.province_failures_hourly, batch_sql.PROVINCE_FAILURES_HOURLY_SQL),
    (batch.daily_province_overview, batch_sql.DAILY_PROVINCE_OVERVIEW_SQL),
    (batch.hourly_province_overview, batch_sql.HOURLY_PROVINCE_OVERVIEW_SQL),
    (report_jobs.failure_rate_alerts, report_sql.FAILURE_RATE_ALERTS_SQL),
    (report_jobs.daily_kpi_trend, report_sql.DAILY_KPI_TREND_SQL),
    (report_jobs.peak_minute_daily, report_sql.PEAK_MINUTE_DAILY_SQL),
    (report_jobs.counter_sync, report_sql.COUNTER_SYNC_SQL),
    (report_jobs.counter_merge, report_sql.COUNTER_MERGE_SQL),
    (report_jobs.province_map_job, report_sql.PROVINCE_MAP_JOB_SQL),
    (report_jobs.minute_chart_job, report_sql.MINUTE_CHART_JOB_SQL),
    (report_jobs.restart_positions, report_sql.RESTART_POSITIONS_SQL),
    (report_jobs.consumer_lag, report_sql.CONSUMER_LAG_SQL),
    (report_jobs.commit_positions, report_sql.COMMIT_POSITIONS_SQL),
    (report_jobs.report_request_validation, report_sql.REPORT_REQUEST_VALIDATION_SQL),
    (report_jobs.read_topic, report_sql.READ_TOPIC_SQL),
    (report_jobs.reject_summary, report_sql.REJECT_SUMMARY_SQL),
    (report_jobs.input_reconciliation, report_sql.INPUT_RECONCILIATION_SQL),
    (report_jobs.duplicate_requests, report_sql.DUPLICATE_REQUESTS_SQL),
    (report_jobs.province_report, report_sql.PROVINCE_REPORT_SQL),
    (report_jobs.province_bands, report_sql.PROVINCE_BANDS_SQL),
    (report_jobs.day_minute_series, report_sql.DAY_MINUTE_SERIES_SQL),
    (report_jobs.trailing_minutes, report_sql.TRAILING_MINUTES_SQL),
    (report_jobs.counter_lookup, report_sql.COUNTER_LOOKUP_SQL),
    (report_jobs.top_provinces_daily, report_sql.TOP_PROVINCES_DAILY_SQL),
    (report_jobs.failure_code_breakdown, report_sql.FAILURE_CODE_BREAKDOWN_SQL),
    (report_jobs.latency_outliers, report_sql.LATENCY_OUTLIERS_SQL),
    (report_jobs.live_counters, report_sql.LIVE_COUNTERS_SQL),
    (report_jobs.late_arrivals, report_sql.LATE_ARRIVALS_SQL),
    (report_jobs.arrival_throughput, report_sql.ARRIVAL_THROUGHPUT_SQL),
    (report_jobs.province_settlement, report_sql.PROVINCE_SETTLEMENT_SQL),
    (report_jobs.province_volume_drops, report_sql.PROVINCE_VOLUME_DROPS_SQL),
    (report_jobs.province_outages, report_sql.PROVINCE_OUTAGES_SQL),
    (stored_rollup.report_refresh, report_sql.REPORT_REFRESH_SQL),
    (stream_jobs.counter_archive, report_sql.COUNTER_ARCHIVE_SQL),
    (log_archive.log_archive, report_sql.LOG_ARCHIVE_SQL),
    (stream_jobs.monitor_batch_backfill, batch_sql.RECHARGE_ROLLUP_SQL),
]

STREAM_CASES = [
    (stream_jobs.monitor_stream, batch_sql.RECHARGE_ROLLUP_SQL),
    (stream_jobs.stream_quarantine, batch_sql.REJECTED_RECORDS_SQL),
    (stream_jobs.stream_counter_export, report_sql.COUNTER_SYNC_SQL),
    (stream_jobs.stream_totals_minute, report_sql.STREAM_TOTALS_MINUTE_SQL),
    (stream_jobs.stream_totals_hour_province, report_sql.STREAM_TOTALS_HOUR_PROVINCE_SQL),
    (stream_jobs.stream_totals_day, report_sql.STREAM_TOTALS_DAY_SQL),
    (stream_jobs.sliding_ten_minute_totals, report_sql.SLIDING_TEN_MINUTE_TOTALS_SQL),
]


def _id(case):
    return case[0].__name__


@pytest.mark.parametrize("case", CASES, ids=_id)
def test_matches_reference_sql(spark, small_tables, case):
    job, sql = case
    assert_same_rows(job(spark, small_tables), sql, small_tables)


@pytest.mark.parametrize("case", CASES, ids=_id)
def test_matches_reference_sql_on_odd_rows(spark, data_root, case):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale folders")
    job, sql = case
    assert_same_rows(job(spark, odd), sql, odd)


@pytest.mark.parametrize("case", STREAM_CASES, ids=_id)
def test_stream_jobs_equal_batch_sql(spark, small_tables, case):
    job, sql = case
    assert_same_rows(job(spark, small_tables), sql, small_tables)
