"""Dashboard, counter-store, position and quality jobs over a folder of the monitor's tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rechargescope.operators import analytics, counters, forecast, positions, quality, reports, served
from rechargescope.operators.recharge import recharge_facts, rejected_records
from rechargescope.plans.stored_rollup import rollup
from rechargescope.plans.stream_jobs import backfill
from rechargescope.schema import DEFAULT_TOPICS, MESSAGE_KEY
from rechargescope.session import broadcast_if_small, run_dir, stored
from rechargescope.sources.counter_store import CounterTable, export_counters
from rechargescope.sources.messages import retained_messages
from rechargescope.sources.tables import TableFolder


def _rollup(tables: TableFolder) -> DataFrame:
    return rollup(tables.spark, tables.folder)


def _names(tables: TableFolder) -> DataFrame:
    return broadcast_if_small(tables.province_names())


# --- province map and minute chart -------------------------------------------------


def province_report(spark: SparkSession, folder: str, metric: str = "succ") -> DataFrame:
    tables = TableFolder(spark, folder)
    return reports.province_report(_rollup(tables), _names(tables), metric)


def province_bands(spark: SparkSession, folder: str) -> DataFrame:
    return reports.province_bands(province_report(spark, folder, "succ"))


def report_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    routed = reports.route_requests(TableFolder(spark, folder).report_requests())
    return routed.select("req_id", "handler", "reason")


def province_map_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return reports.province_map_answers(tables.report_requests(), _rollup(tables), _names(tables))


def minute_chart_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return reports.minute_chart_answers(tables.report_requests(), _rollup(tables))


def report_as_served(spark: SparkSession, folder: str) -> DataFrame:
    """What every dashboard request was shown at its time, beside the final figure."""
    tables = TableFolder(spark, folder)
    facts = recharge_facts(tables.notify_log(), keep=["kafka_ts"], columns=[*MESSAGE_KEY, "day", "minute", "is_success"])
    return served.report_as_served(tables.report_requests(), stored(facts, "arrivals"))


def trailing_minutes(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return reports.trailing_minutes(tables.report_requests(), _rollup(tables))


def day_minute_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.day_minute_series(_rollup(TableFolder(spark, folder)))


# --- counter store -------------------------------------------------------------------


def counter_sync(spark: SparkSession, folder: str, store: str | None = None,
                 client: Callable[[], object] | None = None) -> DataFrame:
    """Write the log's totals into a counter table as absolute values that expire in 48 hours; return the table.

    ``store`` is the table's folder, a fresh one by default.  Writing again
    replaces the values.  ``client`` builds a client of a hash store, which
    then gets the same values and expiry.
    """
    table = CounterTable(spark, store or run_dir(spark, "counter_sync"))
    table.write(counters.counter_rows(_rollup(TableFolder(spark, folder))), 0)
    rows = table.current().select("key", "field", "value")
    if client:
        export_counters(rows, client)
    return rows


def counter_merge(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Add the log's increments to the dumped counter store and write the result; return it.

    Keys that the log touches expire 48 hours from now, others as in the dump.
    """
    tables = TableFolder(spark, folder)
    increments = stored(counters.counter_rows(_rollup(tables)), "counter_increments")
    table = CounterTable(spark, store or run_dir(spark, "counter_merge"))
    table.write(counters.merge_counter_store(tables.counter_dump(), increments), 0)
    return table.current().select("key", "field", "value")


def counter_lookup(spark: SparkSession, folder: str, key: str | None = None, field: str | None = None,
                   prefix: str | None = counters.DEFAULT_LOOKUP_PREFIX) -> DataFrame:
    return counters.counter_lookup(TableFolder(spark, folder).counter_dump(), key, field, prefix)


def live_counters(spark: SparkSession, folder: str, as_of: dt.datetime = counters.DEFAULT_AS_OF) -> DataFrame:
    columns = [*MESSAGE_KEY, "day", "hour", "minute", "province_code", "is_success", "fee", "duration_ms"]
    facts = recharge_facts(TableFolder(spark, folder).notify_log(), keep=["kafka_ts"], columns=columns)
    return counters.live_counters(facts, as_of)


# --- read positions ------------------------------------------------------------------


def read_topic(spark: SparkSession, folder: str, topics: list[str] | None = None) -> DataFrame:
    """Retained messages of the subscribed topics, one row per message position.

    The log folder stands for the topics' retained messages; see
    ``sources.messages.read_topic`` for the broker source with the same output.
    """
    return retained_messages(TableFolder(spark, folder).notify_log(), topics or DEFAULT_TOPICS)


def restart_positions(spark: SparkSession, folder: str, group: str = positions.DEFAULT_GROUP) -> DataFrame:
    tables = TableFolder(spark, folder)
    return positions.restart_positions(tables.notify_log(), tables.stream_offset(), group)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return positions.consumer_lag(tables.notify_log(), tables.stream_offset())


def commit_positions(spark: SparkSession, folder: str, group: str = positions.DEFAULT_GROUP) -> DataFrame:
    """Process the whole log, then save the group's positions behind it; return the table of all positions.

    The positions are written only once the log's rollup and rejects are stored.
    """
    tables = TableFolder(spark, folder)
    done = backfill(tables.notify_log(), run_dir(spark, "commit_positions"), group=group)
    return stored(positions.upsert_positions(tables.stream_offset(), done), "stream_offset")


# --- quality -------------------------------------------------------------------------


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    rejects = rejected_records(TableFolder(spark, folder).notify_log(), keep=["kafka_ts"])
    return quality.reject_summary(rejects)


def input_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.input_reconciliation(TableFolder(spark, folder).notify_log())


def duplicate_requests(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_requests(TableFolder(spark, folder).notify_log())


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    facts = recharge_facts(TableFolder(spark, folder).notify_log(), keep=["kafka_ts"], columns=[*MESSAGE_KEY, "day", "minute"])
    return quality.late_arrivals(facts)


def arrival_throughput(spark: SparkSession, folder: str) -> DataFrame:
    return quality.arrival_throughput(TableFolder(spark, folder).notify_log())


def failure_code_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    facts = recharge_facts(
        TableFolder(spark, folder).notify_log(), keep=["bussinessRst"], columns=[*MESSAGE_KEY, "day", "is_success"]
    )
    return quality.failure_code_breakdown(facts)


# --- analytics -----------------------------------------------------------------------


def latency_quantiles_hourly(spark: SparkSession, folder: str) -> DataFrame:
    columns = [*MESSAGE_KEY, "hour", "is_success", "duration_ms"]
    facts = recharge_facts(TableFolder(spark, folder).notify_log(), columns=columns)
    return analytics.latency_quantiles(facts, ["hour"], {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def province_latency_quantiles_daily(spark: SparkSession, folder: str) -> DataFrame:
    columns = [*MESSAGE_KEY, "day", "province_code", "is_success", "duration_ms"]
    facts = recharge_facts(TableFolder(spark, folder).notify_log(), columns=columns)
    return analytics.latency_quantiles(facts, ["day", "province_code"], {"p50": 0.5, "p95": 0.95})


def distinct_requests_daily_approx(spark: SparkSession, folder: str) -> DataFrame:
    columns = [*MESSAGE_KEY, "day", "request_id"]
    return analytics.distinct_requests_daily(recharge_facts(TableFolder(spark, folder).notify_log(), columns=columns))


def failure_rate_alerts(spark: SparkSession, folder: str, min_orders: int = 20, threshold: float = 0.5) -> DataFrame:
    return analytics.failure_rate_alerts(_rollup(TableFolder(spark, folder)), min_orders, threshold)


def daily_kpi_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_kpi_trend(_rollup(TableFolder(spark, folder)))


def peak_minute_daily(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.peak_minute_daily(_rollup(TableFolder(spark, folder)))


def top_provinces_daily(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return analytics.top_provinces_daily(_rollup(tables), _names(tables))


def latency_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.latency_outliers(recharge_facts(TableFolder(spark, folder).notify_log()))


def hourly_volume_forecast(spark: SparkSession, folder: str, train_until: str | None = None) -> DataFrame:
    """Next-day hourly orders per province from the weekly and daily pattern of the log."""
    return forecast.hourly_volume_forecast(_rollup(TableFolder(spark, folder)), train_until)


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Each past day's hourly forecast, made from the days before it, beside the orders that came."""
    return forecast.forecast_accuracy(_rollup(TableFolder(spark, folder)))


def province_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Money to settle per day and province, without paying for orders that were sent again."""
    tables = TableFolder(spark, folder)
    columns = [*MESSAGE_KEY, "day", "province_code", "request_id", "is_success", "fee"]
    facts = recharge_facts(tables.notify_log(), keep=["kafka_ts"], columns=columns)
    return analytics.province_settlement(facts, _names(tables))


def province_volume_drops(spark: SparkSession, folder: str, min_expected: float = 20, ratio: float = 0.5) -> DataFrame:
    """Hours in which a province's orders fall far below their usual number, or stop."""
    tables = TableFolder(spark, folder)
    return analytics.province_volume_drops(_rollup(tables), _names(tables), min_expected, ratio)


def province_outages(spark: SparkSession, folder: str, min_failures: int = 5) -> DataFrame:
    """Stretches in which no order of a province succeeded, with their start and recovery."""
    tables = TableFolder(spark, folder)
    return analytics.province_outages(_rollup(tables), _names(tables), min_failures)
