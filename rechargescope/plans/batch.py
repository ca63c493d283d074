"""Batch report jobs over a folder of the monitor's tables.

Each job takes ``(spark, folder)``, reads the tables it needs from the folder
(see ``sources.tables.TableFolder``) and returns a DataFrame without running
it.  Jobs share one plan shape: parse and classify messages map-side, drop
copies of a message on narrow columns, roll up per (minute, province) with
partial aggregation, then re-aggregate the small rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rechargescope.operators import aggregates as agg
from rechargescope.operators.parse import distinct_messages, parse_fields
from rechargescope.operators.parse import parse_log as parse_log_op
from rechargescope.operators.recharge import evaluate_once
from rechargescope.operators.recharge import filter_recharge as filter_recharge_op
from rechargescope.operators.recharge import recharge_facts as recharge_facts_op
from rechargescope.operators.recharge import rejected_records as rejected_records_op
from rechargescope.plans.stored_rollup import rollup
from rechargescope.schema import MESSAGE_KEY
from rechargescope.session import broadcast_if_small, stored
from rechargescope.sources.tables import TableFolder


def facts(spark: SparkSession, folder: str) -> DataFrame:
    return recharge_facts_op(TableFolder(spark, folder).notify_log())


def parse_log(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages with their six text fields and ``is_object``."""
    return parse_log_op(TableFolder(spark, folder).notify_log())


def filter_recharge(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct recharge notifications among parsed messages."""
    parsed = parse_fields(TableFolder(spark, folder).notify_log().select(*MESSAGE_KEY, "value"))
    return distinct_messages(filter_recharge_op(evaluate_once(parsed.select(*MESSAGE_KEY, "serviceName"))))


def recharge_facts(spark: SparkSession, folder: str) -> DataFrame:
    return facts(spark, folder)


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every unusable message with its reason to a quarantine table; return the table."""
    return stored(rejected_records_op(TableFolder(spark, folder).notify_log()), "quarantine")


def recharge_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rollup(spark, folder)


def daily_overview(spark: SparkSession, folder: str) -> DataFrame:
    return agg.daily_overview(rollup(spark, folder))


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return agg.daily_kpis(rollup(spark, folder))


def hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    return agg.hourly_stats(rollup(spark, folder))


def hourly_overview(spark: SparkSession, folder: str) -> DataFrame:
    return agg.hourly_overview(rollup(spark, folder))


def minute_stats(spark: SparkSession, folder: str) -> DataFrame:
    return agg.minute_stats(rollup(spark, folder))


def minute_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return agg.minute_outcomes(rollup(spark, folder))


def province_success(spark: SparkSession, folder: str) -> DataFrame:
    return agg.province_success(rollup(spark, folder), "day")


def province_success_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return agg.province_success(rollup(spark, folder), "hour")


def province_failures(spark: SparkSession, folder: str) -> DataFrame:
    return agg.province_failures(rollup(spark, folder), "day")


def province_failures_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return agg.province_failures(rollup(spark, folder), "hour")


def daily_province_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and province: all measures, ratios and the province's display name."""
    tables = TableFolder(spark, folder)
    overview = agg.province_overview(rollup(spark, folder), "day")
    names = broadcast_if_small(tables.province_names())
    return overview.join(names, "province_code", "left").select(
        "day",
        "province_code",
        "name",
        "total",
        "succ",
        "fail",
        "money",
        "timer",
        "success_rate",
        "avg_success_duration_ms",
    )


def hourly_province_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and province: measures, ratios and the display name (drill-down of the daily one)."""
    tables = TableFolder(spark, folder)
    overview = agg.province_overview(rollup(spark, folder), "hour")
    names = broadcast_if_small(tables.province_names())
    return overview.join(names, "province_code", "left").select(
        "hour",
        "province_code",
        "name",
        "total",
        "succ",
        "fail",
        "money",
        "timer",
        "success_rate",
        "avg_success_duration_ms",
    )
