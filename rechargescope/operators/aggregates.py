"""Network-wide and per-province aggregates over the shared rollup.

Each function takes the rollup (see ``rollup.recharge_rollup``) and sums it to
a coarser grain.  Ratios are single divisions of exact sums, never averages of
finer ratios; ``try_divide`` gives null where the denominator is zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargescope.operators.rollup import measure_sums, regroup

GRAINS = ("day", "hour", "minute")


def _ratio(numerator: str, denominator: str) -> Column:
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double"))


def _check_grain(grain: str) -> None:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def with_kpis(overview: DataFrame) -> DataFrame:
    """Add success_rate = succ/total, avg_duration_ms = timer/total, avg_success_duration_ms = timer/succ."""
    return (
        overview.withColumn("success_rate", _ratio("succ", "total"))
        .withColumn("avg_duration_ms", _ratio("timer", "total"))
        .withColumn("avg_success_duration_ms", _ratio("timer", "succ"))
    )


def daily_overview(rollup: DataFrame) -> DataFrame:
    """Network-wide daily totals: (day, total, succ, money, timer)."""
    return regroup(rollup, ["day"])


def daily_kpis(rollup: DataFrame) -> DataFrame:
    """Daily totals plus success rate and average latencies."""
    return with_kpis(daily_overview(rollup))


def hourly_stats(rollup: DataFrame) -> DataFrame:
    """Orders and successes per hour: (hour, total, succ)."""
    return regroup(rollup, ["hour"], ["total", "succ"])


def hourly_overview(rollup: DataFrame) -> DataFrame:
    """The full overview by hour, with the same ratios as ``daily_kpis``."""
    return with_kpis(regroup(rollup, ["hour"]))


def minute_stats(rollup: DataFrame) -> DataFrame:
    """Successes and money per minute: (minute, succ, money)."""
    return regroup(rollup, ["minute"], ["succ", "money"])


def minute_outcomes(rollup: DataFrame) -> DataFrame:
    """Successes, true failures (total - succ) and money per minute."""
    return regroup(rollup, ["minute"], ["total", "succ", "money"]).select(
        "minute", "succ", (F.col("total") - F.col("succ")).alias("fail"), "money"
    )


def province_success(rollup: DataFrame, grain: str = "day") -> DataFrame:
    """Successes per (grain, province_code); provinces whose orders all failed keep 0."""
    _check_grain(grain)
    return regroup(rollup, [grain, "province_code"], ["succ"])


def province_failures(rollup: DataFrame, grain: str = "day") -> DataFrame:
    """Failures (total - succ) per (grain, province_code); 0 when all succeeded."""
    _check_grain(grain)
    return regroup(rollup, [grain, "province_code"], ["total", "succ"]).select(
        grain, "province_code", (F.col("total") - F.col("succ")).alias("fail")
    )


def province_overview(rollup: DataFrame, grain: str = "day") -> DataFrame:
    """All measures per (grain, province) with fail, success rate and average success latency."""
    _check_grain(grain)
    return (
        regroup(rollup, [grain, "province_code"])
        .withColumn("fail", F.col("total") - F.col("succ"))
        .withColumn("success_rate", _ratio("succ", "total"))
        .withColumn("avg_success_duration_ms", _ratio("timer", "succ"))
    )


#: Reports that are renewed together: name, grain and whether they tell provinces apart.
REPORTS = [("day", "day", False), ("hour", "hour", False), ("minute", "minute", False), ("province_day", "day", True), ("province_hour", "hour", True)]


def all_reports(rollup: DataFrame) -> DataFrame:
    """Every report's rows in one table, from one pass over a rollup that carries ``updated_at``.

    ``province_code`` is empty in reports over all provinces.
    """
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("report"), F.col(grain).alias("bucket"), (F.col("province_code") if by_province else F.lit("")).alias("province_code"))
        for name, grain, by_province in REPORTS])).alias("row")
    sums = rollup.select(rows, "total", "succ", "money", "timer", "updated_at").groupBy("row").agg(
        *measure_sums(), F.max("updated_at").alias("updated_at"))
    return with_kpis(sums).select("row.*", "total", "succ", (F.col("total") - F.col("succ")).alias("fail"), "money", "timer",
                                  "success_rate", "avg_duration_ms", "updated_at")
