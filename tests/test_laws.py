"""Properties that hold on any input: finer grains sum to coarser ones, outcomes add up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rechargescope.operators import aggregates as agg
from rechargescope.operators.recharge import recharge_facts
from rechargescope.operators.rollup import recharge_rollup
from rechargescope.sources.tables import TableFolder


@pytest.fixture(scope="module")
def rollup(spark, tables):
    return recharge_rollup(recharge_facts(TableFolder(spark, tables).notify_log())).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_grains_sum_up(rollup):
    days = agg.daily_overview(rollup)
    from_hours = agg.hourly_overview(rollup).groupBy(F.substring("hour", 1, 8).alias("day")).agg(
        F.sum("total").alias("total"), F.sum("succ").alias("succ"), F.sum("money").alias("money"),
        F.sum("timer").alias("timer"))
    from_minutes = agg.minute_outcomes(rollup).groupBy(F.substring("minute", 1, 8).alias("day")).agg(
        F.sum("succ").alias("succ"), F.sum("money").alias("money"))
    from_provinces = agg.province_success(rollup).groupBy("day").agg(F.sum("succ").alias("succ"))
    for column in ("total", "succ", "money", "timer"):
        assert as_dict(days, "day", column) == as_dict(from_hours, "day", column)
    assert as_dict(days, "day", "succ") == as_dict(from_minutes, "day", "succ")
    assert as_dict(days, "day", "money") == as_dict(from_minutes, "day", "money")
    assert as_dict(days, "day", "succ") == as_dict(from_provinces, "day", "succ")


def test_success_never_exceeds_total(rollup):
    assert rollup.where("succ > total or succ < 0").count() == 0
    totals = rollup.groupBy("minute").agg(F.sum("total").alias("total"))
    outcomes = agg.minute_outcomes(rollup).join(totals, "minute")
    assert outcomes.where("succ + fail != total").count() == 0
