"""Approximate answers within their stated error; the forecast on a held-out day."""

from __future__ import annotations

import math

import pytest

from rechargescope.operators.recharge import recharge_facts
from rechargescope.operators.rollup import recharge_rollup, regroup
from rechargescope.plans import report_jobs
from rechargescope.sources.tables import TableFolder


@pytest.fixture(scope="module")
def facts_pdf(spark, tables):
    return recharge_facts(TableFolder(spark, tables).notify_log()).toPandas()


def rank_ok(values, got, q, tolerance):
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    lo = sum(v < got for v in values) + 1
    hi = sum(v <= got for v in values)
    return got in values and (lo - tolerance <= target <= hi + tolerance)


def test_hourly_quantiles_within_rank_error(spark, tables, facts_pdf):
    success = facts_pdf[facts_pdf.is_success]
    groups = {h: g.duration_ms.tolist() for h, g in success.groupby("hour")}
    for r in report_jobs.latency_quantiles_hourly(spark, tables).collect():
        values = groups[r["hour"]]
        assert r["n"] == len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert rank_ok(values, r[name], q, 0.01 * len(values)), (r["hour"], name)


def test_province_quantiles_within_rank_error(spark, tables, facts_pdf):
    success = facts_pdf[facts_pdf.is_success]
    groups = {k: g.duration_ms.tolist() for k, g in success.groupby(["day", "province_code"])}
    for r in report_jobs.province_latency_quantiles_daily(spark, tables).collect():
        values = groups[(r["day"], r["province_code"])]
        assert r["n"] == len(values)
        for name, q in (("p50", 0.5), ("p95", 0.95)):
            assert rank_ok(values, r[name], q, max(1, 0.01 * len(values)))


def test_distinct_requests_within_two_percent(spark, tables, facts_pdf):
    exact = facts_pdf.groupby("day").request_id.nunique().to_dict()
    counts = facts_pdf.groupby("day").size().to_dict()
    for r in report_jobs.distinct_requests_daily_approx(spark, tables).collect():
        assert r["facts"] == counts[r["day"]]
        assert abs(r["distinct_requests"] - exact[r["day"]]) <= 0.02 * exact[r["day"]]


def test_forecast_beats_naive_on_held_out_day(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rollup = recharge_rollup(recharge_facts(TableFolder(spark, folder).notify_log()))
    hourly = regroup(rollup, ["day", "hour"], ["total"]).toPandas()
    from rechargescope.operators.forecast import hourly_volume_forecast

    forecast = hourly_volume_forecast(rollup, train_until="20251115").toPandas()
    assert set(forecast.forecast_day) == {"20251116"}
    assert forecast.groupby("province_code").size().eq(24).all()
    predicted = forecast.groupby("hour").forecast_orders.sum()
    actual = hourly[hourly.day == "20251116"].set_index("hour").total
    previous = hourly[hourly.day == "20251115"].set_index("hour").total
    previous.index = [h.replace("20251115", "20251116") for h in previous.index]
    actual = actual.reindex(predicted.index, fill_value=0)
    model_error = (predicted - actual).abs().sum() / actual.sum()
    naive_error = (previous.reindex(predicted.index, fill_value=0) - actual).abs().sum() / actual.sum()
    assert abs(predicted.sum() - actual.sum()) <= 0.15 * actual.sum()
    assert model_error <= naive_error
