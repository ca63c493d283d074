"""Report jobs on a small made-up log whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rechargescope.operators import positions
from rechargescope.plans import batch, report_jobs, stream_jobs
from tests.builders import golden_messages, messages, write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # A broken message of a later day joins the golden ones.
    broken = messages(spark, ["{"], first_offset=200, times=[dt.datetime(2017, 4, 13, 23, 30)])
    path = write_tables(spark, str(tmp_path_factory.mktemp("by_hand")), golden_messages(spark).unionByName(broken))
    saved = [("topup-notify", "topup-monitor", 0, 104), ("topup-notify", "other", 0, 3)]
    spark.createDataFrame(saved, "topic string, groupid string, partitions int, offset long").write.parquet(f"{path}/stream_offset.parquet")
    return path


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def at(second, minute=0):
    return dt.datetime(2017, 4, 12, 3, minute, second)


def test_duplicate_requests(spark, folder):
    assert rows(report_jobs.duplicate_requests(spark, folder).selectExpr("request_id", "messages", "distinct_values", "string(first_arrival)", "string(last_arrival)")) == [
        ("20170412030017876001", 2, 1, str(at(30)), str(at(38)))]


def test_failures_and_rejects(spark, folder):
    assert rows(report_jobs.failure_code_breakdown(spark, folder)) == [("20170412", "0001", 1), ("20170412", "9999", 1)]
    assert rows(report_jobs.reject_summary(spark, folder)) == [(dt.date(2017, 4, 13), "malformed_json", 1)]
    assert rows(batch.rejected_records(spark, folder)) == [("topup-notify", 0, 200, "{", "malformed_json")]
    assert rows(report_jobs.failure_rate_alerts(spark, folder, min_orders=2, threshold=0.25)) == [("201704120300", 4, 1, 0.25)]
    assert rows(report_jobs.failure_rate_alerts(spark, folder, min_orders=5, threshold=0.25)) == []


def test_arrivals(spark, folder):
    # All facts arrive within a minute of the start of their request minute, or before it.
    assert rows(report_jobs.late_arrivals(spark, folder)) == [("20170412", "<1m", 7), ("20170413", "<1m", 1)]
    assert rows(report_jobs.arrival_throughput(spark, folder).selectExpr("string(arrival_minute)", "messages", "busiest_partition_messages")) == [
        (str(at(0)), 9, 9), ("2017-04-13 23:30:00", 1, 1)]


def test_rankings(spark, folder):
    assert rows(report_jobs.peak_minute_daily(spark, folder)) == [
        ("20170412", "201704120300", 4, 3, Decimal("4000.50")), ("20170413", "201704130000", 1, 1, Decimal("100.00"))]
    assert rows(report_jobs.top_provinces_daily(spark, folder)) == [
        ("20170412", 1, "100", "北京", 3), ("20170412", 2, "210", "上海", 1), ("20170412", 3, "999", None, 1),
        ("20170412", 4, "200", "广东", 0), ("20170413", 1, "200", "广东", 1)]
    slowest = report_jobs.latency_outliers(spark, folder).select("day", "rank", "duration_ms", "kafka_offset")
    assert rows(slowest) == [("20170412", 1, 4000, 103), ("20170412", 2, 1500, 100), ("20170412", 3, 1500, 108),
                             ("20170412", 4, 1000, 106), ("20170412", 5, 500, 101), ("20170413", 1, -200, 107)]


def test_days(spark, folder):
    trend = report_jobs.daily_kpi_trend(spark, folder).select("day", "total", "prev_day", "total_change", "money_change")
    assert rows(trend) == [("20170412", 7, None, None, None), ("20170413", 1, "20170412", -6, Decimal("-7400.50"))]
    series = report_jobs.day_minute_series(spark, folder)
    assert series.count() == 2 * 1440 and series.where("succ + fail > 0").count() == 5
    days = stream_jobs.stream_totals_day(spark, folder)
    assert sorted(str(r[0]) for r in days.select(days[days.columns[0]].cast("string")).collect()) == ["2017-04-12 00:00:00", "2017-04-13 00:00:00"]


@pytest.mark.parametrize("job", [
    report_jobs.late_arrivals, stream_jobs.stream_totals_day,
    lambda spark, folder: report_jobs.live_counters(spark, folder, dt.datetime(2017, 4, 13)),
], ids=["late_arrivals", "stream_totals_day", "live_counters"])
def test_the_zone_of_the_session_does_not_matter(spark, folder, job):
    want = rows(job(spark, folder))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        assert want and rows(job(spark, folder)) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_positions(spark, folder):
    assert rows(report_jobs.restart_positions(spark, folder)) == [("topup-notify", 0, 104, 100, 201, 104)]
    assert rows(report_jobs.consumer_lag(spark, folder).select("groupid", "start", "pending")) == [("other", 100, 10), ("topup-monitor", 104, 6)]
    assert rows(report_jobs.commit_positions(spark, folder)) == [("topup-notify", "other", 0, 3), ("topup-notify", "topup-monitor", 0, 201)]


def test_positions_stay_when_results_cannot_be_stored(spark, folder, monkeypatch):
    def fail(*args):
        raise OSError("the store is full")

    committed = []
    monkeypatch.setattr(stream_jobs, "store_ranges", fail)
    monkeypatch.setattr(positions, "upsert_positions", lambda *args: committed.append(args))
    with pytest.raises(OSError):
        report_jobs.commit_positions(spark, folder)
    assert not committed


def test_settlement_pays_a_resent_order_once(spark, folder):
    settled = report_jobs.province_settlement(spark, folder).where("counted_succ > orders")
    assert rows(settled.drop("name")) == [("20170412", "100", 3, Decimal("4000.50"), 2, Decimal("3000.50"), Decimal("1000.00"))]
