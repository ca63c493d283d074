"""What requests were shown, and past forecasts, against slower ways to the same numbers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rechargescope.operators import served
from rechargescope.operators.forecast import forecast_accuracy, hourly_volume_forecast
from rechargescope.operators.recharge import recharge_facts
from rechargescope.operators.rollup import rollup_messages
from rechargescope.plans import report_jobs
from rechargescope.sources.tables import TableFolder
from tests.builders import GOLDEN_LINES, messages

TTL = dt.timedelta(hours=48)


def shown(writes, at):
    """Successes that a counter holds: writes in order of time, from zero after 48 silent hours."""
    held, last = 0, None
    for written, success in sorted(writes):
        if written > at:
            break
        held = success + (0 if last is None or written - last >= TTL else held)
        last = written
    return held if last is not None and at < last + TTL else 0


@pytest.mark.parametrize("tables_name", ["sf0.001", "odd"])
def test_requests_were_shown_the_counter_of_their_moment(spark, data_root, tables_name):
    folder = os.path.join(data_root, tables_name)
    facts = recharge_facts(TableFolder(spark, folder).notify_log(), keep=["kafka_ts"]).collect()
    writes = {}
    for r in facts:
        for key in ("P-" + r["day"], "C-" + r["minute"]):
            writes.setdefault(key, []).append((r["kafka_ts"], int(r["is_success"])))
    asked = {r["req_id"]: r["requested_at"] for r in TableFolder(spark, folder).report_requests().collect()}
    rows = report_jobs.report_as_served(spark, folder).collect()
    assert len(rows) > 20
    for r in rows:
        own = writes.get(r["key"], [])
        assert (r["shown_succ"], r["final_succ"]) == (shown(own, asked[r["req_id"]]), sum(s for _, s in own))


def test_counters_restart_after_two_silent_days(spark):
    """Made-up arrivals of one order at the given seconds, and requests at, before and after each limit."""
    start, two_days = dt.datetime(2017, 4, 12), 172_800
    arrivals = [0, 10, 10, 10 + two_days, 20 + two_days, 20 + 2 * two_days - 1, 50 + 4 * two_days]
    times = [start + dt.timedelta(seconds=s) for s in arrivals]
    facts = recharge_facts(messages(spark, [GOLDEN_LINES[0]] * len(times), times=times), keep=["kafka_ts"])
    moments = sorted({s + d for s in arrivals for d in (-1, 0, 1, two_days - 1, two_days)} - {-1})
    requests = spark.createDataFrame([(i, start + dt.timedelta(seconds=s), "getProvInfo", "20170412", None) for i, s in enumerate(moments)],
                                     "req_id long, requested_at timestamp_ntz, md string, day string, k string")
    got = {r["req_id"]: (r["shown_succ"], r["final_succ"]) for r in served.report_as_served(requests, facts).collect()}
    assert got == {i: (shown([(t, 1) for t in times], start + dt.timedelta(seconds=s)), len(times)) for i, s in enumerate(moments)}


def test_past_forecasts_are_those_of_the_model(spark, tables):
    rollup = rollup_messages(TableFolder(spark, tables).notify_log()).cache()
    rows = {r["hour"]: r for r in forecast_accuracy(rollup).collect()}
    days = sorted(r["day"] for r in rollup.select("day").distinct().collect())
    assert sorted(rows) == [f"{day}{hour:02}" for day in days[1:] for hour in range(24)]
    for learnt in ("20251105", "20251113"):
        model = hourly_volume_forecast(rollup, learnt).groupBy("hour").agg(F.sum("forecast_orders").alias("orders")).collect()
        assert len(model) == 24 and all(abs(rows[r["hour"]]["forecast"] - r["orders"]) < 1e-6 for r in model)
    assert all(r["forecast"] >= 0 and abs(r["error"] - r["forecast"] + r["actual"]) < 1e-9 for r in rows.values())

    late = days[-7:]
    error = sum(abs(r["error"]) for h, r in rows.items() if h[:8] in late)
    naive = sum(abs(rows[f"{day}{h:02}"]["actual"] - rows[f"{days[days.index(day) - 1]}{h:02}"]["actual"]) for day in late for h in range(24))
    assert error <= naive

    # Later days change: earlier forecasts, and that of the first changed day, don't.
    changed = rollup.where("day < '20251110'").unionByName(rollup.where("day = '20251110' and province_code = '250'").withColumn("total", F.lit(10**6).cast("long")))
    after = {r["hour"]: r["forecast"] for r in forecast_accuracy(changed).collect()}
    assert max(after)[:8] == "20251110" and all(abs(after[h] - rows[h]["forecast"]) < 1e-9 for h in after)
