"""Hand-worked expectations over the golden records and the dirty records."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rechargescope.operators import aggregates as agg
from rechargescope.operators import positions
from rechargescope.operators.parse import parse_log
from rechargescope.operators.recharge import recharge_facts, rejected_records
from rechargescope.operators.rollup import recharge_rollup
from tests.builders import GOLDEN_LINES, golden_messages, messages


@pytest.fixture(scope="module")
def golden_rollup(spark):
    return recharge_rollup(recharge_facts(golden_messages(spark))).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_daily_totals(golden_rollup):
    got = rows(agg.daily_overview(golden_rollup), "day", "total", "succ", "money", "timer")
    assert got == [
        ("20170412", 7, 5, Decimal("7500.50"), 8500),
        ("20170413", 1, 1, Decimal("100.00"), -200),
    ]


def test_hourly_totals(golden_rollup):
    got = rows(agg.hourly_overview(golden_rollup), "hour", "total", "succ", "money", "timer")
    assert got == [
        ("2017041203", 5, 4, Decimal("7000.50"), 7500),
        ("2017041204", 1, 0, Decimal("0.00"), 0),
        ("2017041223", 1, 1, Decimal("500.00"), 1000),
        ("2017041300", 1, 1, Decimal("100.00"), -200),
    ]


def test_minute_and_province_totals(golden_rollup):
    minutes = rows(agg.minute_outcomes(golden_rollup), "minute", "succ", "fail", "money")
    assert minutes == [
        ("201704120300", 3, 1, Decimal("4000.50")),
        ("201704120302", 1, 0, Decimal("3000.00")),
        ("201704120400", 0, 1, Decimal("0.00")),
        ("201704122359", 1, 0, Decimal("500.00")),
        ("201704130000", 1, 0, Decimal("100.00")),
    ]
    provinces = rows(agg.province_overview(golden_rollup), "day", "province_code", "total", "succ", "money", "timer")
    assert provinces == [
        ("20170412", "100", 4, 3, Decimal("4000.50"), 3500),
        ("20170412", "200", 1, 0, Decimal("0.00"), 0),
        ("20170412", "210", 1, 1, Decimal("3000.00"), 4000),
        ("20170412", "999", 1, 1, Decimal("500.00"), 1000),
        ("20170413", "200", 1, 1, Decimal("100.00"), -200),
    ]


def test_kpi_ratios(golden_rollup):
    day = {r["day"]: r for r in agg.daily_kpis(golden_rollup).collect()}["20170412"]
    assert day["success_rate"] == pytest.approx(5 / 7)
    assert day["avg_duration_ms"] == pytest.approx(8500 / 7)
    assert day["avg_success_duration_ms"] == pytest.approx(1700)
    hour = {r["hour"]: r for r in agg.hourly_overview(golden_rollup).collect()}["2017041204"]
    assert (hour["success_rate"], hour["avg_duration_ms"], hour["avg_success_duration_ms"]) == (0.0, 0.0, None)


# Each case changes golden line 1 (made-up data) and names the expected reason.
DIRTY = [
    ('{"serviceName":"reChargeNotifyReq","bussinessRst":"0000"', "malformed_json"),
    ("", "malformed_json"),
    ("null", "malformed_json"),
    ('[{"serviceName":"reChargeNotifyReq"}]', "malformed_json"),
    ("\x00\x1f garbage", "malformed_json"),
    (None, "malformed_json"),
    (GOLDEN_LINES[0].replace('"serviceName"', '"ServiceName"'), "missing_service"),
    (GOLDEN_LINES[0].replace('"bussinessRst":"0000",', ""), "missing_result"),
    (GOLDEN_LINES[0].replace('"requestId":"20170412030017876001",', ""), "bad_request_id"),
    (GOLDEN_LINES[0].replace("20170412030017876001", "2017041203001"), "bad_request_id"),
    (GOLDEN_LINES[0].replace("20170412030017876001", "20171312030017876001"), "bad_request_id"),
    (GOLDEN_LINES[0].replace('"chargefee":"1000",', ""), "bad_fee"),
    (GOLDEN_LINES[0].replace('"chargefee":"1000"', '"chargefee":"abc"'), "bad_fee"),
    (GOLDEN_LINES[0].replace('"chargefee":"1000"', '"chargefee":" 12"'), "bad_fee"),
    (GOLDEN_LINES[0].replace('"receiveNotifyTime":"20170412030019376",', ""), "bad_notify_time"),
    (GOLDEN_LINES[0].replace("20170412030019376", "bad"), "bad_notify_time"),
    (GOLDEN_LINES[0].replace("20170412030019376", "2017041203001937"), "bad_notify_time"),
    (GOLDEN_LINES[0].replace("20170412030019376", "201704120300193761"), "bad_notify_time"),
    (GOLDEN_LINES[0].replace(',"provinceCode":"100"', ""), "missing_province"),
    (GOLDEN_LINES[0].replace('"provinceCode":"100"', '"provinceCode":null'), "missing_province"),
]


def test_dirty_records_get_first_reason(spark):
    log = messages(spark, [v for v, _ in DIRTY])
    got = {r["kafka_offset"]: r["reason"] for r in rejected_records(log).collect()}
    want = {100 + i: reason for i, (_, reason) in enumerate(DIRTY)}
    assert got == want


def test_failures_accept_short_ids_and_other_services_are_not_rejected(spark):
    lines = [
        GOLDEN_LINES[5],
        GOLDEN_LINES[4],
        '{"serviceName":" reChargeNotifyReq","bussinessRst":"0000"}',
        '{"serviceName":"reChargeNotifyReq2"}',
        GOLDEN_LINES[0].replace('"bussinessRst":"0000"', '"bussinessRst":"0000 "'),
        GOLDEN_LINES[0].replace('"chargefee":"1000"', '"chargefee":"-3000"'),
        GOLDEN_LINES[0].replace('"chargefee":"1000"', '"chargefee":"4999.605"'),
    ]
    log = messages(spark, lines)
    assert rejected_records(log).count() == 0
    facts = {r["kafka_offset"]: r for r in recharge_facts(log).collect()}
    assert set(facts) == {100, 104, 105, 106}
    assert facts[104]["is_success"] is False and facts[104]["fee"] == Decimal("0.00")
    assert facts[105]["fee"] == Decimal("-3000.00")
    assert facts[106]["fee"] == Decimal("4999.61")


def test_parse_keeps_text_and_numbers(spark):
    log = messages(spark, [GOLDEN_LINES[3], '{"serviceName": " x ", "provinceCode": " 100"}', "[]"])
    parsed = {r["kafka_offset"]: r for r in parse_log(log).collect()}
    assert parsed[100]["chargefee"] == "3000" and parsed[100]["is_object"] is True
    assert parsed[101]["serviceName"] == " x " and parsed[101]["provinceCode"] == " 100"
    assert parsed[102]["is_object"] is False and parsed[102]["serviceName"] is None


def test_strict_json_objects(spark):
    # Made-up values: trailing text, NaN, a second object, and a valid object with surrounding whitespace.
    values = ['{"serviceName":"a"} trailing', '{"chargefee":NaN}', '{"a":1}{"b":2}', ' {"serviceName":"a"} \n',
              '{"a":1}}', '{"a":1},{"b":2}', '{"a":1}]', '"a"', "null", " ", None, '{"a":1},"b":{}', '{"chargefee":01}', "{}"]
    parsed = {r["kafka_offset"]: r["is_object"] for r in parse_log(messages(spark, values)).collect()}
    assert [o for o, is_object in sorted(parsed.items()) if is_object] == [103, 113]


def test_numbers_keep_their_text(spark):
    # Made-up fees; the last is a text that looks like a member with a number.
    fees = ["4999.60", "1e3", "-0", "3000 ", '" 5.0"', "null", '"\\"chargefee\\": 1.50"']
    values = [GOLDEN_LINES[0].replace('"1000"', fee) for fee in fees]
    parsed = {r["kafka_offset"]: r["chargefee"] for r in parse_log(messages(spark, values)).collect()}
    assert [parsed[100 + i] for i in range(7)] == ["4999.60", "1e3", "-0", "3000", " 5.0", None, '"chargefee": 1.50']
    reasons = {r["kafka_offset"]: r["reason"] for r in rejected_records(messages(spark, values)).collect()}
    assert reasons == {o: "bad_fee" for o in (101, 104, 105, 106)}


def test_commit_positions_replace_insert_and_keep(spark):
    # Made-up saved positions: one row to replace, one of another group, one of another topic.
    saved = spark.createDataFrame(
        [("topup-notify", "g", 0, 3), ("topup-notify", "other", 0, 7), ("t2", "g", 0, 9)],
        "topic string, groupid string, partitions int, offset long",
    )
    log = golden_messages(spark)
    done = positions.processed_positions(log, "g")
    got = {(r["topic"], r["groupid"], r["partitions"]): r["offset"] for r in
           positions.upsert_positions(saved, done).collect()}
    ends = {(r["topic"], "g", r["kafka_partition"]): r["m"] + 1 for r in
            log.groupBy("topic", "kafka_partition").agg(F.max("kafka_offset").alias("m")).collect()}
    want = {("topup-notify", "other", 0): 7, ("t2", "g", 0): 9, **ends}
    assert ("topup-notify", "g", 0) in ends and got == want
    assert positions.upsert_positions(saved, done).count() == len(want)
