"""Reports over one stored rollup that reads each message once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rechargescope.operators.recharge import recharge_facts
from rechargescope.operators.rollup import recharge_rollup
from rechargescope.plans import batch, report_jobs, stored_rollup
from rechargescope.plans.stream_jobs import backfill, stored_backfill
from tests.builders import golden_messages, write_tables
from tests.compare import normalized


def loads(spark, store):
    return [r["load"] for r in spark.read.parquet(f"{store}/rollup").select("load").distinct().orderBy("load").collect()]


def test_reports_share_a_rollup_that_reads_new_messages_only(spark, scratch):
    log, folder, store = golden_messages(spark), f"{scratch}/tables", f"{scratch}/store"
    jobs = [batch.daily_kpis, batch.minute_stats, report_jobs.province_report]
    write_tables(spark, folder, log.where("kafka_offset < 106"))
    stored_rollup.use(spark, store)
    try:
        for job in jobs:
            job(spark, folder).collect()
        assert loads(spark, store) == [0]
        write_tables(spark, folder, log)  # the log has grown
        shared = [normalized(job(spark, folder).collect()) for job in jobs]
        assert loads(spark, store) == [0, 1]
    finally:
        stored_rollup.use(spark, None)
    assert shared == [normalized(job(spark, folder).collect()) for job in jobs]


def test_loads_may_skip_numbers_but_not_go_back(spark, scratch):
    log = golden_messages(spark)
    backfill(log.where("kafka_offset < 104"), scratch, load=0)
    backfill(log, scratch, load=5)
    backfill(log, scratch, load=5)
    assert normalized(stored_backfill(spark, scratch).collect()) == normalized(recharge_rollup(recharge_facts(log)).collect())
    with pytest.raises(ValueError, match="later load"):
        backfill(log, scratch, load=0)


def test_numbers_keep_their_text(spark):
    """Made-up messages with numbers that a JSON reader would write anew."""
    from rechargescope.operators.parse import parse_fields

    texts = ["4999.60", "1e3", "-0", "-5", "3000", "1.50E+2", "-0.10"]
    rows = spark.createDataFrame([(t, f'{{"orderNo":7,"chargefee" : {t},"requestId":{t}}}') for t in texts], "want string, value string")
    got = parse_fields(rows).select("want", "chargefee", "requestId").collect()
    assert all(r["chargefee"] == r["requestId"] == r["want"] for r in got) and len(got) == len(texts)
    assert parse_fields(rows.select(F.lit(None).cast("string").alias("value"))).where("is_object").isEmpty()
