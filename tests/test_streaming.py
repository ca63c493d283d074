"""Streams equal batch: accumulation, late rows, restarts, crash and replay, expiry."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from rechargescope.operators.recharge import recharge_facts
from rechargescope.operators.rollup import recharge_rollup
from rechargescope.sources.tables import TableFolder
from rechargescope.streaming import monitor
from tests.builders import GOLDEN_LINES, golden_messages, messages
from tests.compare import normalized


def write_archive_file(spark, folder, name, df):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_parts", name))
    part = [f for f in os.listdir(os.path.join(folder, "_parts", name)) if f.endswith(".parquet")][0]
    os.replace(os.path.join(folder, "_parts", name, part), os.path.join(folder, f"{name}.parquet"))


def golden_batches(spark):
    log = golden_messages(spark)
    return [
        log.where("kafka_offset between 100 and 103"),
        log.where("kafka_offset between 104 and 107"),
        log.where("kafka_offset = 108"),
    ]


def minute_succ(spark, store):
    return {r["minute"]: r["succ"] for r in monitor.stored_rollup(spark, store).groupBy("minute").sum("succ")
            .withColumnRenamed("sum(succ)", "succ").collect()}


def golden_fact_count(spark):
    return recharge_facts(golden_messages(spark)).count()


@pytest.mark.parametrize("split", ["partition", "offsets", "copies"])
def test_stream_equals_batch_however_the_log_is_split(spark, small_tables, scratch, split):
    from rechargescope.operators.recharge import rejected_records
    from rechargescope.plans import stream_jobs

    log = spark.read.parquet(f"{small_tables}/notify_log.parquet")
    if split == "partition":
        parts = [log.where(F.pmod(F.hash("topic", "kafka_partition"), F.lit(3)) == i) for i in range(3)]
    elif split == "offsets":
        rank = F.percent_rank().over(Window.partitionBy("topic", "kafka_partition").orderBy("kafka_offset"))
        ranked = log.withColumn("part", F.floor(rank * 2.99))
        parts = [ranked.where(F.col("part") == i).drop("part") for i in range(3)]
    else:
        parts = [log, log.where("kafka_offset % 7 = 0")]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/notify_log.parquet")
    store = stream_jobs.run_monitor(spark, scratch, "test_split", files_per_trigger=1)
    messages_ = TableFolder(spark, small_tables).notify_log()
    assert normalized(monitor.stored_rollup(spark, store).collect()) == normalized(recharge_rollup(recharge_facts(messages_)).collect())
    got = monitor.stored_quarantine(spark, store)
    assert normalized(got.collect()) == normalized(rejected_records(messages_).select(*got.columns).collect())
    ends = log.groupBy("topic", "kafka_partition").agg((F.max("kafka_offset") + 1).alias("next_offset"))
    assert normalized(monitor.stored_positions(spark, store).collect()) == normalized(ends.collect())


def test_results_do_not_depend_on_the_session_time_zone(spark, small_tables):
    from rechargescope.plans import report_jobs, stream_jobs

    jobs = [report_jobs.late_arrivals, report_jobs.live_counters, stream_jobs.stream_totals_day]
    want = [normalized(job(spark, small_tables).collect()) for job in jobs]
    for job, rows in zip(jobs, want, strict=True):
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        assert normalized(job(spark, small_tables).collect()) == rows


def expiry_facts(spark, writes):
    """Line 1 (or another golden line) delivered at the given hours after midnight of 2017-04-12."""
    start = dt.datetime(2017, 4, 12)
    values = [GOLDEN_LINES[line] for line, _ in writes]
    times = [start + dt.timedelta(hours=h) for _, h in writes]
    return recharge_facts(messages(spark, values, times=times), keep=["kafka_ts"])


def test_backfill_rerun_replaces_and_quarantines(spark, scratch):
    from rechargescope.operators.recharge import rejected_records
    from rechargescope.plans.stream_jobs import backfill, stored_backfill

    # Made-up broken messages: a JSON array and a non-numeric fee.
    bad = messages(spark, ["[1]", GOLDEN_LINES[0].replace('"chargefee":"1000"', '"chargefee":"abc"')], first_offset=500)
    log = golden_messages(spark).unionByName(bad)
    root = f"{scratch}/backfill"
    positions = backfill(log, root)
    backfill(log, root)
    expected = recharge_rollup(recharge_facts(log))
    assert normalized(stored_backfill(spark, root).collect()) == normalized(expected.collect())
    quarantine = spark.read.parquet(f"{root}/quarantine").drop("load")
    assert normalized(quarantine.collect()) == normalized(rejected_records(log).select(*quarantine.columns).collect())
    assert {(r["partitions"], r["offset"]) for r in positions.collect()} == {(0, 502)}


def test_a_later_load_adds_only_unread_messages(spark, scratch):
    from rechargescope.plans.stream_jobs import backfill, stored_backfill

    log, root = golden_messages(spark), f"{scratch}/loads"
    backfill(log.where("kafka_offset < 107"), root)
    for _ in range(2):
        backfill(log.where("kafka_offset >= 105"), root, load=1)
    assert normalized(stored_backfill(spark, root).collect()) == normalized(recharge_rollup(recharge_facts(log)).collect())
