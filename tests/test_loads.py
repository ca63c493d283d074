"""Stores that grow load by load: the resumed monitor, running window totals and the nightly load."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from rechargescope.operators.aggregates import daily_overview
from rechargescope.operators.positions import restart_positions
from rechargescope.operators.recharge import recharge_facts, rejected_records
from rechargescope.operators.rollup import recharge_rollup
from rechargescope.plans import nightly
from rechargescope.sources.tables import TableFolder
from rechargescope.streaming import monitor
from tests.builders import golden_messages
from tests.compare import normalized


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def split_log(spark, folder, scratch, parts=3):
    """The same tables with the log in several files, so that a stream reads it in several batches."""
    for name in ("stream_offset", "counter_dump"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    log = spark.read.parquet(f"{folder}/notify_log.parquet")
    for i in range(parts):
        log.where(F.col("kafka_offset") % parts == i).coalesce(1).write.mode("append").parquet(f"{scratch}/notify_log.parquet")
    return scratch


def test_a_batch_reads_only_the_days_that_it_touched(spark, scratch):
    store = monitor.MonitorStore(f"{scratch}/store")
    log = golden_messages(spark)
    for batch_id, part in enumerate([log.where("kafka_offset < 107"), log.where("kafka_offset = 107")]):
        monitor.process_batch(part, batch_id, store)
    files = monitor.read_batches(spark, store.rollup, monitor.ROLLUP_SCHEMA, "day={20170413}").inputFiles()
    assert files and all("day=20170413/batch_id=1" in f for f in files)


def test_nightly_load_keeps_its_laws(spark, folder, scratch):
    log = TableFolder(spark, folder).notify_log()
    history = nightly.nightly_load(spark, folder, scratch)
    first = normalized(history.collect())
    rollup = recharge_rollup(recharge_facts(log))
    sums = history.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("total", "succ", "money", "timer")])
    assert normalized(sums.collect()) == normalized(daily_overview(rollup).select(*sums.columns).collect())
    assert normalized(nightly.loaded_rollup(spark, scratch).collect()) == normalized(rollup.collect())
    last = history.groupBy("day").agg(F.max_by("total_after", "load_day").alias("total"), F.max_by("money_after", "load_day").alias("money"))
    assert normalized(last.collect()) == normalized(sums.select("day", "total", "money").collect())

    # A load in the middle runs again: nothing changes.
    middle = log.where("to_date(kafka_ts) = '2025-11-07'")
    assert not middle.isEmpty()
    nightly.load_arrivals(middle, scratch)
    assert normalized(nightly.load_history(spark, scratch).collect()) == first
    rejected = nightly.loaded_quarantine(spark, scratch).select("topic", "kafka_partition", "kafka_offset", "value", "reason")
    assert normalized(rejected.collect()) == normalized(rejected_records(log).select(*rejected.columns).collect())


def test_a_repeated_load_replaces_all_that_it_stored(spark, scratch):
    """The second time the day's arrivals lack the orders of 2017-04-13, so that day's part is emptied."""
    log = golden_messages(spark)
    nightly.load_arrivals(log, scratch)
    assert {r["day"] for r in nightly.load_history(spark, scratch).collect()} == {"20170412", "20170413"}
    nightly.load_arrivals(log.where("kafka_offset <> 107"), scratch)
    assert [(r["day"], r["total"]) for r in nightly.load_history(spark, scratch).collect()] == [("20170412", 7)]
