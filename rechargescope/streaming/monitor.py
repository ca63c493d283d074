"""The streaming monitor: one pass over the message stream feeds every report.

Per micro-batch (``foreachBatch``):

1. classify the batch's messages, without those that earlier batches hold,
2. store the batch's rollup per (minute, province) and its rejected messages,
3. optionally write the touched counters' absolute totals to a counter table
   and a counter store, and the new totals of touched windows (see ``totals``),
4. record the offsets that the batch has processed, last of all.

All tables are keyed by batch id (see ``changelog``), so a restart resumes from
the checkpoint and a replayed batch replaces its own output.  The rollup is
stored by day first, and steps that add up earlier batches read the days that
the batch touched and no others.  Nothing is ever
dropped for lateness, and totals per event-time window are sums of the stored
minutes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rechargescope.operators.counters import counter_rows, merge_counter_store, merge_counters
from rechargescope.operators.parse import distinct_messages
from rechargescope.operators.recharge import ROLLUP_INPUT, facts_of, message_outcomes, rejects_of
from rechargescope.operators.rollup import recharge_rollup, regroup
from rechargescope.schema import FACT_COLUMNS, MESSAGE_KEY
from rechargescope.sources.counter_store import COUNTER_TABLE_SCHEMA, CounterTable, export_counters as export_to_store
from rechargescope.streaming.changelog import read_batches, write_batch, write_batch_by_day
from rechargescope.streaming.positions import next_offsets, ranges_before, store_ranges, unread

DEFAULT_TRIGGER = "2 seconds"
#: Holds what a store began with, before the stream's first batch.
SEED_BATCH = -1

ROLLUP_SCHEMA = (
    "minute string, province_code string, total long, succ long, money decimal(28,2), timer long, "
    "day string, hour string, updated_at timestamp, batch_id long"
)
QUARANTINE_SCHEMA = (
    "topic string, kafka_partition int, kafka_offset long, value string, reason string, "
    "updated_at timestamp, batch_id long"
)


@dataclass(frozen=True)
class MonitorStore:
    """Folders of the monitor's tables below one root."""

    root: str

    @property
    def rollup(self) -> str:
        return f"{self.root}/rollup"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def positions(self) -> str:
        return f"{self.root}/positions"

    @property
    def counters(self) -> str:
        return f"{self.root}/counters"


def classified_messages(messages: DataFrame) -> DataFrame:
    """What the monitor keeps of each message: its outcome, fact columns, arrival time, and raw value if rejected."""
    outcomes = message_outcomes(messages, ["value", "kafka_ts"])
    return outcomes.select(
        "outcome", "reason", *FACT_COLUMNS, "kafka_ts",
        F.when(F.col("outcome") == F.lit("rejected"), F.col("value")).alias("value"),
    )


class BatchTotals(Protocol):
    """Totals that every batch brings up to date, once its rollup is stored."""

    def update(self, spark: SparkSession, store: MonitorStore, batch_id: int, days: Sequence[str]) -> None:
        """``days`` are the days of which the batch has facts."""


def process_batch(batch: DataFrame, batch_id: int, store: MonitorStore, export_counters: bool = False,
                  counter_client: Callable[[], object] | None = None, totals: Sequence[BatchTotals] = ()) -> None:
    """Store one micro-batch of messages: rollup, rejects, counters, totals and, once these are stored, positions."""
    spark = batch.sparkSession
    done = ranges_before(spark, store.positions, batch_id)
    outcomes = classified_messages(unread(batch, done)).persist()
    try:
        facts = distinct_messages(facts_of(outcomes).select(*ROLLUP_INPUT))
        write_batch_by_day(recharge_rollup(facts), store.rollup, batch_id)
        write_batch(distinct_messages(rejects_of(outcomes)), store.quarantine, batch_id)
        if export_counters or counter_client or totals:
            days = sorted(row["day"] for row in facts_of(outcomes).select("day").distinct().collect())
            if days and (export_counters or counter_client):
                rows = touched_counters(spark, store, batch_id, days)
                CounterTable(spark, store.counters).write(rows, batch_id)
                if counter_client:
                    export_to_store(rows, counter_client)
            for running in totals if days else ():
                running.update(spark, store, batch_id, days)
        store_ranges(outcomes, done, store.positions, batch_id)
    finally:
        outcomes.unpersist()


def touched_keys(batch_rollup: DataFrame) -> DataFrame:
    """Counter keys a batch writes: its days (A-, P-), minutes (C-) and hours (B-)."""
    parts = [
        batch_rollup.select(F.concat(F.lit(prefix), F.col(grain)).alias("key"))
        for prefix, grain in (("A-", "day"), ("P-", "day"), ("C-", "minute"), ("B-", "hour"))
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def batch_rollup(spark: SparkSession, store: MonitorStore, batch_id: int, days: Sequence[str]) -> DataFrame:
    """What one stored batch added to these days."""
    return read_batches(spark, store.rollup, ROLLUP_SCHEMA, f"day={{{','.join(days)}}}/batch_id={batch_id}")


def touched_counters(spark: SparkSession, store: MonitorStore, batch_id: int, days: Sequence[str]) -> DataFrame:
    """Absolute totals of every counter key that the stored batch touched.

    The stored rollup is summed for the touched days over all batches up to
    this one, and added to the counters that the store began with.  A P- key is
    taken whole, since any province refreshes it.
    """
    keys = touched_keys(batch_rollup(spark, store, batch_id, days))
    added = counter_rows(stored_rollup_upto(spark, store, batch_id, days)).join(keys, "key", "left_semi")
    seed = read_batches(spark, f"{store.counters}/batch_id={SEED_BATCH}", COUNTER_TABLE_SCHEMA)
    return merge_counters(seed.where(F.substring("key", 3, 8).isin(*days)).join(keys, "key", "left_semi"), added)


def stored_rollup_upto(spark: SparkSession, store: MonitorStore, batch_id: int | None = None,
                       days: Sequence[str] | None = None) -> DataFrame:
    """The accumulated rollup: per-batch deltas summed per (minute, province), of all days or of some."""
    part = "" if days is None else f"day={{{','.join(days)}}}"
    deltas = read_batches(spark, store.rollup, ROLLUP_SCHEMA, part)
    if batch_id is not None:
        deltas = deltas.where(F.col("batch_id") <= batch_id)
    return regroup(deltas, ["day", "hour", "minute", "province_code"]).select(
        "day", "hour", "minute", "province_code", "total", "succ", "money", "timer")


def seed_store(store: MonitorStore, starts: DataFrame, counters: DataFrame) -> None:
    """Begin a store where another monitor stopped, unless it has begun already.

    ``starts`` holds the offset (``start``) at which each partition goes on:
    whatever lies below counts as processed.  ``counters`` (key, field, value,
    ttl_s) are the totals so far, to which batches then add.
    """
    spark = starts.sparkSession
    if not ranges_before(spark, store.positions, 0).isEmpty():
        return
    nothing = spark.createDataFrame([], "key string, field string, value string")
    CounterTable(spark, store.counters).write(merge_counter_store(counters, nothing), SEED_BATCH)
    ranges = starts.select("topic", "kafka_partition", F.lit(-1).cast("long").alias("first_offset"), F.col("start").alias("next_offset"))
    write_batch(ranges, store.positions, SEED_BATCH)  # last, as it marks the store as begun


def stored_rollup(spark: SparkSession, store: MonitorStore) -> DataFrame:
    return stored_rollup_upto(spark, store)


def stored_quarantine(spark: SparkSession, store: MonitorStore) -> DataFrame:
    """Quarantined messages, one row per message position."""
    rows = read_batches(spark, store.quarantine, QUARANTINE_SCHEMA)
    return rows.select(*MESSAGE_KEY, "value", "reason").distinct()


def stored_positions(spark: SparkSession, store: MonitorStore) -> DataFrame:
    """Next offset to read per partition after the stored batches."""
    return next_offsets(spark, store.positions)


def start_monitor(messages: DataFrame, store: MonitorStore, checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                  available_now: bool = False, export_counters: bool = False,
                  counter_client: Callable[[], object] | None = None, totals: Sequence[BatchTotals] = (),
                  query_name: str | None = None) -> StreamingQuery:
    """Start the monitor over a message stream; resumes from ``checkpoint`` when it exists.

    ``trigger`` is the micro-batch interval; ``available_now`` processes what
    is available and stops.  ``counter_client`` builds a client of a counter
    store that every batch then writes to.  ``totals`` are brought up to date
    with every batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, store, export_counters, counter_client, totals)

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
