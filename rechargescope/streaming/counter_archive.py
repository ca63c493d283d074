"""An archive of counters that have expired, written while the log streams in.

A counter expires 48 hours after its last write, by the clock of the log: the
latest arrival of any message.  Every batch stores what it adds to counters,
and then writes anew the archive of each day that it touched or that still had
live counters.  A day's archive thus depends on the messages that have come and
not on their order, and a replayed batch leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rechargescope.operators.counters import counter_runs, counter_writes, format_amount
from rechargescope.operators.parse import distinct_messages
from rechargescope.operators.recharge import facts_of
from rechargescope.schema import FACT_COLUMNS
from rechargescope.session import stored
from rechargescope.streaming.changelog import read_batches, write_batch, write_batch_by_day
from rechargescope.streaming.monitor import DEFAULT_TRIGGER, classified_messages
from rechargescope.streaming.positions import ranges_before, store_ranges, unread

WRITES = "key string, field string, bucket long, amount decimal(38,2), first_write timestamp, last_write timestamp, day string, batch_id long"
ARCHIVE = "key string, field string, started_at timestamp, expired_at timestamp, value string, day string"


def _day() -> Column:
    """The day of a counter key: keys are a prefix of two characters and a time that begins with the day."""
    return F.substring("key", 3, 8).alias("day")


def archive_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Add one batch to the counters below ``root`` and archive those that have expired by now."""
    spark = batch.sparkSession
    done = ranges_before(spark, f"{root}/positions", batch_id)
    outcomes = stored(classified_messages(unread(batch, done)).select("outcome", *FACT_COLUMNS, "kafka_ts"), "counter_archive")
    facts = distinct_messages(facts_of(outcomes, ["kafka_ts"]))
    write_batch_by_day(counter_writes(facts).select("*", _day()), f"{root}/writes", batch_id)

    # The clock and the days with live counters, as the batch before left them.
    before = read_batches(spark, f"{root}/state/batch_id={batch_id - 1}", "clock timestamp, live array<string>").first()
    clock = max((t for t in (outcomes.agg(F.max("kafka_ts")).first()[0], before and before["clock"]) if t), default=None)
    touched = {row["day"] for row in facts.select("day").distinct().collect()}
    days = sorted(touched | set(before["live"] if before else ()))
    live: list[str] = []
    if days:
        writes = read_batches(spark, f"{root}/writes", WRITES, f"day={{{','.join(days)}}}")
        runs = stored(counter_runs(writes).select("*", _day()), "counter_archive")
        now = F.lit(clock.isoformat(" ")).cast("timestamp")  # as text, or the host's own zone would shift it
        live = sorted(row["day"] for row in runs.where(F.col("expires_at") > now).select("day").distinct().collect())
        expired = format_amount(runs.where(F.col("expires_at") <= now)).withColumnRenamed("expires_at", "expired_at")
        # A row without a key for each day, so that a day that has nothing left to archive is replaced too.
        emptied = spark.createDataFrame([(day,) for day in days], "day string")
        expired.unionByName(emptied, allowMissingColumns=True).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{root}/archive")
    state = spark.createDataFrame([(live,)], "live array<string>")
    write_batch(state.withColumn("clock", F.lit(clock.isoformat(" ") if clock else None).cast("timestamp")), f"{root}/state", batch_id)
    store_ranges(outcomes, done, f"{root}/positions", batch_id)


def archived_counters(spark: SparkSession, root: str) -> DataFrame:
    """key, field, started_at, expired_at and last value of every expired counter."""
    return read_batches(spark, f"{root}/archive", ARCHIVE).where("key is not null").drop("day")


def start_counter_archive(messages: DataFrame, root: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Start archiving over a message stream; goes on from ``checkpoint`` when it exists."""
    writer = messages.writeStream.foreachBatch(lambda batch, batch_id: archive_batch(batch, batch_id, root))
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start()
