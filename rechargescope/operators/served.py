"""What a dashboard request was shown from the live counters, beside the final figure.

A counter holds the successes written to its key so far, and starts from zero
once nothing was written for 48 hours.  Requests and writes are merged per key
in order of time.  A busy key has very many writes, so they are first summed by
minute of arrival; single writes only matter within a request's own minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rechargescope.operators.counters import KEY_TTL_SECONDS
from rechargescope.operators.reports import route_requests

#: Seconds of arrival that are summed first; shorter than any expiry, so a counter never expires within.
STRETCH_SECONDS = 60


def requested_keys(requests: DataFrame) -> DataFrame:
    """req_id, handler, counter key and time (in microseconds) of every request that a handler takes."""
    routed = route_requests(requests).where(F.col("handler").isNotNull())
    key = F.when(F.col("handler") == "province_map", F.concat(F.lit("P-"), "day")).otherwise(
        F.concat(F.lit("C-"), "k", F.date_format("requested_at", "HHmm")))
    return routed.select("req_id", "handler", key.alias("key"), F.unix_micros(F.col("requested_at").cast("timestamp")).alias("at"))


def report_as_served(requests: DataFrame, facts: DataFrame, ttl_s: int = KEY_TTL_SECONDS) -> DataFrame:
    """Per request: req_id, handler, key, ``shown_succ`` at the time and ``final_succ`` after all facts.

    ``facts`` carry ``kafka_ts``, their time of arrival.  A fact that arrives at
    the moment of the request is shown.
    """
    if ttl_s <= STRETCH_SECONDS:
        raise ValueError(f"counters must live longer than {STRETCH_SECONDS} seconds")
    asked = requested_keys(requests)
    stretch = F.floor(F.col("at") / (STRETCH_SECONDS * 1_000_000)).alias("stretch")
    keys = F.explode(F.array(F.concat(F.lit("P-"), "day"), F.concat(F.lit("C-"), "minute"))).alias("key")
    writes = facts.select(keys, F.unix_micros("kafka_ts").alias("at"), F.col("is_success").cast("long").alias("succ"))
    writes = writes.join(asked.select("key").distinct(), "key", "left_semi").groupBy("key", "at").agg(F.sum("succ").alias("succ"))

    # Every stretch of a key with writes or requests: what the counter held before it, and when it was last written.
    ttl, none = ttl_s * 1_000_000, F.lit(None).cast("long")
    both = writes.select("key", stretch, "succ", F.col("at").alias("written")).unionByName(
        asked.select("key", stretch, F.lit(0).cast("long").alias("succ"), none.alias("written")))
    stretches = both.groupBy("key", "stretch").agg(F.sum("succ").alias("succ"), F.min("written").alias("first"), F.max("written").alias("last"))
    in_order = Window.partitionBy("key").orderBy("stretch")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.withColumn("last_before", F.max("last").over(before)).withColumn(
        "all_before", F.coalesce(F.sum("succ").over(before), F.lit(0))).withColumn(
        "restarts", F.coalesce(F.col("first") - F.col("last_before") >= ttl, F.lit(False)))
    forgotten = F.max(F.when(F.col("restarts"), F.col("all_before"))).over(before)
    stretches = stretches.select("key", "stretch", "last_before", "restarts", (F.col("all_before") - F.coalesce(forgotten, F.lit(0))).alias("held"))

    # Within the stretches of requests: the single writes up to the request's moment.
    moments = asked.select("key", stretch, "at", F.lit(0).cast("long").alias("succ"), none.alias("written"), "req_id", "handler")
    near = writes.select("key", stretch, "at", "succ", F.col("at").alias("written"), none.alias("req_id"), F.lit(None).cast("string").alias("handler"))
    near = near.join(moments.select("key", "stretch").distinct(), ["key", "stretch"], "left_semi")
    so_far = Window.partitionBy("key", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    merged = moments.unionByName(near).withColumn("just_now", F.sum("succ").over(so_far)).withColumn("written", F.max("written").over(so_far))
    held = F.when(F.col("written").isNull(), F.when(F.col("at") < F.col("last_before") + ttl, F.col("held")).otherwise(0)).otherwise(
        F.when(F.col("restarts"), 0).otherwise(F.col("held")) + F.col("just_now"))
    shown = merged.where("handler is not null").join(stretches, ["key", "stretch"]).select("req_id", "handler", "key", held.alias("shown_succ"))
    final = writes.groupBy("key").agg(F.sum("succ").alias("final_succ"))
    return shown.join(final, "key", "left").select("req_id", "handler", "key", "shown_succ", F.coalesce("final_succ", F.lit(0).cast("long")).alias("final_succ"))
