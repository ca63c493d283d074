"""The nightly load: messages enter the stored rollup by the day on which they arrived.

Each arrival day is a load that owns its part of the tables, whatever days its
orders were requested on.  Late messages therefore add to an old day without
touching what earlier loads stored, and a load that runs again replaces its own
part alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rechargescope.functions.formatting import MONEY_TYPE
from rechargescope.operators.parse import distinct_messages
from rechargescope.operators.recharge import ROLLUP_INPUT, facts_of, message_outcomes, rejects_of
from rechargescope.operators.rollup import fact_measures, measure_sums, regroup
from rechargescope.schema import FACT_COLUMNS, ROLLUP_COLUMNS
from rechargescope.session import configure, run_dir, stored
from rechargescope.sources.tables import TableFolder
from rechargescope.streaming.changelog import read_batches

ROLLUP = "minute string, province_code string, total long, succ long, money decimal(28,2), timer long, day string, load_day date"
QUARANTINE = "topic string, kafka_partition int, kafka_offset long, value string, reason string, load_day date"


def _replace_loads(rows: DataFrame, path: str, schema: str, by: list[str], loads: DataFrame) -> None:
    """Write rows into a partition for each value of ``by``, and empty those that these loads filled before but don't any more."""
    spark, rows = rows.sparkSession, stored(rows, "load")
    earlier = read_batches(spark, path, schema).join(F.broadcast(loads), "load_day", "left_semi").select(*by).distinct()
    emptied = earlier.join(rows.select(*by).distinct(), by, "left_anti").collect()
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)
    for part in emptied:
        folder = "/".join(f"{name}={part[name]}" for name in by)
        rows.drop(*by).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")


def load_arrivals(messages: DataFrame, root: str) -> None:
    """Load every arrival day of ``messages`` into the tables below ``root``, in one pass over them.

    The messages must hold each of these days whole, since a day's load
    replaces the one that ran before.
    """
    load_day = F.to_date("kafka_ts").alias("load_day")
    outcomes = message_outcomes(messages, ["value", "kafka_ts"])
    rejected = F.when(F.col("outcome") == "rejected", F.col("value")).alias("value")
    outcomes = stored(outcomes.select("outcome", "reason", *FACT_COLUMNS, rejected, load_day), "load_outcomes")
    loads = outcomes.select("load_day").distinct()  # a row for each day of arrival
    facts = distinct_messages(facts_of(outcomes, ["load_day"]).select(*ROLLUP_INPUT, "load_day"))
    rollup = facts.groupBy("load_day", "minute", "province_code").agg(*fact_measures()).withColumn("day", F.substring("minute", 1, 8))
    _replace_loads(rollup, f"{root}/rollup", ROLLUP, ["day", "load_day"], loads)
    _replace_loads(distinct_messages(rejects_of(outcomes, ["load_day"])), f"{root}/quarantine", QUARANTINE, ["load_day"], loads)


def loaded_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The rollup of all loads, for any report."""
    rows = read_batches(spark, f"{root}/rollup", ROLLUP).withColumn("hour", F.substring("minute", 1, 10))
    return regroup(rows, ["day", "hour", "minute", "province_code"]).select(*ROLLUP_COLUMNS)


def loaded_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every load's rejected messages with their reasons."""
    return read_batches(spark, f"{root}/quarantine", QUARANTINE)


def load_history(spark: SparkSession, root: str) -> DataFrame:
    """What each load added to each request day, and the day's orders and money once the load was done."""
    added = read_batches(spark, f"{root}/rollup", ROLLUP).groupBy("load_day", "day").agg(*measure_sums())
    so_far = Window.partitionBy("day").orderBy("load_day")
    return added.withColumn("total_after", F.sum("total").over(so_far)).withColumn("money_after", F.sum("money").over(so_far).cast(MONEY_TYPE))


def nightly_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the whole log, each message on the day it arrived; return the load history.

    ``root`` is where the tables are kept, a fresh folder by default.
    """
    configure(spark)
    root = root or run_dir(spark, "nightly_load")
    load_arrivals(TableFolder(spark, folder).notify_log(), root)
    return load_history(spark, root)
