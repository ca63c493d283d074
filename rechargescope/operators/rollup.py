"""The shared rollup: four additive measures per (minute, province).

Every report of the monitor is a re-aggregation of this table, so batch jobs
compute it once and the streaming monitor stores it per micro-batch.  The
measures are additive: ``total`` (facts), ``succ`` (successes), ``money``
(sum of fee, exact decimal) and ``timer`` (sum of signed latency).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargescope.functions.formatting import MONEY_TYPE
from rechargescope.operators.recharge import ROLLUP_INPUT, recharge_facts
from rechargescope.schema import ROLLUP_COLUMNS


def fact_measures() -> list[Column]:
    """Aggregates of facts into the four measures."""
    return [
        F.count(F.lit(1)).alias("total"),
        F.sum(F.col("is_success").cast("long")).alias("succ"),
        F.sum("fee").cast(MONEY_TYPE).alias("money"),
        F.sum("duration_ms").cast("long").alias("timer"),
    ]


def measure_sums(names: Sequence[str] = ("total", "succ", "money", "timer")) -> list[Column]:
    """Re-aggregation of stored measures; money keeps its exact decimal type."""
    out = []
    for name in names:
        col = F.sum(name)
        out.append((col.cast(MONEY_TYPE) if name == "money" else col.cast("long")).alias(name))
    return out


def recharge_rollup(facts: DataFrame, *more: Column) -> DataFrame:
    """Facts grouped by (minute, province_code); day and hour are prefixes of minute.

    A bucket holding only failures appears with zero succ, money and timer.
    The grouping keys have thousands of values per day, and partial
    aggregation before the shuffle keeps a hot province cheap.  ``more`` are
    further aggregates, whose columns follow.
    """
    rolled = facts.groupBy("minute", "province_code").agg(*fact_measures(), *more)
    return rolled.select(
        F.substring("minute", 1, 8).alias("day"),
        F.substring("minute", 1, 10).alias("hour"),
        "minute",
        "province_code",
        "total",
        "succ",
        "money",
        "timer",
        *rolled.columns[6:],
    )


def rollup_messages(messages: DataFrame) -> DataFrame:
    """The rollup straight from raw messages, deduplicating only the columns it sums."""
    return recharge_rollup(recharge_facts(messages, columns=ROLLUP_INPUT))


def regroup(rollup: DataFrame, keys: Sequence[str], measures: Sequence[str] = ("total", "succ", "money", "timer")) -> DataFrame:
    """Sum the rollup to a coarser grain; ``keys`` must be rollup columns."""
    missing = [k for k in keys if k not in ROLLUP_COLUMNS]
    if missing:
        raise ValueError(f"not rollup columns: {missing}")
    return rollup.groupBy(*keys).agg(*measure_sums(measures))
