"""Helpers that several corpus operators use: stored intermediates and distributed numbering."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rechargescope.session import stored


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def task_count(spark: SparkSession) -> int:
    """Shuffle partitions that the session's owner chose for the size of the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def in_small_batches(rows: DataFrame) -> DataFrame:
    """The same rows. From now on the session hands 8 MB at a time to Python, so that many workers fit beside an executor's heap."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
    return rows


def same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Join condition under which nulls are equal."""
    return functools.reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[f"_{c}"]) for c in columns])


def shuffled(order: list[Column | str]) -> Column:
    """A hash from 0 to 2^63 - 1, by which rows are ordered as if at random."""
    return F.shiftrightunsigned(F.xxhash64(*order), 1)


def number_within(rows: DataFrame, groups: list[str], order: list[Column | str], into: str, few_groups: bool = False,
                  along: str | None = None) -> DataFrame:
    """Add ``into``: consecutive numbers from 0 within each group, in the order of ``shuffled(order)``.

    ``along`` names a column of whole numbers from 0 that comes before that
    order, nulls last.  Parts are even when its values are spread evenly.

    A group may hold most rows: each is cut along that order into as many
    parts as the shuffle has partitions, parts are numbered on their own, and
    the sums of the part sizes before each part are added.  When the caller
    knows that there are ``few_groups``, the sizes are broadcast and each row
    is shuffled once.
    """
    parts = task_count(rows.sparkSession)
    part, by = F.shiftright(F.shiftright(shuffled(order), 32) * parts, 31).cast("int"), [shuffled(order), *order]
    if along is not None:
        length = (rows.agg(F.max(along)).first()[0] or 0) + 1
        part = F.coalesce(F.floor(F.col(along) / length * parts).cast("int"), part + parts + 1)
        by = [F.col(along).asc_nulls_last(), *by]
    rows = rows.withColumn("_part", part)
    keys = [*groups, "_part"]
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*keys).count().select(
        *[F.col(c).alias(f"_{c}") for c in keys],
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"),
    )
    numbered = rows.withColumn(
        into, F.row_number().over(Window.partitionBy(*keys).orderBy(*by)).cast("long"))
    joined = numbered.join(F.broadcast(sizes) if few_groups else sizes, same(numbered, sizes, keys))
    return joined.withColumn(into, F.col(into) - 1 + F.col("_before")).drop(*[f"_{c}" for c in keys], "_part", "_before")
