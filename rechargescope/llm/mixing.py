"""Mix sources to target weights with the Pfair rules for sharing one processor.

The stream is a row of slots, one block of documents in each.  A group of
sources is halved until each source is alone, and two halves share their
group's slots by the Pfair rules: a half with share w places its i-th block
(from 0) no earlier than slot floor(i / w) and before slot ceil((i + 1) / w).
For two halves the middle of that window is always free, so a block's slot
follows from its number and the weights alone.  Each halving moves a source by
half a block at most, and those of much larger groups hardly count: until one
runs out, three sources stay within one block of their shares at every point of
the stream, and more sources within about two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rechargescope.llm.shared import number_within, shuffled, stored, task_count

BLOCK_ROWS = 64
RESOLUTION = 1 << 40


def damped_weights(docs: DataFrame, power: float = 0.7) -> DataFrame:
    """source and weight: each source's number of documents to a power under 1, which lifts small sources."""
    return docs.groupBy("source").agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def halvings(weights: DataFrame, resolution: int = RESOLUTION) -> DataFrame:
    """source and steps: the groups that hold it, smallest first, each as own and whole units and whether it is the left half.

    Weights become integers that add up to about ``resolution``, by default so
    many that rounding shifts no source by a block in 10^12 slots.  Sources lie
    side by side on a line, as long as their units; its cells, halved again and
    again, group them by their midpoints.
    """
    total = F.sum("weight").over(Window.partitionBy())
    rows = weights.select("source", F.greatest(F.lit(1), F.round(F.col("weight") / total * resolution)).cast("long").alias("units"))
    end = F.sum("units").over(Window.orderBy("units", "source").rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.select("source", "units", (2 * end - F.col("units")).alias("middle"))
    levels = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(62))).alias("level"))
    levels = levels.withColumn("cell", F.expr("shiftright(middle, level)"))
    levels = levels.withColumn("own", F.sum("units").over(Window.partitionBy("level", "cell")))
    paths = levels.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("level", "own", (F.col("cell") % 2 == 0).alias("left")))).alias("path"))
    steps = F.transform(F.slice("path", 1, 62), lambda p, i: F.struct(p["own"].alias("own"), F.get("path", i + 1)["own"].alias("whole"), p["left"].alias("left")))
    return paths.select("source", F.filter(steps, lambda p: p["own"] < p["whole"]).alias("steps"))


def placed(rows: DataFrame, groups: DataFrame, block_rows: int) -> DataFrame:
    """Add mix_slot and mix_position to rows that have _index, their number within their source."""
    groups = F.broadcast(groups.select(F.col("source").alias("_source"), F.col("steps").alias("_steps")))
    rows = rows.join(groups, rows["source"].eqNullSafe(F.col("_source")), "left")

    def in_whole(nth: Column, step: Column) -> Column:
        """Number within the whole group of the half's nth block: the middle of its window, where the left half goes first."""
        ahead = (2 * nth + 1).cast("decimal(19,0)") * step["whole"].cast("decimal(18,0)") - F.when(step["left"], 1).otherwise(0)
        return F.call_function("div", ahead, (2 * step["own"]).cast("decimal(19,0)"))

    slot = F.aggregate("_steps", F.floor(F.col("_index") / block_rows).cast("long"), in_whole)
    return rows.withColumn("mix_slot", slot).withColumn(
        "mix_position", F.col("mix_slot") * block_rows + F.pmod("_index", F.lit(block_rows))).drop("_source", "_steps")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, block_rows: int = BLOCK_ROWS,
                resolution: int = RESOLUTION) -> DataFrame:
    """All documents with mix_slot and mix_position, by which the mixed stream is ordered.

    ``weights`` has source and weight (over 0); without it, ``damped_weights``
    holds.  Within a source the order is shuffled by a hash of doc_id.  No row
    is dropped or repeated: when a source has run out, its slots stay empty and
    the others go on in the same rhythm.  A null source is a source of its own.
    Documents of sources without a weight have null slots and positions, that
    is, no place in the stream.  No documents give no rows.
    """
    groups = halvings(damped_weights(docs) if weights is None else weights, resolution)
    rows = placed(number_within(docs, ["source"], ["doc_id"], "_index"), groups, block_rows)
    return rows.select(*[c for c in docs.columns if c.lower() not in ("mix_slot", "mix_position")], "mix_slot", "mix_position")


def mixed_stream(docs: DataFrame, weights: DataFrame | None = None, block_rows: int = BLOCK_ROWS,
                 resolution: int = RESOLUTION, order: str | None = None) -> DataFrame:
    """The documents themselves in mixed order: partitions, and rows in them, follow the stream.

    Texts are shuffled once.  The stream is cut into stretches, one for each
    partition of the shuffle, and positions are first worked out for ids alone.
    They tell at which hash and number a source enters each stretch, which is
    all that a document needs to find its own.  Documents without a place in the
    stream come last.  ``order`` names a column to add, whose numbers ascend
    along the stream, for steps that deal the rows anew; it replaces a column
    of that name.
    """
    stretches = task_count(docs.sparkSession)
    groups = stored(halvings(damped_weights(docs) if weights is None else weights, resolution), "mix_groups")
    ids = placed(number_within(docs.select("source", "doc_id"), ["source"], ["doc_id"], "_index"), groups, block_rows)
    ids = stored(ids.select("source", shuffled(["doc_id"]).alias("hash"), "_index", "mix_position"), "mix_positions")
    length = ids.agg(F.max("mix_position")).first()[0] or 0
    entries = ids.groupBy("source", "hash").agg(F.min("mix_position").alias("at"), F.min("_index").alias("index")).groupBy(
        "source", F.floor(F.col("at") * stretches / (length + 1)).alias("stretch")).agg(
        F.min("hash").alias("hash"), F.min("index").alias("index"))
    entries = entries.groupBy(F.col("source").alias("_from")).agg(F.collect_list(F.struct("hash", "stretch", "index")).alias("_entries"))

    own = shuffled(["doc_id"])
    rows = docs.join(F.broadcast(entries), docs["source"].eqNullSafe(F.col("_from")), "left").withColumn(
        "_entry", F.array_max(F.filter("_entries", lambda e: e["hash"] <= own))).drop("_from", "_entries")
    rows = rows.withColumn("_stretch", F.coalesce("_entry.stretch", stretches + F.pmod(own, F.lit(stretches))))
    rows = rows.repartitionByRange("_stretch")
    nth = F.row_number().over(Window.partitionBy("_stretch", "source").orderBy(own, "doc_id"))
    rows = placed(rows.withColumn("_index", F.col("_entry.index") + nth - 1), groups, block_rows)
    rows = rows.sortWithinPartitions("_stretch", "mix_position")
    if order is None:
        return rows.select(*docs.columns)
    return rows.select(*[c for c in docs.columns if c.lower() != order.lower()], F.col("mix_position").alias(order))
