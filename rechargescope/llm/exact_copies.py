"""Exact deduplication of texts with a separate way for texts that are copied very often.

Each partition summarises its digests with Misra-Gries counters.  The merged
summaries name every digest that may hold more than one in ``most_frequent`` of
all rows; their exact sizes and winners are few enough to broadcast, so copies
of such texts are settled where they are read.  All other digests go through an
ordinary shuffle, in which no group is large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rechargescope.llm.shared import stored

MOST_FREQUENT = 4096


def text_digest(text: str = "text") -> F.Column:
    """SHA-256 of the UTF-8 text as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def frequent_digests(digests: DataFrame, most_frequent: int = MOST_FREQUENT) -> DataFrame:
    """Digests that may hold over one in ``most_frequent`` of all rows: twice ``most_frequent`` at most, none missed.

    A partition keeps 2 * most_frequent counters.  Whenever a batch leaves more,
    the largest count that must go is taken off all of them, so that a count is
    too small by at most the partition's rows / (2 * most_frequent).
    """
    room = 2 * most_frequent

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = pa.table({"digest": pa.array([], pa.binary()), "seen": pa.array([], pa.int64())})
        for batch in batches:
            new = pa.table({"digest": batch.column(0).cast(pa.binary()), "seen": pa.array(np.ones(batch.num_rows, np.int64))})
            kept = pa.concat_tables([kept, new]).group_by("digest").aggregate([("seen", "sum")])
            kept = kept.select(["digest", "seen_sum"]).rename_columns(["digest", "seen"])
            if kept.num_rows > room:
                counts = kept.column("seen").to_numpy()
                surplus = int(np.partition(counts, -room - 1)[-room - 1])
                kept = kept.set_column(1, "seen", pa.array(counts - surplus)).filter(pc.greater(pa.array(counts), surplus))
        yield from kept.combine_chunks().to_batches()

    least = digests.count() / room
    summaries = digests.select("digest").mapInArrow(summarise, "digest binary, seen long")
    return summaries.groupBy("digest").agg(F.sum("seen").alias("seen")).where(F.col("seen") >= least).select("digest")


def frequent_winners(digests: DataFrame, most_frequent: int = MOST_FREQUENT) -> DataFrame:
    """Exact group size and largest doc_id of the frequent digests, stored as a small table."""
    names = F.broadcast(frequent_digests(digests, most_frequent))
    return stored(
        digests.join(names, "digest").groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "frequent_digests")


def mark_copies(docs: DataFrame, most_frequent: int = MOST_FREQUENT) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when all their characters are; a null text equals an empty
    one.  Of equal texts the row with the largest doc_id is kept (null only if
    the group has nothing else); rows that repeat that doc_id are all marked as
    kept.  No rows give no rows.
    """
    digests = stored(docs.select("doc_id", text_digest().alias("digest")), "text_digests")
    winners = F.broadcast(frequent_winners(digests, most_frequent))
    looked_up = digests.join(winners, "digest", "left")
    rest = looked_up.where(F.col("group_size").isNull()).select("doc_id", "digest")
    groups = rest.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    settled = looked_up.where(F.col("group_size").isNotNull()).unionByName(rest.join(groups, "digest"))
    return settled.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, most_frequent: int = MOST_FREQUENT) -> DataFrame:
    """The documents without exact copies, each with all its columns.

    Copies of frequent texts are dropped before any text is shuffled.  What is
    left is grouped by digest; of rows that also share the doc_id one stays.
    """
    digests = stored(docs.select("doc_id", text_digest().alias("digest")), "text_digests")
    winners = frequent_winners(digests, most_frequent).select(
        F.col("digest").alias("_digest"), F.col("keep_id").alias("_keep_id"))
    marked = docs.withColumn("_text_digest", text_digest())
    left = marked.join(F.broadcast(winners), F.col("_text_digest") == F.col("_digest"), "left").where(
        F.col("_digest").isNull() | F.col("doc_id").eqNullSafe(F.col("_keep_id")))
    best = Window.partitionBy("_text_digest").orderBy(F.col("doc_id").desc_nulls_last())
    return left.withColumn("_rank", F.row_number().over(best)).where("_rank = 1").select(*[docs[c] for c in docs.columns])
