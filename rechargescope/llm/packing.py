"""Pack documents into padded batches whose length buckets waste the least padding.

One histogram of all lengths goes to a dynamic programme that picks the bucket
boundaries with the least total padding.  Inside a bucket, documents fill
batches of a fixed token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargescope.llm.shared import number_within

BUCKETS = 16
TOKENS_PER_BATCH = 65_536


def byte_tokens(text: str = "text") -> Column:
    """Length for a byte-level model: UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def rounded_up(length: Column) -> Column:
    """Length rounded up to one of 64 steps per power of two, so that a histogram has some 2,000 bins at most."""
    step = F.greatest(F.lit(0), F.floor(F.log2(F.greatest(length, F.lit(1)))) - 6)
    width = F.pow(F.lit(2.0), step)
    return F.greatest(F.lit(1), F.ceil(length / width) * width).cast("long")


def best_boundaries(tops: np.ndarray, counts: np.ndarray, buckets: int) -> np.ndarray:
    """Of ascending bin tops, those that bound at most ``buckets`` buckets with the least total padding."""
    n = len(tops)
    before = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    # cost[j] after a round: least padded tokens of bins 0..j-1 in that many buckets.
    cost, choice = np.concatenate([[0.0], np.full(n, np.inf)]), []
    for _ in range(min(buckets, n)):
        # Row j, column i: the last bucket holds bins i..j and is padded to tops[j].
        total = cost[None, :n] + tops[:, None] * (before[1:, None] - before[None, :n])
        total[np.triu_indices(n, 1)] = np.inf
        first = total.argmin(axis=1)
        choice.append(first)
        cost = np.concatenate([[np.inf], total[np.arange(n), first]])
    ends, j = [], n
    for first in reversed(choice):
        if j == 0:
            break
        ends.append(j - 1)
        j = int(first[j - 1])
    return tops[ends[::-1]]


def pack(docs: DataFrame, length: Column | None = None, buckets: int = BUCKETS,
         tokens_per_batch: int = TOKENS_PER_BATCH, order: str | None = None) -> DataFrame:
    """All documents with n_tokens, bucket_tokens (their padded length), batch, row_in_batch and padding.

    A batch (bucket_tokens, batch) holds as many documents of one bucket as
    the token budget allows.  Longer documents than the budget stay whole, each
    in a batch of its own.  Empty and null texts have length 0 and pad to the
    smallest bucket.  Documents fill the batches of a bucket in ascending order
    of the column ``order`` (whole numbers from 0, nulls last), or without one
    shuffled by a hash of doc_id.
    Boundaries are lengths of documents: the longest one of each of some 2,000
    length ranges may be one.  Columns of the documents that are named like
    these results are replaced.  No documents give no rows.
    """
    rows = docs.withColumn("n_tokens", byte_tokens() if length is None else length)
    histogram = rows.groupBy(rounded_up(F.col("n_tokens")).alias("bin")).agg(
        F.count("*").alias("count"), F.greatest(F.lit(1), F.max("n_tokens")).alias("longest")).orderBy("bin").collect()
    tops = np.array([r["longest"] for r in histogram], dtype=np.int64)
    ends = best_boundaries(tops, np.array([r["count"] for r in histogram]), buckets) if len(tops) else tops
    bounds = F.array(*[F.lit(int(x)) for x in ends]).cast("array<long>")
    bucket = F.array_min(F.filter(bounds, lambda b: b >= F.col("n_tokens")))
    rows = number_within(rows.withColumn("bucket_tokens", bucket), ["bucket_tokens"], ["doc_id"], "_place", few_groups=True, along=order)
    room = F.greatest(F.lit(1), F.floor(F.lit(tokens_per_batch) / F.col("bucket_tokens")))
    made = {"n_tokens", "bucket_tokens", "batch", "row_in_batch", "padding"}
    return rows.select(
        *[F.col(c) for c in docs.columns if c.lower() not in made], "n_tokens", "bucket_tokens", F.floor(F.col("_place") / room).alias("batch"),
        F.pmod("_place", room).alias("row_in_batch"), (F.col("bucket_tokens") - F.col("n_tokens")).alias("padding"))
