"""Connected components of a graph of any size, on Spark for whole graphs and in numpy for one tile of it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargescope.llm.shared import stored


def link(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of a[i] and b[i] for all i. root[x] is the smallest member of x's set, before and after."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            break
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    return root


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node that it reaches) for every node of the edges (a, b) that has a smaller one.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Both only need
    each node's minimum, which is taken before rows are shuffled, so a node
    with very many edges is no burden.  Every round is stored, and nothing but
    two sums reaches the driver.  Nulls and edges from a node to itself are
    ignored.
    """

    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        least = larger.groupBy("node").agg(F.min("other").alias("least"))
        smaller = larger.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        edges = stored(smaller.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b"))).where("a <> b").distinct(), "components")
