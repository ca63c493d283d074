"""Near-duplicate embeddings by exact cosine, with an 8-bit product to pass over most pairs.

Vectors of a label are cut into blocks; each pair of blocks is a tile of its
own, so a label of any size spreads over the cluster.  In a tile all vectors
are rounded to 8-bit integers.  The norm of what rounding took away bounds the
error of a rounded product; only pairs that reach the threshold within that
bound are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargescope.llm.components import connected_components, link
from rechargescope.llm.shared import number_within, stored

BLOCK = 4096
LEAST_COSINE = 0.93


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Integers from -127 to 127, a scale per row, and the norm of each row's rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    rounded = np.rint(unit / scale[:, None])
    return rounded.astype(np.int8), scale, np.linalg.norm(unit - rounded * scale[:, None], axis=1)


def close_pairs(x: np.ndarray, y: np.ndarray, least: float, rows: int = 512):
    """Yield index arrays (i, j) of all pairs with cosine(x[i], y[j]) >= least, a strip of x at a time."""
    lengths_x, lengths_y = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    qx, sx, ex = quantise(x / lengths_x[:, None])
    qy, sy, ey = quantise(y / lengths_y[:, None])
    # Products of 8-bit integers add up exactly in a float of 24 bits up to this width.
    exact = np.float32 if x.shape[1] * 127**2 < 2**24 else np.float64
    right = qy.astype(exact).T
    for at in range(0, len(x), rows):
        strip = slice(at, at + rows)
        rough = (qx[strip].astype(exact) @ right).astype(np.float64) * sx[strip, None] * sy
        error = ex[strip, None] * (1 + ey) + ey + 1e-9
        i, j = np.nonzero(rough + error >= least)
        for part in range(0, len(i), 1 << 18):
            a, b = i[part : part + (1 << 18)] + at, j[part : part + (1 << 18)]
            close = np.einsum("nd,nd->n", x[a], y[b]) / (lengths_x[a] * lengths_y[b]) >= least
            yield a[close], b[close]


def link_embeddings(vectors: DataFrame, least: float = LEAST_COSINE, block: int = BLOCK) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Two vectors are linked when their labels are equal and not null and their
    cosine is ``least`` or more.  n_links counts the other vectors linked
    directly, equal ones included; component_id is the smallest vec_id that
    links reach.  Vectors that are null or zero, of another length than those
    they meet, or that hold nulls or non-finite numbers link with nothing and
    are their own component.  Equal vectors are compared once for all.
    """
    usable = F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.exists("embedding", lambda v: v != 0) & F.forall(
        "embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
    wide = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    wide = wide.withColumn("usable", F.coalesce(usable, F.lit(False)))
    distinct = stored(wide.where("usable").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")).withColumn("width", F.size("embedding")), "distinct_embeddings")

    numbered = number_within(distinct, ["label", "width"], ["id"], "place").withColumn("block", F.floor(F.col("place") / block).cast("int"))
    blocks = distinct.groupBy("label", "width").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    tiles = numbered.join(blocks, ["label", "width"]).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", "width", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "id", "copies", "embedding")

    def compare(tile: pa.Table) -> pa.Table:
        width = tile.column("width")[0].as_py()
        data = tile.column("embedding").combine_chunks().flatten().to_numpy().reshape(-1, width)
        ids, copies = tile.column("id").to_numpy(), tile.column("copies").to_numpy()
        order = np.argsort(ids, kind="stable")
        data, ids, copies, own = data[order], ids[order], copies[order], tile.column("block").to_numpy()[order]
        alone = tile.column("low")[0].as_py() == tile.column("high")[0].as_py()
        first = np.flatnonzero(own == tile.column("low")[0].as_py())
        second = first if alone else np.flatnonzero(own != tile.column("low")[0].as_py())
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i, j in close_pairs(data[first], data[second], least):
            a, b = first[i], second[j]
            a, b = a[a != b], b[a != b]
            links += np.bincount(a, copies[b], len(ids)).astype(np.int64)
            if not alone:
                links += np.bincount(b, copies[a], len(ids)).astype(np.int64)
            root = link(root, a, b)
        found = links > 0
        return pa.table({"id": ids[found], "links": links[found], "root": ids[root][found]})

    linked = stored(tiles.groupBy("label", "width", "low", "high").applyInArrow(compare, "id long, links long, root long"), "embedding_tiles")
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(linked.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = distinct.join(links, "id", "left").join(components, distinct["id"] == components["node"], "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    alone = wide.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    rows = wide.where("usable").join(known, ["label", "embedding"]).select("vec_id", "n_links", F.col("component").alias("component_id"))
    return rows.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
