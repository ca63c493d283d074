"""A manifest of a dataset: hash trees over all rows, with a witness by which any single row can be checked.

Rows are the leaves of one tree for each value of a column, and the roots of
these trees are the leaves of a last one.  A tree grows by appending.  Blocks
of consecutive leaves grow in parallel, and their roots are appended to the
next layer in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rechargescope.llm.shared import stored

DIGEST_BYTES = 32
#: Levels of the tree that one block of leaves spans.
BLOCK_HEIGHT = 12


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 of the columns' text: UTF-8 length, a colon and the value for each, or a dash for null."""
    parts = [F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in (c.cast("string") for c in columns)]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def parent(*children: bytes) -> bytes:
    """Digest of consecutive nodes, written one after the other in hexadecimal."""
    return hashlib.sha256(b"".join(children).hex().encode()).digest()


class GrowingTree:
    """A tree that grows leaf by leaf and keeps a witness for each: the siblings on its way up, as far as they exist.

    A subtree stays open until its sibling is complete.  Then each hands its
    digest to the witnesses of all leaves of the other.
    """

    def __init__(self, height: int):
        self.height, self.leaves = height, 0
        self.siblings = np.zeros((1 << height, height, DIGEST_BYTES), np.uint8)
        self.known = np.zeros((1 << height, height), bool)
        self.open: list[tuple[int, bytes, int]] = []  # level, digest and first leaf of each open subtree, highest first

    def append(self, digest: bytes) -> None:
        self.leaves += 1
        self._complete(0, digest, self.leaves - 1)

    def _complete(self, level: int, digest: bytes, first: int) -> None:
        while self.open and self.open[-1][0] == level:
            _, left, start = self.open.pop()
            self.siblings[start:first, level] = np.frombuffer(digest, np.uint8)
            self.siblings[first : self.leaves, level] = np.frombuffer(left, np.uint8)
            self.known[start : self.leaves, level] = True
            level, digest, first = level + 1, parent(left, digest), start
        self.open.append((level, digest, first))

    def close(self) -> bytes:
        """The root after the last leaf. A subtree that gets no sibling any more is hashed alone, level by level."""
        while self.open[-1][0] < self.height:
            level, digest, first = self.open.pop()
            self._complete(level + 1, parent(digest), first)
        return self.open[-1][1]

    def witnesses(self) -> pa.Array:
        """For each leaf the known siblings from the bottom up, one after the other."""
        known = self.known[: self.leaves]
        ends = np.cumsum(known.sum(axis=1)) * DIGEST_BYTES
        taken = self.siblings[: self.leaves][known].tobytes()
        return pa.Array.from_buffers(pa.binary(), self.leaves, [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(taken)])


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, each row's place in its ``tree`` from 0 in the given order, and ``n``, the size of the tree.

    Rows are dealt by ranges of (tree, order), so a tree of most rows is spread
    over all tasks; then only the sizes of these ranges are summed.
    """
    placed = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "line", F.monotonically_increasing_id()).withColumn("range", F.shiftright("line", 33)), "ordered_leaves")
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("tree", "range").agg(F.min("line").alias("first"), F.count("*").alias("size")).select(
        "tree", "range", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("size").over(Window.partitionBy("tree")).alias("n"))
    return placed.join(sizes, ["tree", "range"]).withColumn("at", F.col("line") + F.col("shift")).drop("line", "range", "shift")


def grown(leaves: DataFrame, height: int) -> DataFrame:
    """Append each tree's leaves (tree, at, n, digest, ...) in blocks; add ``witness``, and ``root`` to a block's last leaf."""
    block = 1 << height

    def finish(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        tree = GrowingTree(min(height, int(rows.column("n")[0].as_py() - 1).bit_length()))
        for digest in rows.column("digest").to_pylist():
            tree.append(digest)
        root = pa.array([None] * (rows.num_rows - 1) + [tree.close()], pa.binary())
        return pa.RecordBatch.from_arrays([*rows.columns, tree.witnesses(), root], [*rows.schema.names, "witness", "root"])

    def append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            at = batch.column("at").to_numpy()
            for start, stop in pairwise(sorted({0, batch.num_rows, *np.flatnonzero(at % block == 0).tolist()})):
                if held and at[start] % block == 0:
                    yield finish(held)
                    held = []
                held.append(batch.slice(start, stop - start))
        if held:
            yield finish(held)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema)
    blocks = leaves.withColumn("_block", F.shiftright("at", height)).repartition("tree", "_block").sortWithinPartitions("tree", "at")
    return stored(blocks.drop("_block").mapInArrow(append, f"{schema}, witness binary, root binary"), "witnesses")


def layered(leaves: DataFrame, height: int) -> tuple[DataFrame, DataFrame]:
    """The leaves with the witnesses of their blocks, and for each block (tree, block) its own witness and the tree's root."""
    layers = [grown(leaves, height)]
    while len(layers) < 2 or layers[-1].where(F.col("n") > 1 << height).limit(1).count():
        roots = layers[-1].where("root is not null")
        layers.append(grown(roots.select(
            "tree", F.shiftright("at", height).alias("at"), (F.shiftright(F.col("n") - 1, height) + 1).alias("n"), F.col("root").alias("digest")), height))
    above = None
    for layer in reversed(layers[1:]):
        nodes = layer.select("tree", F.col("at").alias("block"), "witness", "root")
        if above is None:
            tops = nodes.where("root is not null").select("tree", F.col("root").alias("top"))
            above = nodes.drop("root").join(tops, "tree").withColumnRenamed("top", "root")
        else:
            upper = above.select("tree", F.col("block").alias("upper"), F.col("witness").alias("rest"), F.col("root").alias("top"))
            above = nodes.drop("root").withColumn("upper", F.shiftright("block", height)).join(upper, ["tree", "upper"]).select(
                "tree", "block", F.concat("witness", "rest").alias("witness"), F.col("top").alias("root"))
    return layers[0].drop("root"), above


def manifest(docs: DataFrame, columns: list[str], tree: str = "lang", order: str = "doc_id", keep: dict[str, Column] | None = None,
             height: int = BLOCK_HEIGHT) -> DataFrame:
    """One row per document: its order column, ``leaf``, ``subroot``, ``root``, ``witness`` and its places in both trees.

    A leaf is the digest of ``columns``.  Leaves with an equal ``tree`` value
    form a tree, in the order of ``order`` (nulls first, ties by digest).  Two
    consecutive nodes have one parent; a last single one has its own.  Subroots
    form the last tree in bytewise order of ``tree``, null first.  ``witness``
    holds the siblings from leaf to root.  Repeated rows are leaves of their
    own, null and empty texts differ, and an empty table gives no rows.
    ``keep`` adds columns worked out from the documents.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    kept = keep or {}
    rows = docs.select(name.alias("tree"), F.col(order).alias("place"), leaf_digest([F.col(c) for c in columns]).alias("digest"),
                       *[value.alias(f"kept_{label}") for label, value in kept.items()])
    leaves, blocks = layered(numbered(stored(rows, "leaves"), ["place", "digest"]), height)
    subroots = stored(blocks.select("tree", "root").distinct(), "subroots")
    names, name_blocks = layered(numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")), ["name"]), height)
    top = names.withColumn("block", F.shiftright("at", height)).join(name_blocks.withColumnsRenamed({"witness": "rest"}), ["tree", "block"]).select(
        F.col("name").alias("tree"), F.col("at").alias("tree_at"), F.col("n").alias("trees"), F.concat("witness", "rest").alias("last"),
        F.col("digest").alias("subroot"), F.col("root").alias("whole"))
    above = stored(blocks.drop("root").join(top, "tree").withColumn("rest", F.concat("witness", "last")).drop("witness", "last"), "upper_witnesses")
    return leaves.withColumn("block", F.shiftright("at", height)).join(above, ["tree", "block"]).select(
        F.col("place").alias(order), F.col("digest").alias("leaf"), "subroot", F.col("whole").alias("root"), F.concat("witness", "rest").alias("witness"),
        "at", "n", "tree_at", "trees", *[F.col(f"kept_{label}").alias(label) for label in kept])


def folded(leaf: bytes, witness: bytes, places: list[tuple[int, int]]) -> bytes:
    """The root that a leaf and its witness give, through trees in which it has these places among so many nodes."""
    used = 0
    for at, n in places:
        while n > 1:
            if at ^ 1 < n:
                sibling = witness[used : used + DIGEST_BYTES]
                leaf, used = parent(sibling, leaf) if at & 1 else parent(leaf, sibling), used + DIGEST_BYTES
            else:
                leaf = parent(leaf)
            at, n = at >> 1, (n + 1) >> 1
    return leaf


def fold(rows: DataFrame, leaf: str = "leaf", into: str = "folded_root") -> DataFrame:
    """Add the root that each row of a manifest gives when its leaf is that of column ``leaf``."""

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in (leaf, "witness", "at", "n", "tree_at", "trees")]
            roots = [folded(own, witness, [(at, n), (tree_at, trees)]) for own, witness, at, n, tree_at, trees in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(roots, pa.binary())], [*batch.schema.names, into])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(climb, f"{schema}, `{into}` binary")
