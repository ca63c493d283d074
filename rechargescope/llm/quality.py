"""A quality classifier: gradient-boosted trees over histograms of document statistics.

Statistics come from the raw bytes of whole texts.  Training takes a bounded
sample of labelled rows; scoring walks all trees at once over flat arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargescope.llm.shared import in_small_batches, stored
from rechargescope.llm.textarrays import LOWER, gram_hashes, slices, span_hashes, text_bytes, words

#: Labelled rows that training may use at most, the ones with the smallest hash of their doc_id.
TRAINING_ROWS = 40_000
BINS = 64

_CLASSES = {
    "upper": list(range(65, 91)), "lower": list(range(97, 123)), "digit": list(range(48, 58)), "space": [32],
    "break": [10], "stop": [46], "comma": [44], "mark": [33, 63], "other_ascii": [*range(34, 44), 45, 47, *range(58, 63), 64, *range(91, 97), 124, 126],
    "brace": [123, 125, 59, 60, 62, 61], "wide": list(range(128, 256)),
}
_LINE_BREAK = 10


def text_statistics(column: pa.Array) -> np.ndarray:
    """A row of statistics per text: length, shares of byte classes, word shapes, and how much of it repeats."""
    data, offsets = text_bytes(column)
    sizes = np.diff(offsets)
    n = len(sizes)
    if not len(data):
        data, offsets, sizes = np.array([32], np.uint8), np.append(offsets, 1)[: n + 1], sizes

    def per_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
        return sums[at[1:]] - sums[at[:-1]]

    starts, ends, first = words(data, offsets)
    counts = np.diff(first)
    some, one_word = np.maximum(sizes, 1), np.maximum(counts, 1)
    out = [np.log1p(sizes), np.log1p(counts)]
    for members in _CLASSES.values():
        table = np.zeros(256, bool)
        table[members] = True
        out.append(per_text(table[data], offsets) / some)
    lengths = ends - starts
    initial, final = data[starts], data[ends - 1]
    capital = (initial >= 65) & (initial <= 90)
    second = data[np.minimum(starts + 1, len(data) - 1)]
    shouted = capital & (lengths > 1) & (second >= 65) & (second <= 90)
    mean = per_text(lengths, first) / one_word
    out += [mean, np.sqrt(np.maximum(per_text(lengths.astype(float) ** 2, first) / one_word - mean**2, 0))]
    out += [per_text(x, first) / one_word for x in (capital, shouted, np.isin(final, [33, 63]), final == 46, final == 44, lengths == 1, lengths > 15)]

    owner = np.repeat(np.arange(n), counts)
    hashes = span_hashes(LOWER[data], starts, ends)
    pairs = gram_hashes(hashes, 2)
    for values, whose, total in ((hashes, owner, counts), (pairs, owner[: len(pairs)], np.maximum(counts - 1, 0))):
        key = np.sort((values & np.uint64(0xFFFFFFFFFF)) | (whose.astype(np.uint64) << np.uint64(40)))
        edge = np.flatnonzero(np.diff(key, prepend=key[:1] ^ np.uint64(1)))
        run, whose = np.diff(edge, append=len(key)), (key[edge] >> np.uint64(40)).astype(np.int64)
        most = np.zeros(n)
        np.maximum.at(most, whose, run)
        out += [np.bincount(whose, minlength=n) / np.maximum(total, 1), most / np.maximum(total, 1)]
    breaks = np.flatnonzero(data == _LINE_BREAK)
    line_starts = np.unique(np.concatenate([offsets[:-1][sizes > 0], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    whose = np.searchsorted(offsets, line_starts, side="right") - 1
    whose = np.minimum(whose, n - 1)
    line_ends = np.append(line_starts[1:], len(data))
    lines = span_hashes(data, line_starts, line_ends)
    key = np.unique((lines & np.uint64(0xFFFFFFFFFF)) | (whose.astype(np.uint64) << np.uint64(40)))
    n_lines = np.bincount(whose, minlength=n)
    out += [np.bincount((key >> np.uint64(40)).astype(np.int64), minlength=n) / np.maximum(n_lines, 1), some / np.maximum(n_lines, 1)]
    return np.stack(out, axis=1).astype(np.float32)


@dataclass
class Forest:
    """Trees of equal depth in flat arrays: node i of a tree has its children at 2 i + 1 and 2 i + 2."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); larger values go right
    leaf: np.ndarray  # (trees, leaves)
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        depth = int(np.log2(self.leaf.shape[1]))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.15, least: float = 5.0) -> Forest:
    """Boost trees on the logistic loss; splits are sought in histograms of ``BINS`` quantile bins per statistic."""
    if not len(y):
        return Forest(np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 2)), 0.0)
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).astype(np.float32).T
    binned = np.stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(edges)], axis=1)
    columns, inner = x.shape[1], 2**depth - 1
    flat = binned + np.arange(columns) * BINS
    share = np.clip(y.mean(), 0.01, 0.99)
    forest = Forest(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    total = np.full(len(y), forest.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = ((node - first) * columns * BINS)[:, None] + flat
            g, h = (np.bincount(at.ravel(), np.repeat(v, columns), width * columns * BINS).reshape(width, columns, BINS)
                    for v in (gradient, weight))
            gl, hl = g.cumsum(2)[..., :-1], h.cumsum(2)[..., :-1]
            gt, ht = g.sum(2)[..., None], h.sum(2)[..., None]
            gain = gl**2 / (hl + 1) + (gt - gl) ** 2 / (ht - hl + 1) - gt**2 / (ht + 1)
            gain[(hl < least) | (ht - hl < least)] = 0
            best = gain.reshape(width, -1).argmax(1)
            found = gain.reshape(width, -1)[np.arange(width), best] > 1e-9
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            forest.feature[t, first : first + width] = feature
            forest.threshold[t, first : first + width] = np.where(found, edges[feature, cut], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), forest.feature[t, node]] > forest.threshold[t, node])
        leaf = node - inner
        forest.leaf[t] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        total += forest.leaf[t, leaf]
    return forest


def is_held_out(doc_id: Column) -> Column:
    """A third of all documents, by the CRC-32 of the doc_id as text; they are never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each whole text as an array of floats."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            x = text_statistics(piece.column("text"))
            values = pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id").cast(pa.int64()), values], ["doc_id", "statistics"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, statistics array<float>")


def training_labels(labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id and quality of usable labels outside the held-out third, ``training_rows`` at most."""
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    return known.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(training_rows)


def train(statistics: DataFrame, chosen: DataFrame) -> Forest:
    """Fit the trees to the documents that ``training_labels`` chose."""
    sample = statistics.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "quality").toArrow()
    if not sample.num_rows:
        return fit_forest(np.zeros((0, 1), np.float32), np.zeros(0))
    values = sample.column("statistics").combine_chunks()
    return fit_forest(values.flatten().to_numpy().reshape(sample.num_rows, -1), sample.column("quality").to_numpy().astype(float))


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5).

    Only the text decides a score.  Null and empty texts are scored as texts of
    length 0; equal texts get equal scores.  Labels other than 0 and 1 are
    ignored; without any usable label every score is 0.5.
    """
    statistics = stored(document_statistics(docs), "document_statistics")
    forest = docs.sparkSession.sparkContext.broadcast(train(statistics, training_labels(labels, training_rows)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("statistics").flatten().to_numpy().reshape(batch.num_rows, -1) if batch.num_rows else np.zeros((0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(forest.value.score(x))], ["doc_id", "score"])

    scored = statistics.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """The documents whose text scores ``least`` or more, with all their columns, in one pass after training.

    Each text is scored where it is read, so no text is shuffled.  Null and
    empty texts are scored as texts of length 0, and without any usable label
    every document stays.
    """
    docs, chosen = in_small_batches(docs), stored(training_labels(labels, training_rows), "training_labels")
    statistics = document_statistics(docs.join(F.broadcast(chosen), "doc_id", "left_semi"))
    forest = docs.sparkSession.sparkContext.broadcast(train(statistics, chosen))

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            yield piece.filter(pa.array(forest.value.score(text_statistics(piece.column("text"))) >= least))

    return docs.mapInArrow(good, docs.schema)
