"""Toxicity by weak supervision: rough voters, a model of how far each can be trusted, and a linear classifier.

A voter fires on a text that holds a certain stem or pattern.  The stems come
from the labelled texts.  A generative model then explains all votes of a
sample, labelled or not, by a hidden class: how often each voter fires in
either class, and which voters fire together anyway.  What it believes of each
text trains the classifier, which scores all texts in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargescope.llm.shared import stored
from rechargescope.llm.textarrays import slices, span_hashes, text_bytes, words

#: Labelled texts that are learnt from at most, and as many others at most, those with the smallest hash of their doc_id.
TRAINING_ROWS = 10_000
#: First letters of a word that make a stem.
STEMS = np.array([4, 5, 6, 7, 8])
LEXICON = 250
#: Least log-likelihood ratio of a stem. Among the stems of a small sample, smaller ones come up by chance.
LEAST_SURPRISE = 12.0
#: Odds that a label is right, as a logarithm. It counts as one more voter.
LABEL_TRUST = 3.0

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the CRC-32 of the doc_id as text; nothing is learnt from them."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def stems(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the first 4 to 8 letters of each word, the texts that they are in, and each text's number of words."""
    data = _LETTERS[data]
    starts, ends, first = words(data, offsets)
    counts = np.diff(first)
    owner, begins = (np.tile(x, len(STEMS)) for x in (np.repeat(np.arange(len(counts)), counts), starts))
    stops = (starts + STEMS[:, None]).ravel()
    long_enough = stops <= np.tile(ends, len(STEMS))
    return span_hashes(data, begins[long_enough], stops[long_enough]).view(np.int64), owner[long_enough], counts


def patterns(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each text shouts (two capitals), exclaims (two marks), masks a letter (``i*t``) and stretches one (``sooo``)."""
    letter, capital, mark = _LETTERS[data] != 32, (data >= 65) & (data <= 90), data == 33
    found = np.zeros((4, len(data) + 1), np.int64)
    if len(data) > 2:
        found[0, 2:] = capital[1:] & capital[:-1]
        found[1, 2:] = mark[1:] & mark[:-1]
        found[2, 3:] = letter[2:] & np.isin(data[1:-1], [35, 36, 42, 64]) & letter[:-2]
        found[3, 3:] = letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    sums = found.cumsum(axis=1)
    return (sums[:, offsets[1:]] - sums[:, offsets[:-1]]).T


def features(column: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """For each text how often it holds each stem of the (ascending) lexicon and each pattern: as a logarithm, then per 100 words."""
    data, offsets = text_bytes(column)
    keys, owner, counts = stems(data, offsets)
    at = np.minimum(np.searchsorted(lexicon, keys), max(len(lexicon) - 1, 0))
    known = lexicon[at] == keys if len(lexicon) else np.zeros(len(keys), bool)
    hits = np.bincount(owner[known] * len(lexicon) + at[known], minlength=len(counts) * len(lexicon)).reshape(len(counts), len(lexicon))
    hits = np.concatenate([hits, patterns(data, offsets)], axis=1)
    return np.concatenate([np.log1p(hits), np.minimum(100 * hits / np.maximum(counts, 20)[:, None], 5)], axis=1).astype(np.float32)


def surprise(toxic: Column, clean: Column, all_toxic: int, all_clean: int) -> Column:
    """Log-likelihood ratio of a stem's texts against an even spread over toxic and clean ones; 0 if the toxic ones have fewer."""
    share = (toxic + clean) / (all_toxic + all_clean)

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    total = (part(toxic, share * all_toxic) + part(clean, share * all_clean)
             + part(all_toxic - toxic, (1 - share) * all_toxic) + part(all_clean - clean, (1 - share) * all_clean))
    return F.when(toxic * all_clean > 2 * clean * all_toxic, total).otherwise(0.0)


def learn_lexicon(sample: DataFrame, size: int = LEXICON) -> np.ndarray:
    """Hashes of the stems that most set toxic texts apart from clean ones, ascending."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            keys, owner, _ = stems(*text_bytes(piece.column("text")))
            order = np.lexsort((owner, keys))
            keys, owner = keys[order], owner[order]
            new = (np.diff(keys, prepend=~keys[:1]) != 0) | (np.diff(owner, prepend=-1) != 0)
            names, where = np.unique(keys[new], return_inverse=True)
            toxic = np.bincount(where, piece.column("toxic").to_numpy()[owner[new]], len(names)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(toxic), pa.array(np.bincount(where, minlength=len(names)) - toxic)], ["stem", "toxic", "clean"])

    labelled = sample.where("toxic is not null")
    all_toxic, rows = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not 0 < all_toxic < rows:
        return np.empty(0, np.int64)
    seen = labelled.select("text", "toxic").mapInArrow(count, "stem long, toxic long, clean long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    best = seen.where("toxic > 2").select("stem", surprise(F.col("toxic"), F.col("clean"), all_toxic, rows - all_toxic).alias("surprise"))
    top = best.where(F.col("surprise") >= LEAST_SURPRISE).orderBy(F.desc("surprise"), "stem").limit(size).toArrow()
    return np.sort(top.column("stem").to_numpy())


def companions(votes: np.ndarray, belief: np.ndarray, least: float = 10.0) -> np.ndarray:
    """For each voter the one before it that it depends on most within the classes, or -1.

    These are the edges of the spanning tree with the most mutual information.
    """
    n = votes.shape[1]
    shared = np.zeros((n, n))
    for weight in (belief, 1 - belief):
        total, both = weight.sum(), (votes * weight[:, None]).T @ votes
        one, other = np.diag(both)[:, None], np.diag(both)[None]
        for seen, a, b in ((both, one, other), (one - both, one, total - other), (other - both, total - one, other), (total - one - other + both, total - one, total - other)):
            seen = np.maximum(seen, 0) + 0.1
            shared += seen * np.log(seen * total / np.maximum(a * b, 0.1))
    parent, nearest, strength, waiting = np.full(n, -1), np.zeros(n, int), shared[0].copy(), np.arange(n) > 0
    for _ in range(n - 1):
        voter = int(np.argmax(np.where(waiting, strength, -np.inf)))
        parent[voter] = nearest[voter] if strength[voter] > least else -1
        waiting[voter] = False
        closer = shared[voter] > strength
        strength, nearest = np.where(closer, shared[voter], strength), np.where(closer, voter, nearest)
    return parent


def believed(votes: np.ndarray, labels: np.ndarray, rounds: int = 10) -> np.ndarray:
    """How likely each text is toxic, from its votes and from its label where it has one (else NaN).

    Starts from the labels, then in turn estimates how often each voter fires
    in either class, given the voter that it depends on, and classifies again.
    """
    belief = np.where(np.isnan(labels), np.nanmean(labels), labels)
    told = LABEL_TRUST * np.where(np.isnan(labels), 0, 2 * labels - 1)
    for turn in range(rounds):
        if turn < 3:
            parent = companions(votes, belief)
            given = np.where(parent >= 0, votes[:, parent], 0)
        odds = told.copy()
        for sign, weight in ((1, belief), (-1, 1 - belief)):
            overall = (weight @ votes + 0.1) / (weight.sum() + 1)
            fires = [(weight @ (side * votes) + 2 * overall) / (weight @ side + 2) for side in (1 - given, given)]
            rate = np.clip(np.where(given > 0, fires[1], fires[0]), 1e-4, 1 - 1e-4)
            odds += sign * (np.log((weight.sum() + 1) / (len(votes) + 2)) + np.log(np.where(votes > 0, rate, 1 - rate)).sum(axis=1))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


@dataclass
class Classifier:
    """A weight for each feature of ``features``."""

    lexicon: np.ndarray
    weights: np.ndarray
    start: float

    def score(self, column: pa.Array) -> np.ndarray:
        if not len(self.weights):
            return np.zeros(len(column))
        return 1 / (1 + np.exp(-np.clip(features(column, self.lexicon) @ self.weights + self.start, -30, 30)))


def fit_linear(x: np.ndarray, belief: np.ndarray, penalty: float = 1.0, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Logistic regression on beliefs instead of labels, by Newton's method."""
    x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
    weights, ridge = np.zeros(x.shape[1]), np.diag([*[penalty] * (x.shape[1] - 1), 1e-6])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve((x * np.maximum(p * (1 - p), 1e-5)[:, None]).T @ x + ridge, x.T @ (belief - p) - ridge @ weights)
    return weights[:-1], float(weights[-1])


def training_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """text and toxic (null if unknown) of ``rows`` labelled documents and as many others at most, none of them held out."""
    usable = F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id"))
    known = labels.where(usable & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    others = docs.where(usable).select("doc_id", F.lit(None).cast("int").alias("toxic"))
    chosen = [part.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for part in (known, others)]
    both = chosen[0].unionByName(chosen[1]).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))  # 2 * rows at most
    return docs.select("doc_id", "text").join(F.broadcast(stored(both, "toxicity_sample_ids")), "doc_id")


def train(sample: DataFrame) -> Classifier:
    """Learn the lexicon, the voters' reliability and the classifier from ``training_sample``."""
    lexicon = learn_lexicon(sample)
    if not len(lexicon):
        return Classifier(lexicon, np.empty(0), 0.0)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            x = features(piece.column("text"), lexicon).astype(np.float16)
            yield pa.RecordBatch.from_arrays([piece.column("toxic"), pa.array([row.tobytes() for row in x], pa.binary())], ["toxic", "features"])

    rows = sample.select("text", "toxic", "doc_id").sort("doc_id", "toxic", "text").select("text", "toxic").mapInArrow(measure, "toxic int, features binary").toArrow()
    x = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float16).reshape(rows.num_rows, -1).astype(np.float64)
    votes = (x[:, : x.shape[1] // 2] > 0).astype(np.float64)
    belief = believed(votes, rows.column("toxic").to_numpy().astype(np.float64))
    return Classifier(lexicon, *fit_linear(x, belief))


def score_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5).

    Only the text decides a score, so equal texts have equal scores, and null
    and empty texts that of no words.  Labels other than 0 and 1 are ignored.
    Where no stem sets labelled toxic texts apart from clean ones, every score
    is 0.
    """
    classifier = docs.sparkSession.sparkContext.broadcast(train(stored(training_sample(docs, labels, training_rows), "toxicity_sample")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([piece.column("doc_id").cast(pa.int64()), pa.array(classifier.value.score(piece.column("text")))], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
