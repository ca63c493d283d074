"""Suffix arrays in numpy, and the removal of long byte strings that occur elsewhere in a corpus.

A shard's suffix array comes from Larsson and Sadakane's refinement, which stops
at the length of a string: suffixes that still share a rank begin with equal
strings.  A shard that outgrows its limit is cut into several suffix arrays,
whose strings are merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rechargescope.llm.repeats import Shard, Units, covered, repeated_spans
from rechargescope.llm.textarrays import BYTE_SYMBOLS, ranges, slices, text_bytes

STRING_BYTES = 200
ANCHOR_BYTES = 48
#: Bytes of one suffix array; its working arrays take some 100 times as much.
ARRAY_BYTES = 2 << 20


def suffix_order(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order of their first ``depth`` symbols, and each suffix's rank, equal where all of these are equal.

    Each round sorts the suffixes that still share a rank by the rank of what
    follows the part compared so far, which doubles that part.  The last round
    looks back a little, so that it ends at ``depth``.
    """
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    rank, bits, have = rank + 1, int(rank.max(initial=0) + 1).bit_length(), 1
    width = bits
    while 2 * width < 63 and have < depth:
        # While codes are short, two ranks side by side are the next rank. Nothing follows the end, which counts as 0.
        step = min(have, depth - have)
        rank = (rank << width) | np.append(rank[step:], np.zeros(min(step, n), np.int64))
        have, width = have + step, 2 * width
    order = np.argsort(rank)
    ordered = rank[order]
    new = np.diff(ordered, prepend=ordered[:1] - 1) != 0
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    while have < depth:
        shared = np.flatnonzero(~new | np.append(~new[1:], False))
        if not len(shared):
            break
        part, step = order[shared], min(have, depth - have)
        following = np.where(part + step < n, rank[np.minimum(part + step, n - 1)] + 1, 0)
        key = rank[part] * (n + 1) + following
        by = np.argsort(key)
        order[shared], key = part[by], key[by]
        new[shared] = np.diff(key, prepend=key[:1] - 1) != 0
        rank[order[shared]] = shared[np.maximum.accumulate(np.where(new[shared], np.arange(len(shared)), 0))]
        have += step
    return order, rank


class SortedStrings:
    """The distinct strings of ``size`` bytes at given places of some texts, in order, with how often each occurs."""

    def __init__(self, data: np.ndarray, first: np.ndarray, windows: np.ndarray, copies: np.ndarray, size: int):
        self.data, self.size = data, size
        _, rank = suffix_order(data, size)
        starts = ranges(first[:-1], windows)
        # Strings that run into the next text are no strings: only places in windows count.
        rank = rank[starts]
        total = np.bincount(rank, np.repeat(copies, windows), len(data))
        used = total > 0
        self.total = total[used].astype(np.int64)
        self.string = (np.cumsum(used) - 1)[rank]
        self.place = np.empty(len(self.total), np.int64)
        self.place[self.string] = starts

    def counts_of(self, other: SortedStrings) -> np.ndarray:
        """How often each of the other's distinct strings occurs here, by binary search among these."""
        low, high = np.zeros(len(other.place), np.int64), np.full(len(other.place), len(self.place))
        found = np.zeros(len(low), np.int64)
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            sign = self._compare(self.place[middle], other, other.place[open_])
            found[open_[sign == 0]] = self.total[middle[sign == 0]]
            low[open_[sign < 0]] = middle[sign < 0] + 1
            high[open_[sign > 0]] = middle[sign > 0]
            open_ = open_[(sign != 0) & (low[open_] < high[open_])]
        return found

    def _compare(self, mine: np.ndarray, other: SortedStrings, theirs: np.ndarray) -> np.ndarray:
        sign, same = np.zeros(len(mine), np.int64), np.arange(len(mine))
        for at in range(0, self.size, 8):
            span = np.arange(at, min(at + 8, self.size))
            a, b = self.data[mine[same][:, None] + span].astype(np.int64), other.data[theirs[same][:, None] + span].astype(np.int64)
            differ = a != b
            where = differ.argmax(axis=1)
            rows = np.arange(len(same))
            sign[same] = np.sign(a[rows, where] - b[rows, where])
            same = same[~differ.any(axis=1)]
            if not len(same):
                break
        return sign


def strings_elsewhere(shard: Shard, size: int = STRING_BYTES, array_bytes: int = ARRAY_BYTES) -> np.ndarray:
    """Whether each window's string occurs more than once in the shard."""
    part = shard.first[:-1] // array_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    arrays = []
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        first = shard.first[low : high + 1]
        arrays.append(SortedStrings(shard.data[first[0] : first[-1]], first - first[0], shard.windows[low:high], shard.copies[low:high], size))
    out = []
    for mine in arrays:
        total = mine.total.copy()
        for other in arrays:
            if other is not mine:
                total += other.counts_of(mine)
        out.append(total[mine.string] > 1)
    return np.concatenate(out)


def read_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every byte is a symbol."""
    at = np.arange(len(data))
    return BYTE_SYMBOLS[data], at, at + 1, offsets


def remove_repeated_strings(docs: DataFrame, size: int = STRING_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the remaining bytes).

    A byte goes if it lies in a string of ``size`` bytes that also starts
    anywhere else in the corpus, in the same document or another; all copies
    go.  Strings never cross documents.  Null texts are empty.  Shorter texts
    stay whole.  Rows that repeat a doc_id and its text count as one document;
    documents with a null doc_id are neither searched nor changed.
    """
    spans = repeated_spans(docs, Units(read_bytes, size, anchor), lambda shard: strings_elsewhere(shard, size), first_stays=False)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            data, offsets = text_bytes(piece.column("text"))
            gone = covered(piece.column("spans"), offsets)
            sums = np.concatenate([[0], np.cumsum(gone)])
            opens = gone & ~np.append(False, gone[:-1])
            edge = offsets[:-1][np.diff(offsets) > 0]
            opens[edge] = gone[edge]
            opened = np.concatenate([[0], np.cumsum(opens)])
            left = offsets - sums[offsets]
            kept = data[~gone].tobytes()
            texts = [kept[a:b] for a, b in zip(left[:-1], left[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").cast(pa.int64()), pa.array(np.diff(offsets)), pa.array(np.diff(sums[offsets])), pa.array(np.diff(opened[offsets])),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts]), pa.array(texts, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
