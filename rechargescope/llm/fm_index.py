"""A compressed full-text index over words, and the removal of word sequences that occur earlier in a corpus.

The index holds the Burrows-Wheeler transform of a shard in a wavelet tree of
packed bits.  Backward search steps through a window from its last word to its
first; the range that is left holds all places where the window occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rechargescope.llm.repeats import Shard, Units, covered, repeated_spans
from rechargescope.llm.suffix_arrays import suffix_order
from rechargescope.llm.textarrays import ranges, slices, span_hashes, text_bytes, words

WINDOW_WORDS = 20
ANCHOR_WORDS = 6


class WaveletTree:
    """Rank of a symbol in any prefix of a sequence, from one packed row of bits per bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.levels = max(1, int(symbols.max(initial=0)).bit_length())
        self.bits, self.before, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            bit = (symbols >> level) & 1
            packed = np.packbits(bit.astype(bool), bitorder="little")
            packed = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(np.uint64)
            self.bits.append(packed)
            self.before.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]]).astype(np.int32))
            self.zeros.append(int(len(bit) - bit.sum()))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where a prefix's end comes to lie among equal symbols, once all levels have parted the others."""
        for level, bits, before, zeros in zip(reversed(range(self.levels)), self.bits, self.before, self.zeros, strict=True):
            word = at >> 6
            ones = before[word] + np.bitwise_count(bits[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where((symbol >> level) & 1, zeros + ones, at - ones)
        return at


class FMIndex:
    """Backward search in one text of integer symbols above 0; 0 parts its pieces."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.order, _ = suffix_order(symbols, depth)
        counts = np.bincount(symbols)
        self.tree = WaveletTree(symbols[self.order - 1])
        # From a place among equal symbols in the tree to the place among suffixes that begin with the symbol.
        every = np.arange(len(counts))
        self.shift = np.cumsum(counts) - counts - self.tree.follow(every, np.zeros(len(counts), np.int64))

    def search(self, symbols: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with the ``length`` symbols before each end. It is (0, 1) for a window found once only."""
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.order))
        live = np.arange(len(ends))
        for back in range(1, length + 1):
            symbol = symbols[ends[live] - back]
            low[live] = self.tree.follow(symbol, low[live]) + self.shift[symbol]
            high[live] = self.tree.follow(symbol, high[live]) + self.shift[symbol]
            # A range of one is the window itself and can't widen again.
            single = high[live] - low[live] < 2
            low[live[single]], high[live[single]] = 0, 1
            live = live[~single]
        return low, high


def windows_earlier(shard: Shard, length: int = WINDOW_WORDS) -> np.ndarray:
    """Whether each window occurs in an earlier stretch of the shard too."""
    starts, ends, first = words(shard.data, shard.first)
    names = np.unique(span_hashes(shard.data, starts, ends), return_inverse=True)[1] + 1
    counts = np.diff(first)
    # A 0 after each stretch keeps windows from running into the next.
    at = ranges(first[:-1] + np.arange(len(counts)), counts)
    text = np.zeros(len(names) + len(counts), np.int64)
    text[at] = names
    index = FMIndex(text, length)
    begin = ranges(first[:-1] + np.arange(len(counts)), shard.windows)
    low, high = index.search(text, begin + length, length)
    several = np.flatnonzero(high - low > 1)
    out = np.zeros(len(begin), bool)
    if len(several):
        # Ranges of different windows of one length don't overlap; each one's first place is its smallest.
        lows, which = np.unique(low[several], return_inverse=True)
        highs = np.zeros(len(lows), np.int64)
        highs[which] = high[several]
        edges = np.stack([lows, np.minimum(highs, len(index.order))], axis=1).ravel()
        places = np.append(index.order, len(text))
        out[several] = np.minimum.reduceat(places, edges)[::2][which] < begin[several]
    return out


def read_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every word is a symbol."""
    starts, ends, first = words(data, offsets)
    return span_hashes(data, starts, ends), starts, ends, first


def remove_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256 and kept (the kept words joined by single spaces).

    A word goes if it lies in a window of ``window`` words that also starts
    earlier: in a document of a smaller doc_id, or before in the same one.  The
    first occurrence stays.  Words are runs of anything but ASCII white space,
    unchanged.  Null and blank texts have no words.  Rows that repeat a doc_id
    and its text count as one document; documents with a null doc_id are neither
    searched nor changed.
    """
    spans = repeated_spans(docs, Units(read_words, window, anchor), lambda shard: windows_earlier(shard, window), first_stays=True)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            data, offsets = text_bytes(piece.column("text"))
            starts, ends, first = words(data, offsets)
            stays = ~covered(piece.column("spans"), first)
            sums = np.concatenate([[0], np.cumsum(stays)])[first]
            # Every kept word takes one byte more, its space; the last one's is cut off.
            low, size = starts[stays], (ends - starts)[stays]
            wide = np.append(data, np.uint8(32))[ranges(low, size + 1)]
            edges = np.concatenate([[0], np.cumsum(size + 1)])
            wide[edges[1:] - 1] = 32
            joined, at = wide.tobytes(), edges[sums]
            texts = [joined[a : max(a, b - 1)] for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").cast(pa.int64()), pa.array(np.diff(first)), pa.array(np.diff(first) - np.diff(sums)),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts]), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")
