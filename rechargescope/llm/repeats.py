"""Find passages that occur more than once in a corpus, for operators that bring their own index of a shard.

Every window of a fixed number of symbols has an anchor, its run of symbols with
the smallest hash.  Equal windows have equal anchors, so a window whose anchor
occurs once in the corpus is unique.  Windows in a row with equal anchors form a
stretch.  Stretches with repeated anchors are dealt out by anchor: whatever can
match meets in one shard, and equal stretches are sent there once for all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargescope.llm.shared import stored, task_count
from rechargescope.llm.shared_keys import binary_pieces, repeated_keys
from rechargescope.llm.textarrays import ranges, row_groups, sequence_hashes, slices, sliding_min, text_bytes

#: Longest stretch of periodic text, in multiples of a window.
STRETCH_WINDOWS = 4
#: Symbols of one shard, about. A frequent anchor's may be larger, since all its stretches meet.
SHARD_SYMBOLS = 1 << 19


@dataclass
class Shard:
    """Stretches of text that may match: bytes of all, where each begins, its number of windows, and how often it occurs.

    They are in order of doc_id and position, of the first occurrence each.
    """

    data: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    copies: np.ndarray


@dataclass
class Units:
    """How an operator cuts texts: ``read`` gives a hash per symbol, its first and last byte, and each text's first symbol."""

    read: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    window: int
    anchor: int


def stretches(symbols: np.ndarray, first: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, hash of all symbols, text, first symbol and number of windows of each stretch."""
    counts = np.diff(first)
    held = np.maximum(counts - window + 1, 0)
    if not held.any():
        return tuple(np.empty(0, np.int64) for _ in range(5))
    at = np.arange(len(symbols) - anchor + 1)
    grams = sequence_hashes(symbols, at, at + anchor)
    place = np.uint64((1 << len(symbols).bit_length()) - 1)
    # The position in the low bits makes the leftmost of equal runs the anchor.
    smallest = (sliding_min((grams & ~place) | at.astype(np.uint64), window - anchor + 1) & place).astype(np.int64)
    starts = ranges(first[:-1], held)
    owner = np.repeat(np.arange(len(counts)), held)
    anchors = smallest[starts]
    key, other = grams[anchors], np.diff(owner, prepend=-1) != 0
    run = np.flatnonzero((np.diff(key, prepend=~key[:1]) != 0) | other)
    # In periodic text the anchor moves on all the time but stays the same. The first move opens a stretch, so that its key
    # counts as repeated, and then every few windows do.
    size = np.diff(run, append=len(starts))
    moved = np.flatnonzero(np.diff(anchors, prepend=anchors[:1]) != 0)
    at_run = np.searchsorted(run, moved, side="right") - 1
    inside = moved > run[at_run]
    again, at = np.unique(at_run[inside], return_index=True)
    opens = moved[inside][at]
    pieces = -(-(run[again] + size[again] - opens) // (STRETCH_WINDOWS * window))
    new = np.sort(np.concatenate([run, np.repeat(opens, pieces) + STRETCH_WINDOWS * window * ranges(np.zeros(len(pieces), np.int64), pieces)]))
    n = np.diff(new, append=len(starts))
    begin = starts[new]
    whole = sequence_hashes(symbols, begin, begin + n - 1 + window)
    return key[new].view(np.int64), whole.view(np.int64), owner[new], begin - first[owner[new]], n


def _groups(entries: np.ndarray) -> np.ndarray:
    """Columns doc_id, start, windows, key, copies and leads (1 for the first occurrence of each distinct stretch)."""
    order = np.lexsort((entries[3], entries[2], entries[1], entries[0]))
    key, whole, doc, start, n = entries[:, order]
    new = (np.diff(key, prepend=~key[:1]) != 0) | (np.diff(whole, prepend=~whole[:1]) != 0)
    again = ~new & (np.diff(doc, prepend=~doc[:1]) == 0) & (np.diff(start, prepend=~start[:1]) == 0)  # a repeated row
    key, doc, start, n, new = key[~again], doc[~again], start[~again], n[~again], new[~again]
    group = np.cumsum(new) - 1
    return np.stack([doc, start, n, key, np.bincount(group, minlength=0)[group] if len(group) else group, new.astype(np.int64)])


def repeated_spans(docs: DataFrame, units: Units, repeated: Callable[[Shard], np.ndarray], first_stays: bool) -> DataFrame:
    """doc_id and spans: an array of (start, stop) in symbols, the windows that occur elsewhere (or earlier).

    ``repeated`` says for all windows of a shard, one stretch after the other,
    whether they are to be reported.  Of equal stretches it sees the first, with
    the number of all; the others are reported as a whole, and so is the first
    unless ``first_stays``.
    """
    window = units.window

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for piece in slices(batches, "text"):
            symbols, _, _, first = units.read(*text_bytes(piece.column("text")))
            key, whole, owner, start, n = stretches(symbols, first, window, units.anchor)
            yield key, whole, piece.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)[owner], start, n

    docs = docs.where("doc_id is not null").select("doc_id", "text")
    found = stored(repeated_keys(docs, anchors, ["whole", "doc_id", "start", "windows"], _groups,
                                 ["doc_id", "start", "windows", "key", "copies", "leads"]), "stretches")
    leading = found.where("leads = 1")
    # Shards become more as the corpus grows, not larger: an index takes more than twice as long for twice the text.
    symbols = leading.agg(F.sum(F.col("windows") + (window - 1))).first()[0] or 0
    shards = max(4 * task_count(docs.sparkSession), symbols // SHARD_SYMBOLS)
    leading = leading.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "key", "copies")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            data, offsets = text_bytes(piece.column("text"))
            _, begin, end, first = units.read(data, offsets)
            runs = piece.column("runs")
            owner = np.repeat(np.arange(piece.num_rows), runs.value_lengths().to_numpy(zero_copy_only=False))
            start, n, key, copies = (x.to_numpy() for x in runs.flatten().flatten())
            low, high = begin[first[owner] + start], end[first[owner] + start + n - 2 + window]
            yield pa.RecordBatch.from_arrays(
                [pa.array((key.view(np.uint64) // np.uint64(7) % np.uint64(shards)).astype(np.int32)), piece.column("doc_id").take(pa.array(owner)),
                 pa.array(start), pa.array(n), pa.array(copies), binary_pieces(data, low, high - low)], ["shard", "doc_id", "start", "windows", "copies", "data"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in row_groups(batches, "shard"):
            table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
            doc, start, n, copies = (table.column(c).to_numpy() for c in ("doc_id", "start", "windows", "copies"))
            hit = repeated(Shard(*text_bytes(pa.concat_arrays(table.column("data").chunks)), n, copies))
            edge = np.cumsum(n) - n
            # Runs of reported windows of one stretch.
            opens = hit & ~np.append(False, hit[:-1])
            opens[edge] = hit[edge]
            closes = hit & ~np.append(hit[1:], False)
            closes[edge + n - 1] = hit[edge + n - 1]
            low, high = np.flatnonzero(opens), np.flatnonzero(closes)
            owner = np.searchsorted(edge, low, side="right") - 1
            base = start[owner] - edge[owner]
            yield pa.RecordBatch.from_arrays([pa.array(doc[owner]), pa.array(base + low), pa.array(base + high + window)], ["doc_id", "start", "stop"])

    pieces = docs.join(leading, "doc_id").mapInArrow(cut, "shard int, doc_id long, start long, windows long, copies long, data binary")
    indexed = pieces.repartition("shard").sortWithinPartitions("shard").mapInArrow(search, "doc_id long, start long, stop long")
    others = found.where("leads = 0" if first_stays else "copies > 1").select("doc_id", "start", (F.col("start") + F.col("windows") + (window - 1)).alias("stop"))
    return indexed.unionByName(others).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def covered(spans: pa.Array, first: np.ndarray) -> np.ndarray:
    """Whether each symbol lies in one of its text's spans. ``first``: each text's first symbol, with the end as last entry."""
    change = np.zeros(first[-1] + 1, np.int64)
    lengths = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    if lengths.sum():
        base = np.repeat(first[:-1], lengths)
        start, stop = (x.to_numpy() for x in spans.flatten().flatten())
        np.add.at(change, base + start, 1)
        np.add.at(change, base + stop, -1)
    return np.cumsum(change[:-1]) > 0
