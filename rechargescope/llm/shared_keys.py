"""Find the 64-bit keys that occur more than once among very many, moving them as packed arrays instead of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rechargescope.llm.shared import task_count
from rechargescope.llm.textarrays import ranges


def repeated_keys(rows: DataFrame, keys_of: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[np.ndarray, ...]]],
                  names: list[str], finish: Callable[[np.ndarray], np.ndarray] | None = None, results: list[str] | None = None) -> DataFrame:
    """Rows (key, *names), all long, whose key some other row has too.

    ``finish`` may turn these rows (one row of the array for each column,
    ascending by key, all of a key together) into other columns, ``results``.

    ``keys_of`` turns a partition's batches into tuples of equally long arrays:
    the keys first, then a value for each name.  Every array is cut by key into
    a fixed number of buckets and travels as bytes; all entries of a bucket
    meet in one task, which sorts them.
    """
    buckets, columns = 4 * task_count(rows.sparkSession), results or ["key", *names]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in keys_of(batches):
            bucket = (columns[0].view(np.uint64) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            used = np.flatnonzero(np.diff(edges))
            packed = np.stack([c.astype(np.int64)[order] for c in columns])
            parts = [packed[:, edges[b] : edges[b + 1]].tobytes() for b in used]
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(parts, pa.binary())], ["bucket", "entries"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.frombuffer(x.as_buffer(), np.int64).reshape(1 + len(names), -1) for b in batches for x in b.column("entries")]
        if not parts:
            return
        entries = np.concatenate(parts, axis=1)
        del parts
        entries = entries[:, np.argsort(entries[0], kind="stable")]
        new = np.diff(entries[0], prepend=~entries[0][:1]) != 0
        alone = new & np.append(new[1:], True)
        entries = entries[:, ~alone] if finish is None else finish(entries[:, ~alone])
        for at in range(0, entries.shape[1], 1 << 18):
            yield pa.RecordBatch.from_arrays([pa.array(c[at : at + (1 << 18)]) for c in entries], columns)

    schema = ", ".join(f"{n} long" for n in columns)
    return rows.mapInArrow(deal, "bucket int, entries binary").repartition("bucket").mapInArrow(meet, schema)


def binary_pieces(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary value for each range of a numpy array, lengths in elements."""
    taken = data[ranges(starts, lengths)]
    offsets = np.concatenate([[0], np.cumsum(lengths)]) * data.itemsize
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken.tobytes())])
