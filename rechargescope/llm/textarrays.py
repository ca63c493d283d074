"""Whole Arrow text columns as numpy arrays: words, hashes and sliding minima without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space that separates words: space and the ASCII controls tab to carriage return.
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
BYTE_SYMBOLS = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_GRAM_FACTORS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 3
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_POWERS: dict[str, np.ndarray] = {}
#: Powers that a worker keeps at most; those for a longer text are worked out anew.
_KEPT_POWERS = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about most_bytes of text, so that memory doesn't follow the batch size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes + most_bytes // 40_000, dtype=np.int64) // most_bytes  # and 40,000 rows at most
        cuts = np.flatnonzero(np.diff(piece)) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(int(start), int(stop - start))


def row_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """The rows of each value of a column, from rows in order of it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        value = batch.column(column).to_numpy()
        cuts = np.flatnonzero(np.diff(value)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(value)], strict=True):
            if held and len(value) and held[-1].column(column)[0] != batch.column(column)[int(low)]:
                yield pa.Table.from_batches(held)
                held = []
            if high > low:
                held.append(batch.slice(int(low), int(high - low)))
    if held:
        yield pa.Table.from_batches(held)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each begins (with the end as last entry). Null counts as empty."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    starts = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.empty(0, np.uint8), starts - starts[0]
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in data, and the index of each text's first word (with the end as last entry)."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~SEPARATORS[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    edges = offsets[1:][offsets[1:] > 0] - 1
    last[edges] = inside[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _powers(name: str, base: int, n: int) -> np.ndarray:
    powers = _POWERS.get(name)
    if powers is None or len(powers) < n:
        powers = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        if n <= _KEPT_POWERS:
            _POWERS[name] = powers
    return powers[:n]


def sequence_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of symbols; equal sequences have equal hashes wherever they stand."""
    sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(symbols * _powers("up", _BASE, len(symbols)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers("down", _BASE_INVERSE, len(symbols) + 1)[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``sequence_hashes`` of ranges of bytes."""
    return sequence_hashes(BYTE_SYMBOLS[data], starts, ends)


def gram_hashes(symbols: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each run of n consecutive symbols (64 at most), as many as there are starts."""
    count = max(0, len(symbols) - n + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        total += symbols[i : i + count] * _GRAM_FACTORS[i]
    return mix(total)


def frequent_keys(kept: tuple[np.ndarray, np.ndarray], keys: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Misra-Gries counters (keys, counts) after more keys: ``room`` at most, each too small by at most all keys / room."""
    new, counts = np.unique(keys, return_counts=True)
    both, where = np.unique(np.concatenate([kept[0], new]), return_inverse=True)
    total = np.bincount(where, np.concatenate([kept[1], counts]), len(both)).astype(np.int64)
    if len(both) > room:
        total = total - np.partition(total, -room - 1)[-room - 1]
    return both[total > 0], total[total > 0]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each width consecutive values."""
    have, out = 1, values
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:]) if len(out) > step else out[:0]
        have += step
    return out


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of start, start+1, ... (length entries each), one range after the other."""
    if not len(lengths):
        return np.empty(0, np.int64)
    total = np.cumsum(lengths)
    return np.arange(total[-1]) + np.repeat(starts - total + lengths, lengths)
