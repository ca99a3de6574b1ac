"""Byte-level views of text columns, shared by the operators that work on Arrow batches.

Texts are handled as the UTF-8 bytes Arrow already holds, in runs of whole texts of
about ``CHUNK`` bytes, so that the NumPy arrays over them stay small whatever the
batch holds. Only a single longer text makes a run longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 1 << 18
# The bytes that separate words: space, tab, newline, vertical tab, form feed, return.
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACES)] = True

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x100000001B3
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def text_runs(column: pa.Array, limit: int = CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: (row of the first, their bytes, offsets of each text in them).

    There is one offset more than texts; null texts are empty.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, so that any of their bits can be used."""
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    values ^= values >> np.uint64(29)
    return values * np.uint64(0xBF58476D1CE4E5B9)


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, CHUNK * 2)
        for base, name in ((_BASE, "_powers"), (pow(_BASE, -1, 1 << 64), "_inverses")):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            globals()[name] = np.cumprod(table, dtype=np.uint64)
    return _powers, _inverses


def rolling_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` gives the hash of any span of ``data`` at once."""
    powers, _ = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """64-bit hashes of the spans [start, end): the same for equal bytes wherever they stand."""
    _, inverses = _tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverses[:len(sums)][starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of a run of texts, and how many words precede each offset."""
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]  # words end where texts end
    first[inner] = inside[inner]
    last[inner - 1] = inside[inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def gram_codes(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """For each position but the last ``size - 1``, the bucket (below 2**bits) of the bytes there."""
    count = max(0, len(data) - size + 1)
    codes = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        codes |= data[k:k + count].astype(np.uint64) << np.uint64(8 * k)
    codes += np.uint64(size << 56)
    codes *= _MULTIPLIER
    return (codes >> np.uint64(64 - bits)).astype(np.int32)


def segment_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values[start:end]``; 0 where a segment is empty."""
    sums = np.zeros(len(values) + 1)
    np.cumsum(values, dtype=np.float64, out=sums[1:])
    ends = np.minimum(ends, len(values))
    return sums[np.maximum(ends, starts.clip(max=len(values)))] - sums[starts.clip(max=len(values))]
