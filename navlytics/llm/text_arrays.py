"""Whole texts of an Arrow batch as flat NumPy arrays.

Operators that look at every byte or word of a corpus run in tasks over Arrow
batches.  Here the texts of a batch are one array of UTF-8 bytes with offsets, so
words, lines and rolling fingerprints come from a few array passes instead of a
Python loop per character.  A batch is cut into pieces of bounded size first
(a single longer text is a piece of its own), which bounds a task's memory.

Fingerprints are polynomials modulo 2**64, mixed at the end; equal strings have
equal fingerprints everywhere, on every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20

# Odd multiplier of the byte polynomials and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F)

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def pieces(batch: pa.RecordBatch, column: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as bytes, and the n + 1 offsets; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` for i below n."""
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, out=powers)


class Fingerprints:
    """Fingerprints of any byte ranges of one piece, each from two lookups."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        terms = data.astype(np.uint64)
        terms += np.uint64(1)
        terms *= _power(_BASE, len(data))
        np.cumsum(terms, out=self._sums[1:])
        self._inverse = _power(_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts]
                   + (ends - starts).astype(np.uint64))

    def of_length(self, length: int) -> np.ndarray:
        """Fingerprints, not mixed, of the ``length`` bytes from every start."""
        return (self._sums[length:] - self._sums[:-length]) * self._inverse[:len(self._sums) - length]


def ranges(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; a run never crosses a text's end."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the blank-separated words, and each text's first word number."""
    starts, ends = ranges(~_BLANK[data], offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def sequences(values: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of the ``length`` consecutive values from every start that has as many."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    n = len(values) - length + 1
    out = values[:n].copy()
    for k in range(1, length):
        out *= _WORD_BASE
        out += values[k:k + n]
    return mix(out)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each run of ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines, and how many each text has (an empty text: one)."""
    feeds = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]))
    ends = np.sort(np.concatenate([offsets[1:], feeds]))
    return starts, ends, np.diff(np.searchsorted(feeds, offsets)) + 1


def blank_trimmed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges without blanks at either end."""
    solid = np.flatnonzero(~_BLANK[data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    some = first < last
    starts, ends = starts.copy(), starts.copy()
    starts[some], ends[some] = solid[first[some]], solid[last[some] - 1] + 1
    return starts, ends


def listed(lists: pa.Array, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the list in row ``rows[i]`` of a column of 64-bit lists holds ``values[i]``."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    held = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    owner = mix(np.arange(1, len(lists) + 1, dtype=np.uint64))
    return np.isin(values ^ owner[rows], held ^ np.repeat(owner, sizes))
