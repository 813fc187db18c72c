"""Whole texts as numpy arrays: bytes, words and their hashes.

Every function here works on a slice of an Arrow column, so a task holds a few
megabytes of text at a time (or one document, where that is longer).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
_SEED = np.random.default_rng(20240229)
_BYTE_VALUES = _SEED.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Bytes that separate words where words are runs of anything but white space.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes of words where words are runs of ASCII letters, digits and non-ASCII characters.
WORD_BYTES = np.arange(256) >= 0x80
for low, high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A)):
    WORD_BYTES[low : high + 1] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of ``column``, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, end - start)
            start = end


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows in one array, and where each row starts (with the end last).

    A null is an empty text.
    """
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each row's first word (with the count last).

    ``inside`` tells for each of the 256 byte values whether it belongs to words.
    """
    part = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first = part.copy()
    first[1:] &= ~part[:-1] | edge[1:-1]
    last = part.copy()
    last[:-1] &= ~part[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[str, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    found = _powers.get(str(base))
    if found is None or len(found) < n:
        found = np.full(max(n, SLICE_BYTES + 2), base, np.uint64)
        found[0] = 1
        found = np.multiply.accumulate(found)
        if n <= SLICE_BYTES + 2:
            _powers[str(base)] = found
    return found[:n]


class Rolling:
    """Hashes of any runs of an array of symbols, from one pass over it."""

    def __init__(self, symbols: np.ndarray):
        values = _BYTE_VALUES[symbols] if symbols.dtype == np.uint8 else symbols
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(_BASE, len(values)), out=self._sums[1:])

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of symbols ``starts[i]`` up to ``ends[i]``."""
        sums = self._sums[ends] - self._sums[starts]
        return mix(sums * _power(_BASE_INVERSE, len(self._sums))[starts])

    def every(self, length: int) -> np.ndarray:
        """The hash of each run of ``length`` symbols, by its start."""
        if length >= len(self._sums):
            return np.zeros(0, np.uint64)
        sums = self._sums[length:] - self._sums[:-length]
        return mix(sums * _power(_BASE_INVERSE, len(self._sums))[: len(sums)])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return Rolling(data).runs(starts, ends)
