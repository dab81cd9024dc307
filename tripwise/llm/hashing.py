"""Vectorised hashing of words, word sequences and byte ranges inside Arrow batches.

Texts arrive as Arrow batches and are handled in slices of about a quarter of a megabyte,
so a task's memory depends on the slice and its longest text, not on the
partition.  The hash of a range of tokens is a polynomial modulo 2**64 taken
from prefix sums: any range of any length costs two lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order and low bits look random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_tables: dict[int, np.ndarray] = {}


def _power_table(base: int, count: int) -> np.ndarray:
    if base not in _tables or len(_tables[base]) < count:
        table = _powers(base, max(count, SLICE_BYTES + 1))
        if count > 4 * SLICE_BYTES:
            return table
        _tables[base] = table
    return _tables[base][:count]


class RangeHash:
    """Hashes of token ranges: ``RangeHash(values)(start, end)`` for arrays of starts and ends."""

    def __init__(self, values: np.ndarray):
        self._prefix = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _power_table(_BASE, len(values)), out=self._prefix[1:])
        self._undo = _power_table(_BASE_INVERSE, len(values) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._prefix[end] - self._prefix[start]) * self._undo[start])


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of a batch in slices, each with its texts' UTF-8 bytes end to end and their offsets; null counts as empty."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
    del texts, data, offsets
    pa.default_memory_pool().release_unused()  # a worker that waits for its next task holds no spare memory


def byte_values(data: np.ndarray) -> np.ndarray:
    """One 64-bit value per byte."""
    return _BYTE_VALUES[data]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words (runs free of ASCII white space), and each text's first word index."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_IS_SPACE[data]
    starts_text = np.zeros(len(data) + 1, dtype=bool)
    starts_text[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | starts_text))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | starts_text))
    return starts, ends, np.searchsorted(starts, offsets)


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; all other bytes, and so all other letters, unchanged."""
    return _LOWER[data]


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element between consecutive offsets, the index of its segment."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(s, s + n)`` over all pairs."""
    if not len(starts):
        return np.zeros(0, dtype=np.int64)
    ends = np.cumsum(lengths)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)
