"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Texts stay in Arrow's buffers, so a batch is tokenised without one Python
object per word. Hashes depend on the words alone and are equal in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_FACTOR = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix((_BYTES.astype(np.uint64) + np.uint64(1)) * np.uint64(_FACTOR))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_FACTOR, -1, 1 << 64)
    ones = np.ones(size, np.uint64)
    up, down = ones * np.uint64(_FACTOR), ones * np.uint64(inverse)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class SpanHasher:
    """Hashes of any byte ranges of one buffer, each in constant time."""

    def __init__(self, data: np.ndarray):
        size = max(SLICE_BYTES * 2, 1 << int(len(data) + 1).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self._sums[end] - self._sums[start]) * self._down[start]
        return mix(value + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def of_size(self, size: int) -> np.ndarray:
        """Hashes of all ranges of ``size`` bytes, by their starts."""
        value = self._sums[size:] - self._sums[:len(self._sums) - size]
        value *= self._down[:len(value)]
        value += np.uint64(size * 0xD6E8FEB86659FD93 % (1 << 64))
        return mix(value)


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a text column into runs of whole rows of about a megabyte.

    Yields (first row, offsets, bytes); row ``first + i`` is
    ``bytes[offsets[i]:offsets[i + 1]]``. Null texts are empty.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): the words of row i are ``hashes[bounds[i]:bounds[i + 1]]``."""
    gap = np.ones(len(data) + 1, bool)
    gap[1:] = SPACE[data] if len(data) else True
    inside = ~gap[1:]
    begins = inside & gap[:-1]
    ends = inside.copy()
    ends[:-1] &= gap[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return SpanHasher(LOWER[data])(start, end), np.searchsorted(start, offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = mix(total * np.uint64(_FACTOR) + words[i:len(words) - size + 1 + i])
    return total
