"""Suffix arrays by prefix doubling, and permuted common prefixes.

Suffixes are sorted by their first letters and ranked; suffixes that agree so
far share a rank. The letters after these begin suffixes that are ranked as
well, so a few ranks, packed into one number, stand for several times as many
letters. Each round sorts only the suffixes that still share a rank.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray, letters: int) -> np.ndarray:
    """Starts of all suffixes in order, for a text of whole numbers below ``letters``."""
    size = len(text)
    # Letters and ranks count from 1; 0 stands for the end of the text.
    bits = letters.bit_length()
    depth = 63 // bits
    padded = np.zeros(size + depth, np.int64)
    padded[:size] = text
    padded[:size] += 1
    value = padded[:size].copy()
    for i in range(1, depth):
        value = value << bits | padded[i:i + size]
    bits = size.bit_length()
    packed = 63 // max(bits, 1)
    # One more than the place of the first suffix that agrees so far.
    rank = np.zeros(size + 1, np.int32)
    undecided, before = np.arange(size, dtype=np.int32), np.ones(size, np.int32)
    while len(undecided):
        order = np.argsort(value)
        undecided, value, before = undecided[order], value[order], before[order]
        edges = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1], [True]]))
        begin, count = edges[:-1], np.diff(edges)
        shared = before[begin]
        group = np.flatnonzero(np.append(True, shared[1:] != shared[:-1]))
        new = shared + begin - np.repeat(begin[group], np.diff(np.append(group, len(begin))))
        before = np.repeat(new.astype(np.int32), count)
        rank[undecided] = before
        left = np.repeat(count > 1, count)
        undecided, before = undecided[left], before[left]
        value = before.astype(np.int64)
        for i in range(1, packed):
            value = value << bits | rank[np.minimum(undecided + np.int64(i * depth), size)]
        depth *= packed
    array = np.empty(size, np.int32)
    array[rank[:-1] - 1] = np.arange(size, dtype=np.int32)
    return array


def common_prefixes(text: np.ndarray, order: np.ndarray, stop: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place of a text of bytes, the suffix before it in order and their common prefix's length.

    Prefixes end before the byte ``stop``. Where both suffixes follow equal
    bytes, the prefix is one shorter than at the place before; only the others
    are compared, eight bytes at a time.
    """
    before = np.full(len(text), -1, np.int32)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text, np.full(8, stop, np.uint8)])
    eight = np.zeros(len(text) + 1, np.uint64)
    for i in range(8):
        eight |= padded[i:i + len(eight)].astype(np.uint64) << np.uint64(8 * i)
    ends = np.append(np.flatnonzero(text == stop), len(text))
    follows = np.zeros(len(text), bool)
    follows[1:] = (before[1:] > 0) & (text[:-1] == text[before[1:] - 1]) & (text[:-1] != stop)
    compared = np.flatnonzero(~follows & (before >= 0))
    length = np.zeros(len(text), np.int32)
    left, right, open_ = compared.copy(), before[compared].astype(np.int64), np.arange(len(compared))
    while len(open_):
        differs = eight[left] ^ eight[right]
        lowest = differs & (~differs + np.uint64(1))
        equal = np.where(differs == 0, 8, np.log2(np.maximum(lowest, np.uint64(1)).astype(float)).astype(int) >> 3)
        length[compared[open_]] += equal.astype(np.int32)
        on = (equal == 8) & (left + 8 < len(text)) & (right + 8 < len(text))
        left, right, open_ = left[on] + 8, right[on] + 8, open_[on]
    # Each place takes the length of the last compared one, less the places between.
    place = np.arange(len(text))
    source = np.maximum.accumulate(np.where(follows, 0, place))
    length = length[source] - (place - source)
    return before, np.clip(np.minimum(length, ends[np.searchsorted(ends, place)] - place), 0, None)
