"""Suffix arrays and common prefixes of many short strings at once, in numpy.

Strings lie end to end, each followed by a zero. Every zero counts as a character of its own, smaller
than all others, so no suffix runs into the next string and no two suffixes are equal.
"""

from __future__ import annotations

import numpy as np

#: Codes that one 64-bit key holds.
PACK = 8

#: Positions that one lane of the prefix comparison walks through.
LANE = 256


def packed_codes(codes: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The first eight codes of each suffix as one number; what follows the string's end is zero."""
    n = len(codes)
    padded = np.zeros(n + PACK, np.uint64)
    padded[:n] = codes
    keys = np.zeros(n, np.uint64)
    for i in range(PACK):
        keys = (keys << np.uint64(8)) | padded[i:i + n]
    short = left < PACK
    keys[short] &= ~((np.uint64(1) << (8 * (PACK - left[short])).astype(np.uint64)) - np.uint64(1))
    return keys


def suffix_array(keys: np.ndarray, left: np.ndarray) -> np.ndarray:
    """All suffixes in lexicographic order, by Larsson-Sadakane refinement.

    Suffixes are sorted by their first eight codes. Each further pass doubles the depth: members of a
    group that is still tied are ordered by the rank of the suffix that starts where the known part
    ends. Groups of one are never touched again. ``left`` counts the codes before the string's end.
    """
    n = len(keys)
    places = np.arange(n)
    order = np.argsort(keys)
    sorted_keys = keys[order]
    new = np.r_[True, sorted_keys[1:] != sorted_keys[:-1]]
    # Suffixes that end within the key differ by their final zero, in the order of the text.
    ended = np.flatnonzero(left[order] < PACK)
    group = np.cumsum(new)
    order[ended] = order[ended][np.lexsort((order[ended], group[ended]))]
    new[ended] = True
    start = np.maximum.accumulate(np.where(new, places, 0))
    rank = np.empty(n, np.int64)
    rank[order] = start
    tied = ~(new & np.r_[new[1:], True])
    at, start, depth = places[tied], start[tied], PACK
    while len(at):
        members = order[at]
        keys = (start << 32) | rank[members + depth]
        turn = np.argsort(keys)
        keys, members = keys[turn], members[turn]
        order[at] = members
        new = np.r_[True, keys[1:] != keys[:-1]]
        start = np.maximum.accumulate(np.where(new, at, 0))
        rank[members] = start
        tied = ~(new & np.r_[new[1:], True])
        at, start, depth = at[tied], start[tied], depth * 2
    return order


def common_prefixes(keys: np.ndarray, left: np.ndarray, order: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Kasai's common prefixes: per place, the suffix sorted before it and what they share, up to ``most``.

    From one place to the next the shared prefix shrinks by one code at most, so a walk in text order
    never compares a code twice. Many stretches of the text are walked side by side.
    """
    n = len(order)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.r_[keys, np.zeros(most + PACK, np.uint64)]
    limits = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    shared = np.zeros(n, np.int64)
    lanes = np.arange(0, n, LANE)
    length = np.zeros(len(lanes), np.int64)
    for step in range(min(LANE, n)):
        if lanes[-1] + step >= n:
            lanes, length = lanes[:-1], length[:-1]
        here = lanes + step
        other = before[here]
        length = np.where(other < 0, 0, np.maximum(length - 1, 0))
        open_ = np.flatnonzero((other >= 0) & (length < most))
        while len(open_):
            differ = padded[here[open_] + length[open_]] ^ padded[other[open_] + length[open_]]
            same = PACK - np.searchsorted(limits, differ, "right")
            length[open_] += same
            open_ = open_[(same == PACK) & (length[open_] < most)]
        length = np.minimum(np.minimum(length, most), np.minimum(left[here], left[other]))
        shared[here] = length
    return before, shared
