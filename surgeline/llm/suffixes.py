"""Suffix arrays and common prefixes with numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of a byte array in sorted order.

    Larsson and Sadakane's refinement: suffixes are sorted by their first seven bytes,
    then groups that are still equal by the rank of what follows, twice as far on
    each time. Groups of one are finished and never touched again.
    """
    n = len(text)
    codes = np.zeros(n + 7, np.uint64)
    codes[:n] = text.astype(np.uint64) + np.uint64(1)
    key = np.zeros(n, np.uint64)
    for i in range(7):
        key = (key << np.uint64(9)) | codes[i:n + i]
    order = np.argsort(key)
    places = np.arange(n)
    rank = np.zeros(n, np.int64)
    key, depth = key[order], 7
    while True:
        first = np.ones(len(places), bool)
        first[1:] = key[1:] != key[:-1]
        group = places[np.maximum.accumulate(np.where(first, np.arange(len(places)), 0))]
        rank[order[places]] = group
        last = np.ones(len(places), bool)
        last[:-1] = first[1:]
        places = places[~(first & last)]
        if not len(places):
            return order
        suffix = order[places]
        ahead = np.minimum(suffix + depth, n - 1)
        follows = np.where(suffix + depth < n, rank[ahead] + 1, 0)
        key = rank[suffix] * (n + 1) + follows
        sort = np.argsort(key)
        order[places], key = suffix[sort], key[sort]
        depth *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many bytes each suffix in ``order`` shares with the one before it.

    Kasai's rule: where a suffix and its neighbour follow the same byte, they share one
    byte less than the suffixes that start there. Only the others are compared.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    here = np.arange(n)
    follows_same = (here > 0) & (before > 0)
    follows_same[follows_same] = text[here[follows_same] - 1] == text[before[follows_same] - 1]
    compared = np.flatnonzero(~follows_same & (before >= 0))
    other = before[compared]
    shared = np.zeros(len(compared), np.int64)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.ndarray((n + 1,), "<u8", padded, strides=(1,))
    left = np.arange(len(compared))
    while len(left):
        a, b = np.minimum(compared[left] + shared[left], n), np.minimum(other[left] + shared[left], n)
        differ = eight[a] ^ eight[b]
        same = differ == 0
        lowest = (differ & (~differ + np.uint64(1))).astype(np.float64)
        shared[left] += np.where(same, 8, np.log2(np.where(same, 1, lowest)).astype(np.int64) // 8)
        left = left[same & (np.maximum(a, b) + 8 < n)]
    shared = np.minimum(shared, n - np.maximum(compared, other))
    reach = np.full(n, -1, np.int64)
    reach[order[0]] = order[0]
    reach[compared] = shared + compared
    return (np.maximum.accumulate(reach) - here)[order]
