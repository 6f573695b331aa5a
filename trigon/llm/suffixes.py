"""Sorting the suffixes of many short texts at once, by prefix doubling."""

from __future__ import annotations

import numpy as np


def suffix_ranks(keys: np.ndarray, ends: np.ndarray, width: int = 1) -> list[np.ndarray]:
    """Ranks of all positions by their next ``width``, then twice as many symbols, and so on; the last are all different.

    ``keys`` orders the positions by their next ``width`` symbols, and
    ``ends`` holds for each position the end of its text. A suffix that ends
    comes before those that go on. Only positions that still tie are sorted.
    """
    n = len(keys)
    order = np.argsort(keys, kind="stable")
    key = keys[order]
    rank, ranks = np.empty(n, np.int64), []
    group = np.zeros(n, np.int64)  # where in the suffix array the group of each tied position begins
    while len(order):
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        size = np.diff(np.r_[first, len(key)])
        if ranks:
            begins = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            within = np.arange(len(key)) - np.repeat(begins, np.diff(np.r_[begins, len(key)]))
            starts = group[first] + within[first]
        else:
            starts = first
        rank = rank.copy()
        rank[order] = np.repeat(starts, size)
        ranks.append(rank)
        order = order[np.repeat(size > 1, size)]
        after = order + width
        key = rank[order] * (n + 1) + np.where(after < ends[order], rank[np.minimum(after, n - 1)] + 1, 0)
        width *= 2
        sort = np.argsort(key, kind="stable")
        order, key = order[sort], key[sort]
        group = rank[order]
    return ranks
