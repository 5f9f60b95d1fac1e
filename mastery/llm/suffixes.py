"""Suffix arrays in numpy: Larsson-Sadakane refinement and common prefixes."""

from __future__ import annotations

import numpy as np


def suffix_array(first: np.ndarray, covered: int) -> np.ndarray:
    """Positions in the order of all that follows them.

    `first` holds for each position a number that orders the next `covered`
    symbols. Groups of positions that are still equal are refined by the rank
    of the position `covered` further on, which doubles what is covered; sorted
    positions aren't touched again.
    """
    n = len(first)
    order = np.argsort(first, kind="stable")
    fresh = np.ones(n + 1, bool)
    fresh[1:-1] = first[order[1:]] != first[order[:-1]]
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh[:-1], np.arange(n), 0)) + 1
    while True:
        slots = np.flatnonzero(~(fresh[:-1] & fresh[1:]))
        if not len(slots):
            break
        open_ = order[slots]
        key = (rank[open_] << 32) | rank[np.minimum(open_ + covered, n)]
        turn = np.argsort(key, kind="stable")
        order[slots], key = open_[turn], key[turn]
        change = np.ones(len(slots), bool)
        change[1:] = key[1:] != key[:-1]
        fresh[slots] = change
        rank[order[slots]] = np.maximum.accumulate(np.where(change, slots, 0)) + 1
        covered *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, counts: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Kasai's walk over the first counts[i] positions of every string that
    begins at starts[i]: the length, up to `limit`, that each position shares
    with its predecessor in the suffix order. A position shares at least one
    byte less than the one before it, so each walk only ever extends; the
    strings walk side by side. `data` needs limit + 8 bytes of padding.

    Returns (positions, lengths), ordered by string, then position.
    """
    before = np.full(len(order), -1)
    before[order[1:]] = order[:-1]
    words = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    at = np.append(0, np.cumsum(counts))
    out = np.zeros(at[-1], np.int64)
    by_count = np.argsort(-counts, kind="stable")
    starts, counts, at = starts[by_count], counts[by_count], at[:-1][by_count]
    length = np.zeros(len(starts), np.int64)
    for step in range(int(counts.max(initial=0))):
        n = int(np.searchsorted(-counts, -step, "left"))
        here, there = starts[:n] + step, before[starts[:n] + step]
        length = np.maximum(length[:n] - 1, 0)
        length[there < 0] = 0
        going = np.flatnonzero((there >= 0) & (length < limit))
        while len(going):
            reach = length[going]
            apart = words[here[going] + reach] ^ words[there[going] + reach]
            same = np.where(apart == 0, 8, np.bitwise_count((apart & (~apart + np.uint64(1))) - np.uint64(1)) >> 3)
            length[going] = reach = np.minimum(reach + same, limit)
            going = going[(same == 8) & (reach < limit)]
        out[at[:n] + step] = length
    positions = np.repeat(starts, counts) + _within(counts)
    turn = np.argsort(np.repeat(at, counts) + _within(counts), kind="stable")
    return positions[turn], out


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... counts[0] - 1, 0, 1, ... counts[1] - 1, ..."""
    total = int(counts.sum())
    return np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)
