"""Sets of word shingles and their min-max signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from mastery.llm.words import SPACED, Words, mix

_GROUP = 1 << 18


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the `width`-word shingles of every text; a
    shorter text's whole word sequence is its one shingle."""
    words = Words(data, offsets, SPACED)
    hashes = words.hashes()
    n = max(0, len(hashes) - width + 1)
    rolled = np.zeros(n, np.uint64)
    for k in range(width):
        rolled = mix(rolled + hashes[k : k + n] + np.uint64(k))
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(rolled[a : b - width + 1]))
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for k in range(a, b):
                whole = mix(whole + hashes[k : k + 1] + np.uint64(k - a))
            out.append(whole ^ np.uint64(b - a))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _groups(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    i = size = 0
    for j, s in enumerate(sets):
        if size and size + len(s) > _GROUP:
            yield i, j
            i, size = j, 0
        size += len(s)
    if i < len(sets):
        yield i, len(sets)


def min_max_signatures(sets: list[np.ndarray], permutations: int) -> np.ndarray:
    """For every non-empty set the smallest and the largest value under each
    permutation: 2 * permutations columns, each equal for two sets with the
    probability of their Jaccard similarity."""
    draw = np.random.default_rng(7).integers(1, 1 << 63, (permutations, 2), np.uint64)
    out = np.empty((len(sets), 2 * permutations), np.uint64)
    for i, j in _groups(sets):
        values = np.concatenate(sets[i:j])
        at = np.cumsum([0, *(len(s) for s in sets[i : j - 1])])
        for k, (shift, factor) in enumerate(draw):
            turned = (values ^ shift) * (factor | np.uint64(1))
            out[i:j, 2 * k] = np.minimum.reduceat(turned, at)
            out[i:j, 2 * k + 1] = np.maximum.reduceat(turned, at)
    return out
