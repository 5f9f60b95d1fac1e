"""Passages that repeat themselves: a few words over and over, four times or more."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from mastery.llm.common import string_array, with_text_columns
from mastery.llm.transforms import PRIME, correlate
from mastery.llm.words import SPACED, Words

TIMES = 4
LEAST_WORDS = 6
CELLS = 1 << 19  # numbers in one call of the transform
_P = np.uint64(PRIME)


class _Numbered:
    """The words of many texts as numbers, with what tells stretches apart fast."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray):
        _, self.words = np.unique(hashes, return_inverse=True)
        self.first, self.total = first, len(hashes)
        self.places = np.sort(self.words * self.total + np.arange(self.total))
        self.residues = self.words.astype(np.uint64) % _P
        self.squares = np.append(np.uint64(0), np.cumsum(self.residues * self.residues % _P))
        self._up = np.multiply.accumulate(np.full(self.total, 0xD1B54A32D192ED03, np.uint64))
        self._sums = np.append(np.uint64(0), np.cumsum(hashes * self._up))

    def again(self, at: np.ndarray, size: int) -> np.ndarray:
        """Whether each of these words recurs `size` to 2 * size - 1 words later."""
        wanted = self.words[at] * self.total + at + size
        found = self.places[np.minimum(np.searchsorted(self.places, wanted), self.total - 1)]
        return (found >= wanted) & (found < wanted + size) & (at + size < self.total)

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the stretches from a and from b > a are likely equal (always true if they are)."""
        one, two = self._sums[a + length] - self._sums[a], self._sums[b + length] - self._sums[b]
        return one * self._up[b] == two * self._up[a]


def _recurring(text: _Numbered, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(s, d): blocks of `size` words from s that recur d words later, d from
    `size` to 2 * size - 1. The squared differences of a block and the words it
    is laid on add up to zero, and so do their residues; a sum that only its
    residue makes zero is left for the caller to weed out."""
    blocks = np.arange(0, text.total, size)
    ends = text.first[np.searchsorted(text.first, blocks, "right")]
    blocks = blocks[blocks + 3 * size < ends]
    k = 0
    while k < size:  # every word of a recurring block recurs; a few are looked up first
        blocks = blocks[text.again(blocks + k, size)]
        k = 2 * k + 1
    found = []
    step = max(1, CELLS // (2 * size))
    lags = np.arange(size)[:, None]
    for i in range(0, len(blocks), step):
        s = blocks[i : i + step]
        own = text.residues[s + lags]
        window = text.residues[s + size + np.arange(2 * size)[:, None]]
        at = s + size + lags
        squares = (text.squares[s + size] - text.squares[s]) + (text.squares[at + size] - text.squares[at])
        lag, j = np.nonzero(squares % _P == 2 * correlate(own, window) % _P)
        found.append((s[j], size + lag))
    return tuple(map(np.concatenate, zip(*found))) if found else (blocks[:0], blocks[:0])


def _agreeing(x: np.ndarray, y: np.ndarray) -> int:
    """How many entries from the first one on are equal."""
    done, step = 0, 64
    while done < len(x):
        differ = x[done : done + step] != y[done : done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return len(x)


def find_runs(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run in texts of hashed words, where
    first[i]:first[i + 1] are the words of text i; by start, then period.

    A run has the same word again after each `period` words, no smaller period,
    at least LEAST_WORDS words and TIMES periods, and can't be extended. One with a
    period from B to 2 * B - 1 holds a block of B words aligned to B that recurs a
    period later, so each power of two B finds the runs of its periods. A run is
    followed up once, from its first such block; blocks inside runs of smaller
    periods say nothing new. The work is in proportion to the words, but for logarithms.
    """
    runs = np.zeros((0, 3), np.int64)
    longest = int(np.diff(first).max(initial=0))
    if longest < LEAST_WORDS:
        return runs
    text = _Numbered(hashes, first)
    size = 1
    while TIMES * size <= longest:
        s, d = _recurring(text, size)
        which = np.searchsorted(first, s, "right") - 1
        begin, end = first[which], first[which + 1]
        fits = s + 3 * d <= end
        s, d, begin, end = s[fits], d[fits], begin[fits], end[fits]
        before = np.maximum(s - size, begin)
        new = text.equal(s, s + d, 2 * d) & ~((s - size >= begin) & text.equal(before, before + d, s - before))
        if len(runs):
            reach = np.maximum.accumulate(runs[:, 0] + runs[:, 1])
            k = np.searchsorted(runs[:, 0], s, "right")
            new &= (k == 0) | (reach[k - 1] < s + 3 * d)
        found = []
        for at, period, lo, hi in zip(*(x[new].tolist() for x in (s, d, begin, end))):
            left = _agreeing(text.words[lo:at][::-1], text.words[lo + period : at + period][::-1])
            right = _agreeing(text.words[at : hi - period], text.words[at + period : hi])
            length = left + right + period
            if length >= max(LEAST_WORDS, TIMES * period):
                found.append((at - left, length, period))
        if found:
            runs = np.concatenate([runs, np.array(found, np.int64)])
            runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
        size *= 2
    return runs


def _describe(data: np.ndarray, offsets: np.ndarray) -> list:
    words = Words(data, offsets, SPACED, lower=False)
    runs = find_runs(words.hashes(), words.first)
    start, length, period = runs.T
    dropped = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, start + length, -1)
    collapsed = words.joined(np.cumsum(dropped[:-1]) == 0)
    of_text = np.searchsorted(start, words.first)
    own = start - words.first[np.searchsorted(words.first, start, "right") - 1]
    values = pa.StructArray.from_arrays([pa.array(x) for x in (own, length, period)], ["start", "length", "period"])
    return [np.diff(words.first), pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), values), string_array(*collapsed)]


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find where texts repeat a few words over and over, and cut the repeats.

    Returns the input columns but the text, with n_words, runs and collapsed. Input
    columns of these names are replaced. Words are split at white space and compared
    as written. A run is a stretch of six words or more in which the same `period`
    words come four times or more; its start counts the text's words from 0. Runs
    may overlap; they are listed by start, then period. collapsed is the text's words,
    one space apart, without those that a run repeats. A null or blank text has no
    words; every row is judged by its own text alone, repeated rows alike.
    """
    run = T.StructType().add("start", "long").add("length", "long").add("period", "long")
    added = T.StructType().add("n_words", "long").add("runs", T.ArrayType(run)).add("collapsed", "string")
    return with_text_columns(docs, text, _describe, added, keep_text=False)
