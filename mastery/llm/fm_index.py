"""FM-index over a sequence of word numbers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

from mastery.llm.suffixes import suffix_array

SAMPLE = 8


class FMIndex:
    """Burrows-Wheeler transform in a wavelet matrix. Symbols are small
    non-negative integers; the last one is 0, and phrases hold no 0."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_array(symbols.astype(np.uint64), 1)
        self.n = n = len(symbols)
        self.last = np.where(order > 0, symbols[order - 1], 0)
        self.start = np.append(0, np.cumsum(np.bincount(symbols)))
        self.end_row = int(np.flatnonzero(order == 0)[0])
        self.sampled = np.where(order % SAMPLE == 0, order, -1)
        self.levels = []
        rest = self.last
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = (rest >> bit & 1).astype(bool)
            zeros = np.zeros(n + 1, np.int64)
            np.cumsum(~ones, out=zeros[1:])
            self.levels.append((bit, zeros))
            rest = np.concatenate([rest[~ones], rest[ones]])

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each row of the transform. The
        sequence ends with a 0, which sorts before all other 0s but precedes no
        row; the row of its beginning holds a 0 that isn't one."""
        low = np.zeros_like(row)
        at = row
        for bit, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            low = np.where(one, zeros[-1] + low - zeros[low], zeros[low])
            at = np.where(one, zeros[-1] + at - zeros[at], zeros[at])
        return at - low + ((symbol == 0) & (row <= self.end_row))

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence of phrases of equal length."""
        which = np.flatnonzero((phrases < len(self.start) - 1).all(axis=1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), self.n)
        for k in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[which, k]
            low = self._above(symbol) + self.rank(symbol, low)
            high = self._above(symbol) + self.rank(symbol, high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        count = high - low
        rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
        return np.repeat(which, count), self._positions(rows)

    def _above(self, symbol: np.ndarray) -> np.ndarray:
        return self.start[symbol]

    def _positions(self, rows: np.ndarray) -> np.ndarray:
        """Walk back from each row to a sampled text position."""
        out, steps = self.sampled[rows], 0
        todo = np.flatnonzero(out < 0)
        rows = rows[todo]
        while len(todo):
            symbol = self.last[rows]
            rows = self._above(symbol) + self.rank(symbol, rows)
            steps += 1
            found = self.sampled[rows] >= 0
            out[todo[found]] = self.sampled[rows[found]] + steps
            todo, rows = todo[~found], rows[~found]
        return out
