"""Words of many texts at once: byte classes, word positions and hashes in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_BASE = 0xD1B54A32D192ED03
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTER = np.random.default_rng(20240607).integers(1, 1 << 63, 256, np.uint64)

#: Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words set apart by white space.
SPACED = np.ones(256, bool)
SPACED[[32, *range(9, 14)]] = False

#: Bytes of words made of digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; a null is an empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Words:
    """Words of the texts data[offsets[i]:offsets[i + 1]]: `starts` and `ends`
    in data, and `first`, where first[i]:first[i + 1] are the words of text i.
    A-Z are lower-cased unless `lower` is false."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, letters: np.ndarray, lower: bool = True):
        self.data = LOWER[data] if lower else data
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = letters[self.data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        before = np.append(False, inside[:-1])
        self.starts = np.flatnonzero(inside & (cut | ~before))
        self.ends = np.flatnonzero(before & (cut | ~inside))
        self.first = np.searchsorted(self.starts, offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each lower-cased word: a polynomial over its bytes,
        from running sums, so that the cost doesn't depend on word lengths."""
        out = np.empty(len(self.starts), np.uint64)
        for i, j, sums, down, s, e in self._blocks():
            out[i:j] = (sums[e] - sums[s]) * down[s]
        return mix(out)

    def beginnings(self) -> tuple[np.ndarray, np.ndarray]:
        """(codes, first): for every byte of every word a 32-bit code of the word
        up to that byte; word i has codes[first[i]:first[i + 1]]."""
        length = self.ends - self.starts
        first = np.append(0, np.cumsum(length))
        out = np.empty(first[-1], np.uint32)
        for i, j, sums, down, s, e in self._blocks():
            n = e - s
            start = np.repeat(s, n)
            upto = start + np.arange(len(start)) - np.repeat(np.cumsum(n) - n, n) + 1
            out[first[i] : first[j]] = mix((sums[upto] - sums[start]) * down[start]) >> np.uint64(32)
        return out, first

    def joined(self, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(bytes, offsets) of the texts with their words set apart by one space;
        `keep` marks the words that stay (default: all)."""
        words = np.arange(len(self.starts)) if keep is None else np.flatnonzero(keep)
        first = np.searchsorted(words, self.first)
        begins, ends = self.starts[words], self.ends[words]
        later = np.ones(len(words), bool)
        later[first[:-1][first[:-1] < first[1:]]] = False
        begins = begins - later  # with the white space before the word
        edges = np.zeros(len(self.data) + 1, np.int8)
        edges[begins] = 1
        edges[ends] -= 1
        out = self.data.copy()
        out[begins[later]] = 32
        inside = np.cumsum(edges[:-1], dtype=np.int8).view(bool)
        return out[inside], np.append(0, np.cumsum(ends - begins))[first]

    def _blocks(self):
        """Words i:j of about BLOCK bytes, with the running sums of their bytes,
        the inverse powers, and the words' starts and ends within the block."""
        i = 0
        while i < len(self.starts):
            lo = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, lo + BLOCK, "right")))
            part = self.data[lo : self.ends[j - 1]]
            if len(part) > len(self._up):
                type(self)._up, type(self)._down = _powers(_BASE, len(part)), _powers(_INVERSE, len(part))
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_LETTER[part] * self._up[: len(part)], out=sums[1:])
            yield i, j, sums, self._down, self.starts[i:j] - lo, self.ends[i:j] - lo
            i = j

    _up, _down = _powers(_BASE, BLOCK), _powers(_INVERSE, BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal, different ones different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
