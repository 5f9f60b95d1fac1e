"""Content-defined anchors: cut text into runs of windows that equal text cuts
in the same way, wherever it stands."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

CHUNK = 1 << 20
_POSITION_BITS = 22
_POSITION = np.uint64((1 << _POSITION_BITS) - 1)


def _gram_size(window: int) -> int:
    """Bytes that an anchor is chosen by: the power of two up to a third of a
    window. Long ones are rarely shared by texts that differ, short ones leave
    more places to choose from, and so fewer runs."""
    return max(8, 1 << (window // 3).bit_length() - 1)


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` bytes from every position (the last size - 1 have none)."""
    h = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,)) * np.uint64(0x9E3779B97F4A7C15)
    width = 8
    while width < size:
        h ^= h >> np.uint64(31)
        h = h[:-width] * np.uint64(0xBF58476D1CE4E5B9) + h[width:]
        width *= 2
    h ^= h >> np.uint64(32)
    h *= np.uint64(0x94D049BB133111EB)
    return h


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` consecutive values, from running minima of
    blocks in both directions."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def _pieces(offsets: np.ndarray, window: int) -> Iterator[tuple[int, int, int, int]]:
    """(first text, last text + 1, first byte, last byte + 1) of stretches of
    about CHUNK bytes; a longer text is cut into stretches that overlap by
    window - 1 bytes, so that every window lies in exactly one."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + CHUNK, "right")) - 1)
        lo, hi = int(offsets[i]), int(offsets[j])
        if hi - lo <= CHUNK:
            yield i, j, lo, hi
        else:
            for at in range(lo, max(lo + 1, hi - window + 1), CHUNK):
                yield i, j, at, min(hi, at + CHUNK + window - 1)
        i = j


def runs(data: np.ndarray, offsets: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut all windows of the texts data[offsets[i]:offsets[i + 1]] into runs
    that share an anchor: the leftmost smallest gram hash within the window.

    Yields arrays (text index, anchor hash, hash of the run's bytes, first
    window's start within the text, number of windows). Equal windows have
    equal anchors, so comparing within an anchor hash finds every repeat.
    """
    gram = _gram_size(window)
    for i, j, lo, hi in _pieces(offsets, window):
        if hi - lo < window:
            continue
        part = data[lo:hi]
        grams = _gram_hashes(part, gram)
        keys = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
        anchor = (_sliding_min(keys, window - gram + 1) & _POSITION).astype(np.int64)
        starts = np.arange(lo, lo + len(anchor))
        text = np.searchsorted(offsets[i + 1 : j + 1], starts, "right") if j > i + 1 else np.zeros(len(anchor), np.int64)
        inside = starts + window <= offsets[i + 1 + text]
        new = inside.copy()
        new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1] | (text[1:] != text[:-1])
        first = np.flatnonzero(new)
        if not len(first):
            continue
        ends = np.flatnonzero(inside & ~np.append(inside[1:] & ~new[1:], False)) + 1
        count = ends - first
        at = anchor[first]
        raw = memoryview(part)
        digest = xxhash.xxh3_64_intdigest
        content = np.fromiter(
            (digest(raw[s : s + c + window - 1], r) for s, c, r in zip(first.tolist(), count.tolist(), (at - first).tolist())),
            np.uint64, len(first),
        )
        which = i + text[first]
        yield which, grams[at].view(np.int64), content.view(np.int64), lo + first - offsets[which], count
