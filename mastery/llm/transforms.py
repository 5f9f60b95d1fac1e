"""Exact correlations of whole numbers, by number-theoretic transforms in numpy."""

from __future__ import annotations

from functools import cache

import numpy as np

PRIME = 2_013_265_921  # 15 * 2**27 + 1
_ROOT = 31  # generates all residues
_P = np.uint64(PRIME)


@cache
def _powers(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order `size`."""
    root = pow(_ROOT, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    out = np.ones(max(1, size // 2), np.uint64)
    done = 1
    while done < len(out):
        out[done : 2 * done] = out[:done] * np.uint64(pow(root, done, PRIME)) % _P
        done *= 2
    return out


def _reduced(x: np.ndarray) -> np.ndarray:
    return np.minimum(x, x - _P)  # a difference below zero wraps to a huge value


def _forward(x: np.ndarray) -> None:
    """Transform each column of x in place; the result is in bit-reversed order."""
    span = len(x)
    while span > 1:
        half = span // 2
        parts = x.reshape(-1, span, x.shape[1])
        a, b = parts[:, :half], parts[:, half:]
        difference = (a + _P - b) * _powers(span, False)[None, :, None] % _P
        a[:] = _reduced(a + b)
        b[:] = difference
        span = half


def _backward(x: np.ndarray) -> None:
    """Undo `_forward`, but for a factor of len(x)."""
    span = 2
    while span <= len(x):
        half = span // 2
        parts = x.reshape(-1, span, x.shape[1])
        a, b = parts[:, :half], parts[:, half:]
        turned = b * _powers(span, True)[None, :, None] % _P
        b[:] = _reduced(a + _P - turned)
        a[:] = _reduced(a + turned)
        span *= 2


def correlate(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """out[k, j]: the sum of blocks[i, j] * windows[k + i, j] over i, modulo PRIME.

    Both hold residues. A window has twice as many rows as a block, a power of
    two; k goes from 0 to a block's length less one."""
    size, (length, columns) = len(windows), blocks.shape
    turned = np.zeros((size, columns), np.uint64)
    turned[0], turned[size - length + 1 :] = blocks[0], blocks[:0:-1]
    product = windows.copy()
    _forward(turned)
    _forward(product)
    product = product * turned % _P
    _backward(product)
    return product[:length] * np.uint64(pow(size, -1, PRIME)) % _P
