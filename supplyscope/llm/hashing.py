"""Vectorised 64-bit hashes of bytes, words and word sequences."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, factor in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            table = np.full(2 * n, factor, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(raw: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` gets the hash of any span of ``raw``."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE_CODES[raw] * powers(len(raw))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end); equal bytes have equal hashes anywhere."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])
