"""Fingerprints of every string of a fixed length, by doubling."""

from __future__ import annotations

import numpy as np

# One random odd-ish 64-bit value for each byte, and one for the filler between texts (index 256).
BYTE_VALUES = np.random.default_rng(20240611).integers(1, 2**63, 257, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15


def power(exponent: int) -> np.uint64:
    return np.uint64(pow(BASE, exponent, 2**64))


def names(codes: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of ``codes[i : i + length]`` for every i, as far as they fit.

    The name of a string of twice the length follows from the names of its
    halves; the binary digits of ``length`` say which ones to join.
    """
    doubled, size = BYTE_VALUES[codes], 1
    joined, joined_size = None, 0
    while True:
        if length & size:
            joined = doubled if joined is None else joined[: len(doubled) - joined_size] * power(size) + doubled[joined_size:][: len(joined)]
            joined_size += size
        if 2 * size > length:
            return joined[: max(0, len(codes) - length + 1)]
        doubled = doubled[:-size] * power(size) + doubled[size:]
        size *= 2


def sliding(reduce: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``reduce`` over every run of ``width`` values, by doubling."""
    size = 1
    while 2 * size <= width:
        values = reduce(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return reduce(values[: len(values) - rest], values[rest:]) if rest else values
