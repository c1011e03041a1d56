"""Stable 64-bit hashes of words and of windows of consecutive words."""

from __future__ import annotations

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Powers are kept for texts of up to this many words.
_KEPT = 1 << 20
_powers: dict[int, np.ndarray] = {}

LOWER = bytes(range(256)).lower()


def _powers_of(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64."""
    known = _powers.get(base, np.zeros(0, np.uint64))
    if len(known) < count:
        steps = np.full(max(2 * count, 1 << 12) if count <= _KEPT else count, base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if count <= _KEPT:
            _powers[base] = known
    return known[:count]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over the output; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each window of ``size`` consecutive words, given the words' hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers_of(_BASE, len(words)), out=sums[1:])
    return mixed((sums[size:] - sums[:n]) * _powers_of(_INVERSE, n))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    ordered = np.sort(values)
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))] if len(ordered) else ordered
