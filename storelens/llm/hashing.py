"""Hashes of words and word windows in NumPy, the same on every machine."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that near inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of `length` neighbours; a shorter input is one run."""
    length = min(length, len(hashes))
    if not length:
        return hashes
    n = len(hashes) - length + 1
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = mix(out + hashes[i : i + n] + _GOLDEN)
    return out


def occurrences(hashes: np.ndarray) -> np.ndarray:
    """Make equal hashes distinct by their number of occurrence: a multiset as
    a set, sorted. The intersection of two such sets counts shared copies."""
    ordered = np.sort(hashes)
    first = np.r_[True, ordered[1:] != ordered[:-1]] if len(ordered) else np.zeros(0, bool)
    start = np.maximum.accumulate(np.where(first, np.arange(len(ordered)), 0))
    copy = (np.arange(len(ordered)) - start).astype(np.uint64)
    return np.where(copy > 0, mix(ordered + copy * _GOLDEN), ordered)
