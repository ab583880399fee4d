"""Words of many texts at once: their boundaries and hashes as arrays."""

from __future__ import annotations

import numpy as np

_TABLE = np.random.default_rng(23).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    found = np.full(n, base % (1 << 64), np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


def mixed(key: np.ndarray) -> np.ndarray:
    """A bijection that spreads each bit over all 64."""
    key = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    key = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return key ^ (key >> np.uint64(32))


def rolling(values: np.ndarray, width: int, base: int) -> np.ndarray:
    """Rabin-Karp hash of each run of ``width`` values, from one pass of running sums."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(base, len(values)), dtype=np.uint64)])
    return mixed((sums[width:] - sums[:-width]) * powers(pow(base, -1, 1 << 64), len(values) - width + 1))


def find_words(raw: np.ndarray, bounds: np.ndarray, spaces: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of texts laid end to end; words never cross the texts' ``bounds``."""
    kind = np.ones(256, bool)
    kind[list(spaces)] = False
    inside = np.concatenate([[False], kind[raw], [False]])
    cut = np.zeros(len(raw) + 1, bool)
    cut[bounds] = True
    return np.flatnonzero(inside[1:] & (~inside[:-1] | cut)), np.flatnonzero(inside[:-1] & (~inside[1:] | cut))


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of each word's bytes, worked out for about ``block`` bytes at a time."""
    found = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + block)))
        low = starts[at]
        part = raw[low : ends[to - 1]]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_TABLE[part] * powers(_BASE, len(part)), dtype=np.uint64)])
        back = powers(pow(_BASE, -1, 1 << 64), len(part))
        found[at:to] = mixed((sums[ends[at:to] - low] - sums[starts[at:to] - low]) * back[starts[at:to] - low])
        at = to
    return found
