"""Counting quotient filters of packed number tuples, without loss.

A tuple of up to four numbers is packed into one wide key, which a Feistel network
permutes. The permutation can be undone, so nothing is lost, and it spreads the
keys evenly. The highest bits of a permuted key, its quotient, say in which slot
it lies; only the remaining bits are stored, in order, beside a small counter and
the number of keys in each slot. Filters over the same numbers merge by adding
the counters of equal keys.

A filter covers the keys of one shard, whose number is the first part of the quotient.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from aerocase.llm.words import mixed

FIELDS = "shard int, slot_bits int, runs binary, rest binary, counts binary, high_counts binary"
MOST = 4  # numbers in a tuple
_ROUNDS = [np.uint64(0x9E3779B97F4A7C15 * (i + 1) % (1 << 64)) for i in range(4)]


@dataclass(frozen=True)
class Layout:
    """Bits of each number (16 to 32), and of the shard's number (8 to 16)."""

    number_bits: int
    shard_bits: int

    @classmethod
    def of(cls, highest: int, shard_bits: int) -> Layout:
        if highest >= 1 << 32:
            raise ValueError(f"numbers up to {highest} do not fit 32 bits")
        return cls(max(16, int(highest).bit_length()), min(16, shard_bits))

    @property
    def half(self) -> int:
        return 2 * self.number_bits

    def permuted(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both halves of the permuted keys of rows of four numbers; absent ones are 0."""
        wide, mask = np.uint64(self.number_bits), np.uint64((1 << self.half) - 1)
        left, right = ((numbers[:, i].astype(np.uint64) << wide) | numbers[:, i + 1].astype(np.uint64) for i in (0, 2))
        for key in _ROUNDS:
            left, right = right, left ^ (mixed(right + key) & mask)
        return left, right

    def restored(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rows of numbers that :meth:`permuted` made these of."""
        mask = np.uint64((1 << self.half) - 1)
        for key in reversed(_ROUNDS):
            left, right = right ^ (mixed(left + key) & mask), left
        low = np.uint64((1 << self.number_bits) - 1)
        return np.column_stack([x for side in (left, right) for x in (side >> np.uint64(self.number_bits), side & low)]).astype(np.int64)


def counted(left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys in order, each once, with the sum of its counts."""
    if not len(left):
        return left, right, counts
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    starts = np.flatnonzero(np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])]))
    return left[starts], right[starts], np.add.reduceat(counts[order], starts)


def filters(layout: Layout, left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One filter for each shard, from counted keys."""
    half, shards = layout.half, 1 << layout.shard_bits
    # About one slot for each key of a shard, and remainders of whole bytes.
    most = min(max(0, (len(left) // shards).bit_length() - 1), half - layout.shard_bits)
    width = -(-(2 * half - layout.shard_bits - most) // 8)
    slot_bits = max(0, 2 * half - layout.shard_bits - 8 * width)
    place = (left >> np.uint64(half - layout.shard_bits - slot_bits)).astype(np.int64)
    runs = np.bincount(place, minlength=shards << slot_bits).astype("<u4").reshape(shards, -1)
    over = left & np.uint64((1 << half - layout.shard_bits - slot_bits) - 1)
    low = right | (over << np.uint64(half) if half < 64 else np.uint64(0))
    high = over >> np.uint64(64 - half) if half < 64 else over
    rest = np.ascontiguousarray(np.column_stack([low, high]).astype("<u8").view(np.uint8)[:, :width])
    size = runs.sum(1, dtype=np.int64)
    if runs.max() < 256:
        runs = runs.astype(np.uint8)
    used = np.flatnonzero(size)
    ends = np.concatenate([[0], np.cumsum(size)])
    counters = counts.astype("<u8").view(np.uint8).reshape(-1, 8)

    def packed(rows: np.ndarray) -> pa.Array:
        return pa.array([rows[ends[s] : ends[s + 1]].tobytes() for s in used], pa.binary())

    columns = [pa.array(used.astype(np.int32)), pa.array(np.full(len(used), slot_bits, np.int32)), pa.array([runs[s].tobytes() for s in used], pa.binary())]
    columns += [packed(rest), packed(counters[:, :1]), packed(counters[:, 1:])]
    return pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in FIELDS.split(", ")])


def merged(layout: Layout, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The counted keys of all filters of one shard together."""
    half, found = layout.half, []
    for shard, slot_bits, runs, rest, counts, high_counts in zip(*(c.to_pylist() for c in rows.columns), strict=True):
        width = -(-(2 * half - layout.shard_bits - slot_bits) // 8)
        whole = np.zeros((len(counts), 16), np.uint8)
        whole[:, :width] = np.frombuffer(rest, np.uint8).reshape(-1, width)
        low, high = whole.view("<u8").T
        slot = np.repeat(np.arange(1 << slot_bits, dtype=np.uint64), np.frombuffer(runs, np.uint8 if len(runs) == 1 << slot_bits else "<u4")) | np.uint64(shard << slot_bits)
        over = low >> np.uint64(half) | high << np.uint64(64 - half) if half < 64 else high
        right = low & np.uint64((1 << half) - 1)
        counters = np.concatenate([np.frombuffer(counts, np.uint8).reshape(-1, 1), np.frombuffer(high_counts, np.uint8).reshape(-1, 7)], axis=1)
        found.append((slot << np.uint64(half - layout.shard_bits - slot_bits) | over, right, np.ascontiguousarray(counters).view("<i8").ravel()))
    return counted(*(np.concatenate(c) for c in zip(*found, strict=True)))
