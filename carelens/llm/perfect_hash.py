"""A minimal perfect hash over 64-bit keys, built and probed with numpy.

Keys are placed in a bit array by hashing; those that collide try again in the
next, smaller array, until none is left.  A key's number is the rank of its bit
over all arrays.  The structure takes about five bits per key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bits per remaining key in each array; more bits mean fewer arrays to try.
ROOM = 2
MAX_LEVELS = 64


def _positions(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    """A key's place in an array of the given length; each level mixes anew (splitmix64)."""
    with np.errstate(over="ignore"):
        x = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return (x ^ (x >> np.uint64(31))) % np.uint64(bits)


@dataclass
class PerfectHash:
    """Per level: the bit array as 64-bit words, and the rank at the start of each word."""

    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Index distinct ``uint64`` keys."""
        levels, left, rank = [], keys, 0
        while len(left):
            if len(levels) == MAX_LEVELS:
                raise ValueError("keys must be distinct")
            words = max(1, -(-ROOM * len(left) // 64))
            at = _positions(left, len(levels), words * 64)
            counts = np.bincount(at.astype(np.int64), minlength=words * 64)
            bits = np.packbits(counts == 1, bitorder="little").view("<u8")
            ones = np.bitwise_count(bits).astype(np.uint32)
            levels.append((bits, (np.cumsum(ones, dtype=np.uint32) - ones + np.uint32(rank)).astype(np.uint32)))
            rank += int(ones.sum())
            left = left[counts[at.astype(np.int64)] != 1]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, from 0; -1 or the number of another key if it is not indexed."""
        out = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(self.levels):
            if not len(open_):
                break
            at = _positions(keys[open_], level, len(bits) * 64)
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            hit = (bits[word] >> bit) & np.uint64(1) == 1
            below = bits[word[hit]] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            out[open_[hit]] = ranks[word[hit]].astype(np.int64) + np.bitwise_count(below)
            open_ = open_[~hit]
        return out
