"""A compressed set of text offsets that answers "which is the k-th?".

Offsets are kept by their upper bits in containers of 65,536 values each.  A
container holds its lower 16 bits in whichever of three forms is smallest: a
sorted array, a bitmap, or runs of neighbouring values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Values per container, and 64-bit words of its bitmap.
SPAN = 1 << 16
WORDS = SPAN // 64


@dataclass(frozen=True, slots=True)
class ArrayContainer:
    """Few values: each in two bytes."""

    values: np.ndarray

    def select(self, k: int) -> int:
        return int(self.values[k])


@dataclass(frozen=True, slots=True)
class BitmapContainer:
    """Many scattered values: one bit for each possible one, and the number of bits set up to each word."""

    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> BitmapContainer:
        bits = np.zeros(SPAN, np.uint8)
        bits[values] = 1
        words = np.packbits(bits, bitorder="little").view("<u8")
        return cls(words, np.cumsum(np.bitwise_count(words), dtype=np.uint32))

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.counts, k, side="right"))
        earlier = int(self.counts[word - 1]) if word else 0
        set_bits = np.flatnonzero(np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little"))
        return 64 * word + int(set_bits[k - earlier])


@dataclass(frozen=True, slots=True)
class RunContainer:
    """Values in unbroken runs: where each begins, and the number of values up to its end."""

    starts: np.ndarray
    counts: np.ndarray

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.counts, k, side="right"))
        return int(self.starts[run]) + k - (int(self.counts[run - 1]) if run else 0)


Container = ArrayContainer | BitmapContainer | RunContainer


def _container(values: np.ndarray) -> Container:
    """The smallest form for sorted, distinct 16-bit values."""
    breaks = np.flatnonzero(np.diff(values.astype(np.int32)) != 1) + 1
    if 4 * (len(breaks) + 1) < min(2 * len(values), SPAN // 8):
        return RunContainer(values[np.r_[0, breaks]], np.r_[breaks, len(values)].astype(np.uint32))
    if 2 * len(values) <= SPAN // 8:
        return ArrayContainer(values)
    return BitmapContainer.of(values)


@dataclass(frozen=True, slots=True)
class BoundarySet:
    """Containers in order, the upper part of their values, and how many values lie up to the end of each."""

    containers: list[Container]
    bases: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, offsets: np.ndarray) -> BoundarySet:
        """A set of sorted, distinct, non-negative offsets."""
        upper = offsets // SPAN
        ends = np.r_[np.flatnonzero(np.diff(upper)) + 1, len(offsets)] if len(offsets) else np.empty(0, np.int64)
        starts = np.r_[0, ends[:-1]] if len(ends) else ends
        lower = (offsets % SPAN).astype(np.uint16)
        return cls([_container(lower[a:b]) for a, b in zip(starts, ends, strict=True)], upper[starts] * SPAN, ends)

    def __len__(self) -> int:
        return int(self.counts[-1]) if len(self.counts) else 0

    def select(self, k: int) -> int:
        """The k-th smallest offset, from 0."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        at = int(np.searchsorted(self.counts, k, side="right"))
        return int(self.bases[at]) + self.containers[at].select(k - (int(self.counts[at - 1]) if at else 0))
