"""A small convolutional network over the characters of a string and its surroundings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

#: Bytes of context read before and after a string.
BEFORE, AFTER = 32, 16
#: Characters that a filter sees, and filters.
WIDTH, FILTERS, HIDDEN = 5, 32, 32
PAD = WIDTH // 2
#: All bytes beyond ASCII count as one character.
CHARACTERS = 128
#: Characters convolved at once, so that a string of any length fits in memory.
STEP = 1 << 15
REGIONS = 3


@dataclass(slots=True)
class Windows:
    """Strings with their context, end to end, and where each one's three regions begin: before, string, after."""

    codes: np.ndarray
    regions: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, spans: Sequence[tuple[int, int, int, int]]) -> Windows:
        """Cut out spans (start, end, start of their text, end of their text) of UTF-8 data."""
        gap, parts, regions, at = np.zeros(PAD, np.uint8), [], [], 0
        for start, end, text_start, text_end in spans:
            low, high = max(start - BEFORE, text_start), min(end + AFTER, text_end)
            parts += [gap, np.minimum(data[low:high], CHARACTERS - 1), gap]
            regions += [at, at + PAD + start - low, at + PAD + end - low]
            at += high - low + 2 * PAD
        return cls(np.concatenate([gap, *parts, gap]), np.array(regions, np.int64))

    def __len__(self) -> int:
        return len(self.regions) // REGIONS


class CharNetwork:
    """One convolution with the largest value per region and the mean in the string, then two dense layers."""

    def __init__(self, seed: int = 0):
        r = np.random.default_rng(seed)
        pooled = (REGIONS + 1) * FILTERS
        self.weights = {
            "filters": r.normal(0, 0.3, (WIDTH, CHARACTERS, FILTERS)),
            "offsets": np.zeros(FILTERS),
            "hidden": r.normal(0, (2 / pooled) ** 0.5, (pooled, HIDDEN)),
            "hidden_offsets": np.zeros(HIDDEN),
            "out": r.normal(0, HIDDEN**-0.5, HIDDEN),
            "out_offset": np.zeros(1),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _convolved(self, codes: np.ndarray) -> np.ndarray:
        size, filters = len(codes) - 2 * PAD, self.weights["filters"]
        return np.maximum(sum(filters[k][codes[k : k + size]] for k in range(WIDTH)) + self.weights["offsets"], 0)

    def _dense(self, largest: np.ndarray, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pooled = np.hstack([largest.reshape(len(mean), REGIONS * FILTERS), mean])
        hidden = np.maximum(pooled @ self.weights["hidden"] + self.weights["hidden_offsets"], 0)
        return pooled, hidden, hidden @ self.weights["out"] + self.weights["out_offset"]

    def logits(self, windows: Windows) -> np.ndarray:
        """The network's output for each string."""
        regions, total = windows.regions, len(windows.codes) - 2 * PAD
        largest = np.zeros((len(regions), FILTERS), np.float32)
        sums = np.zeros_like(largest)
        for low in range(0, total if len(regions) else 0, STEP):
            high = min(low + STEP, total)
            found = self._convolved(windows.codes[low : high + 2 * PAD])
            first, last = np.searchsorted(regions, (low, high - 1), side="right")
            cuts = np.maximum(regions[first - 1 : last] - low, 0)
            here = slice(first - 1, last)
            largest[here] = np.maximum(largest[here], np.maximum.reduceat(found, cuts))
            sums[here] += np.add.reduceat(found, cuts)
        sizes = np.diff(np.r_[regions, total])[1::REGIONS, None]
        return self._dense(largest, sums[1::REGIONS] / sizes)[2]

    def gradients(self, windows: Windows, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over a few strings."""
        regions, w = windows.regions, self.weights
        found = self._convolved(windows.codes)
        sizes = np.diff(np.r_[regions, len(found)])
        largest, inner = np.maximum.reduceat(found, regions), sizes[1::REGIONS, None]
        pooled, hidden, out = self._dense(largest, np.add.reduceat(found, regions)[1::REGIONS] / inner)

        d_out = ((1 / (1 + np.exp(-out)) - labels) / len(labels)).astype(np.float32)
        d_hidden = np.outer(d_out, w["out"]) * (hidden > 0)
        d_pooled = d_hidden @ w["hidden"].T
        d_largest = d_pooled[:, : REGIONS * FILTERS].reshape(-1, FILTERS)
        d_mean = np.zeros_like(d_largest)
        d_mean[1::REGIONS] = d_pooled[:, REGIONS * FILTERS :] / inner
        # a region's gradient goes to the places that have its largest value
        region = np.repeat(np.arange(len(regions)), sizes)
        at_largest = found == largest[region]
        shares = d_largest / np.add.reduceat(at_largest, regions, dtype=np.float32)
        d_found = (at_largest * shares[region] + d_mean[region]) * (found > 0)
        one_hot = np.zeros((len(windows.codes), CHARACTERS), np.float32)
        one_hot[np.arange(len(one_hot)), windows.codes] = 1
        return {
            "filters": np.stack([one_hot[k : k + len(found)].T @ d_found for k in range(WIDTH)]),
            "offsets": d_found.sum(0),
            "hidden": pooled.T @ d_hidden,
            "hidden_offsets": d_hidden.sum(0),
            "out": hidden.T @ d_out,
            "out_offset": d_out.sum(keepdims=True),
        }

    def train(self, data: np.ndarray, spans: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 64) -> None:
        """Fit by stochastic gradients with adaptive moments; the same input gives the same network."""
        r = np.random.default_rng(1)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for epoch in range(epochs):
            rate = 0.004 * (1 - epoch / epochs)
            order = r.permutation(len(labels))
            for low in range(0, len(order), batch):
                part, step = order[low : low + batch], step + 1
                for k, g in self.gradients(Windows.of(data, spans[part]), labels[part]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    move = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] -= (rate * move).astype(np.float32)
