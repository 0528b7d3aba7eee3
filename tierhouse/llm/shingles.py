"""Hashed word shingles of a text."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 & ~7 | 5
_INVERSE = pow(_BASE, -1, 2**64)


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """The distinct runs of `width` words of a text as sorted 64-bit hashes.

    ASCII letters are lowered, and words are runs of characters other than ASCII white space. A text with
    fewer words is one shingle, a text without words has none. A run's hash is the polynomial of its bytes,
    taken as a difference of running sums and scaled back to where the run starts.
    """

    def __init__(self, width: int = 5) -> None:
        self.width = width
        self.values = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self._reach(1 << 16)

    def _reach(self, size: int) -> None:
        self.powers = np.multiply.accumulate(np.full(size, _BASE, dtype=np.uint64))
        self.inverses = np.multiply.accumulate(np.full(size, _INVERSE, dtype=np.uint64))

    def __call__(self, text: str) -> np.ndarray:
        body = b" ".join(text.encode("utf-8", "replace").lower().split())
        if not body:
            return np.empty(0, dtype=np.uint64)
        if len(body) > len(self.powers):
            self._reach(2 * len(body))
        data = np.frombuffer(body, dtype=np.uint8)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=sums[1:])
        gaps = np.flatnonzero(data == 32)
        starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
        runs = max(1, len(starts) - self.width + 1)
        starts, ends = starts[:runs], ends[-runs:]
        return np.unique(scramble((sums[ends] - sums[starts]) * self.inverses[starts]))
