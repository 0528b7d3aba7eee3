"""A minimal perfect hash: numbers the members of a fixed set of integers from 0 without gaps."""

from __future__ import annotations

import numpy as np

from tierhouse.llm.shingles import scramble


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = scramble(np.array([level + 1], dtype=np.uint64))
    return (scramble(keys.astype(np.uint64) ^ salt) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """The hash of distinct 64-bit `keys`, in about four bits a key and a count per eight bits.

    Each level is a bit array twice as long as the keys that reach it. A key that falls on a place of its
    own sets that bit, the others go on to the next level. A key's number is how many bits are set before its own.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.size, numbered = len(keys), 0
        while len(keys):
            size = 8 * (len(keys) // 4 + 1)
            places = _places(keys, len(self.levels), size)
            alone = np.bincount(places, minlength=size) == 1
            bits = np.packbits(alone)
            set_bits = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((bits, numbered + np.cumsum(set_bits) - set_bits))
            numbered += int(set_bits.sum())
            keys = keys[~alone[places]]

    def index(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. One that is not in the set gets -1 or the number of a member."""
        found, left = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for level, (bits, before) in enumerate(self.levels):
            if not len(left):
                break
            places = _places(keys[left], level, 8 * len(bits))
            up_to = bits[places >> 3].astype(np.uint16) >> (7 - (places & 7)).astype(np.uint16)
            hit = (up_to & 1).astype(bool)
            found[left[hit]] = (before[places >> 3] + np.bitwise_count(up_to) - 1)[hit]
            left = left[~hit]
        return found
