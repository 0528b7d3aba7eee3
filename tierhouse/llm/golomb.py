"""Golomb coding of sorted integers: each gap is a quotient in unary and a remainder of fixed width."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> dict:
    """Code strictly increasing unsigned integers; the gaps of n values up to m take about n*(2+log2(m/n)) bits."""
    gaps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    width = max(0, int(np.log2(max(1.0, float(gaps.mean()))))) if len(gaps) else 0
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    ends = np.cumsum(quotients + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, dtype=np.uint8)
    unary[ends] = 1
    remainders = (gaps[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return {
        "n": len(values),
        "width": width,
        "unary": np.packbits(unary).tobytes(),
        "remainders": np.packbits(remainders.astype(np.uint8)).tobytes(),
    }


def decode(n: int, width: int, unary: bytes, remainders: bytes) -> np.ndarray:
    """The values that `encode` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, dtype=np.uint8)))[:n]
    quotients = (np.diff(ends, prepend=-1) - 1).astype(np.uint64)
    bits = np.unpackbits(np.frombuffer(remainders, dtype=np.uint8), count=n * width).reshape(n, width)
    rest = (bits.astype(np.uint64) << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum((quotients << np.uint64(width)) + rest, dtype=np.uint64)
