"""Golomb-Rice coding of sorted whole numbers."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> tuple[int, bytes]:
    """Code sorted non-negative ``values`` by their gaps; returns the remainder width in bits and the code.

    Each gap is split into a quotient, written in unary, and a remainder of fixed width.  The
    width follows from the mean gap, which suits evenly spread hashes.
    """
    gaps = np.diff(np.asarray(values, np.int64), prepend=0)
    width = int(max(1.0, gaps.mean() if len(gaps) else 1.0)).bit_length() - 1
    stops = np.cumsum((gaps >> width) + 1) - 1
    unary = np.zeros(int(stops[-1]) + 1 if len(stops) else 0, np.uint8)
    unary[stops] = 1
    rests = (gaps[:, None] >> np.arange(width)) & 1
    return width, np.packbits(rests.astype(np.uint8).ravel()).tobytes() + np.packbits(unary).tobytes()


def decode(count: int, width: int, code: bytes) -> np.ndarray:
    """The ``count`` values that ``encode`` turned into ``width`` and ``code``."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    used = -(-count * width // 8) * 8
    rests = bits[:count * width].reshape(count, width).astype(np.int64) @ (1 << np.arange(width, dtype=np.int64))
    stops = np.flatnonzero(bits[used:])[:count]
    return np.cumsum((np.diff(stops, prepend=-1) - 1 << width) + rests)
