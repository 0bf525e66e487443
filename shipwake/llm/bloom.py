"""Blocked Bloom filters over 64-bit hashes.

A key sets four bits of one 64-bit block, so a test reads one place in
memory. A filter is filled by Spark: each key becomes a block number and a
mask, and masks of the same block are joined by OR. A filter never misses a
key; how many others it lets through depends on its size alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

U64 = np.uint64
KEYS_PER_BLOCK = 4


def blocks_for(keys: int, least: int, most: int) -> int:
    """Number of blocks, a power of two within bounds, that suits so many keys."""
    return min(max(1 << max(keys // KEYS_PER_BLOCK, 1).bit_length(), least), most)


def marks(h: np.ndarray) -> np.ndarray:
    """The bits that each key sets in its block."""
    out = np.zeros(len(h), U64)
    for shift in (0, 6, 12, 18):
        out |= U64(1) << ((h >> U64(shift)) & U64(63))
    return out


def places(h: np.ndarray, blocks: np.ndarray | int) -> np.ndarray:
    """The block of each key in a filter of so many blocks."""
    return ((h >> U64(32)) & (np.asarray(blocks, U64) - U64(1))).astype(np.int64)


def filled(keys: DataFrame, blocks: int) -> np.ndarray:
    """The filter of all rows of (place, mask). The driver receives at most `blocks` numbers."""
    rows = keys.groupBy("place").agg(F.bit_or("mask").alias("mask")).toArrow()
    out = np.zeros(blocks, U64)
    out[rows["place"].to_numpy()] = rows["mask"].to_numpy().view(U64)
    return out


def among(bits: np.ndarray, place: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Positions of the keys that the filter lets through."""
    own = marks(h)
    return np.flatnonzero((bits[place] & own) == own)
