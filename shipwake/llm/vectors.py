"""Embedding columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str, length: int) -> Column:
    """Whether a vector has the given length, is not null or zero, and has no null or non-finite component."""
    x = F.col(vector)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce((F.size(x) == length) & ~bad & F.exists(x, lambda v: v != 0), F.lit(False))


def common_length(vectors: DataFrame) -> int:
    """The length that most vectors have (the smaller of two as common), 0 if there are none."""
    lengths = vectors.filter("vector is not null").groupBy(F.size("vector").alias("n")).count()
    row = lengths.orderBy(F.desc("count"), "n").first()
    return row["n"] if row else 0


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row for each vector, in double precision; all must have the same length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(m: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow for very large or small ones."""
    m = m / np.abs(m).max(axis=1, keepdims=True, initial=1e-300)
    return m / np.sqrt((m * m).sum(axis=1, keepdims=True))


def far_apart(m: np.ndarray, most: int) -> np.ndarray:
    """Up to `most` different rows, each the farthest from those before it."""
    if not len(m):
        return m
    picked, distance = [0], np.full(len(m), np.inf)
    while len(picked) < most:
        distance = np.minimum(distance, ((m - m[picked[-1]]) ** 2).sum(axis=1))
        if not distance.max() > 0:
            break
        picked.append(int(distance.argmax()))
    return m[picked]
