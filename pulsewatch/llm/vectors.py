"""Arrow columns of embedding vectors as numpy arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers; false, never null, otherwise."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad), F.lit(False))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All components back to back as doubles, and where each vector starts (one more entry than rows)."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64), np.concatenate([[0], np.cumsum(lengths)])


def by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vectors: the rows that have it, and their vectors as a matrix."""
    values, starts = flat(column)
    lengths = np.diff(starts)
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        yield rows, values[starts[rows][:, None] + np.arange(n)]


def unit(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaled by their largest component first, so no square overflows."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
