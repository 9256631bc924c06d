"""Vectors in array columns: which are usable, and how tasks read them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))


def usable_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector has components, all of them finite numbers."""
    return rows.where(F.coalesce((F.size(column) > 0) & F.forall(column, _finite), F.lit(False)))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """The vectors of a batch as the rows of a matrix; they must be equally long."""
    if not len(vectors):
        return np.zeros((0, 0))
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if lengths.min() != lengths.max():
        raise ValueError(f"vectors of {lengths.min()} and of {lengths.max()} components in one table")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
