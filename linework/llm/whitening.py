"""Whiten vectors: directions without correlation, each scaled to a variance of one.

The covariance of all vectors is summed up in parallel. Its scatter matrix A, one row and column per
component, is then small enough for a single machine. A pivoted Cholesky factorisation writes it as
L Lᵀ with a triangular L, stopping where only rounding errors are left. Rotating pairs of L's columns
until all are orthogonal (one-sided Jacobi) gives the eigenvectors as the columns' directions and the
eigenvalues as their squared lengths, without multiplying L by itself and losing digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.vectors import matrix, usable_vectors
from linework.operators.components import stored

COMPONENTS = 8
#: A component becomes a whole number of such steps, moved so that usual ones are positive.
SCALE, SHIFT = 1024, 100_000


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation: ``directions`` (one per row) by falling eigenvalue of the covariance."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float

    def transform(self, vectors: DataFrame, column: str, *keep: str) -> DataFrame:
        """The columns ``keep`` and ``whitened``, the vector along each direction in standard deviations."""
        mean, factors = self.sums / max(self.count, 1), (self.directions / np.sqrt(self.eigenvalues)[:, None]).T

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = matrix(batch.column(0))
                if len(x):
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns[1:], pa.array(list((x - mean) @ factors), pa.list_(pa.float64()))], [*keep, "whitened"])

        rows = vectors.select(column, *keep)
        kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:]]
        return rows.mapInArrow(project, ", ".join([*kept, "whitened array<double>"]))


def triangular_factor(scatter: np.ndarray) -> np.ndarray:
    """L with ``scatter = L @ L.T``, one column per step of a Cholesky factorisation with pivots.

    The largest remaining diagonal value is taken next; rows keep their order, so L is triangular up to
    an exchange of rows. There are as many columns as the matrix has rank.
    """
    rest = np.array(scatter, np.float64)
    least = np.finfo(float).eps * len(rest) * rest.diagonal().max(initial=0)
    columns = []
    while len(columns) < len(rest):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot] = rest[:, pivot] = 0
        columns.append(column)
    return np.array(columns).reshape(-1, len(scatter)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The columns of ``factor`` rotated in pairs until they are orthogonal, the longest first."""
    columns = np.c_[factor, np.zeros((len(factor), factor.shape[1] % 2))]
    n = columns.shape[1]
    players, tolerance = np.arange(n), np.finfo(float).eps * len(factor)
    for _ in range(60):  # sweeps; about ten are enough
        rotated = False
        for _ in range(n - 1):  # every column meets every other once in a sweep
            a, b = players[:n // 2], players[n // 2:][::-1]
            x, y = columns[:, a], columns[:, b]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            turn = np.abs(xy) > tolerance * np.sqrt(xx * yy)
            rotated |= turn.any()
            # Turns of at most 45 degrees; larger ones would exchange columns for ever.
            side = np.where(xx < yy, -1.0, 1.0)
            angle = np.where(turn, 0.5 * np.arctan2(2 * xy * side, np.abs(xx - yy)), 0)
            cos, sin = np.cos(angle), np.sin(angle)
            columns[:, a], columns[:, b] = cos * x + sin * y, cos * y - sin * x
            players = np.r_[players[0], players[-1], players[1:-1]]
        if not rotated:
            break
    lengths = (columns ** 2).sum(axis=0)
    order = np.argsort(-lengths, kind="stable")
    return columns[:, order[lengths[order] > 0]]


def _summed(rows: DataFrame, column: str, value: callable, kind: str) -> np.ndarray | None:
    """The sum over all rows of ``value(matrix)``, an array that depends on the vectors' length only."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(value(matrix(batch.column(0))).ravel() for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"slot": np.arange(total.size), "total": total})

    sums = rows.select(column).mapInArrow(add, f"slot long, total {kind}").groupBy("slot").agg(F.sum("total").alias("total"))
    return np.array([row.total for row in sorted(sums.collect())])


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening:
    """The whitening of the integer vectors in an array column, all equally long.

    Sums of integers are exact, and the covariance is summed over vectors that are centred first. At most
    ``components`` directions are returned, and none along which the vectors don't vary; so a single
    vector, equal vectors, or none give no direction.
    """
    sums = _summed(vectors, column, lambda x: np.r_[x.sum(axis=0), len(x)], "long")
    if not len(sums):
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums, count = sums[:-1], int(sums[-1])
    # Centring by whole numbers keeps products exact; what is left of the mean is below one.
    whole = sums // count

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - whole).astype(np.float64)
        return centred.T @ centred

    left = (sums - whole * count) / count
    scatter = _summed(vectors, column, products, "double").reshape(len(sums), -1) - count * np.outer(left, left)
    rotated = orthogonal_columns(triangular_factor(scatter))[:, :components]
    lengths = np.sqrt((rotated ** 2).sum(axis=0))
    return Whitening(count, sums, (rotated / lengths).T, lengths ** 2 / count, float(np.trace(scatter)) / count)


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of the column ``whitened`` is from the identity, at most in any entry."""
    def value(i: int):
        return F.get("whitened", F.lit(i))

    means = whitened.agg(*[F.avg(value(i)) for i in range(components)]).first()
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = whitened.agg(*[F.avg((value(i) - means[i]) * (value(j) - means[j])) for i, j in pairs]).first()
    return max(abs(x - (i == j)) for x, (i, j) in zip(found, pairs))


def whitened_table(spark: SparkSession, tables: str) -> DataFrame:
    """All usable ``embeddings`` along their eight main directions, one row for each.

    ``deviation`` is the squared distance from the mean, times the square of the number of vectors; it
    is NULL where it exceeds 64 bits. Vectors that are NULL, empty, or hold NULL or infinite components
    are left out; repeated rows stay.
    """
    usable = usable_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)
    vectors = usable.select("vec_id", steps.alias("x"))
    fitted = fit_whitening(vectors, "x")
    n = len(fitted.eigenvalues)
    sums = F.array(*[F.lit(int(s)) for s in fitted.sums]).cast("array<long>")
    away = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(fitted.count).cast("long")), s))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    whitened = stored(fitted.transform(vectors.withColumn("deviation", deviation), "x", "vec_id", "deviation"), "whitened")
    error = identity_error(whitened, n) if n else 0.0
    explained = F.array(*[F.lit(float(e / fitted.total_variance)) for e in fitted.eigenvalues]).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
