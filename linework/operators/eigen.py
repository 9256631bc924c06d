"""Dominant eigenpair of a symmetric sparse matrix, by Lanczos iteration on Spark.

The matrix stays a distributed ``(j, l, v)`` table; each step multiplies it with the newest
basis vector (a join on ``l`` and a sum per ``j``), then orthogonalizes the result against
the whole basis twice (classical Gram-Schmidt, repeated). The basis is one table
``(j, q)`` holding each label's coordinates in all basis vectors, so a step costs a few small
jobs however many vectors there are. Only scalars reach the driver: the Lanczos coefficients,
from which the small tridiagonal eigenproblem gives the Ritz value and its residual bound.
Each step's tables are checkpointed to the shared checkpoint folder, which cuts the lineage
and lets a lost executor's work be read back instead of recomputed.

Lanczos needs far fewer products than plain power iteration when the two largest eigenvalues
are close: the error falls about like exp(-2 k sqrt(gap)) instead of (1 - gap)^k.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.session import scratch_root

DEFAULT_TOL = 1e-10
# Vectors kept at a time; then the iteration starts again from the best vector so far.
DEFAULT_BASIS_SIZE = 60


def _lit_array(values) -> F.Column:
    return F.array(*[F.lit(float(x)) for x in values])


def _dot(arr, coef) -> F.Column:
    """Sum over k of arr[k] * coef[k], as one expression per row."""
    return F.aggregate(F.zip_with(arr, coef, lambda a, b: a * b), F.lit(0.0), lambda s, t: s + t)


def _column_sums(df: DataFrame, arr: str, size: int) -> np.ndarray:
    """Sum of each array position over all rows (the arrays have ``size`` entries), as one
    global aggregation with a map-side partial step and no shuffle of the rows."""
    row = df.agg(*[F.sum(F.col(arr)[k]) for k in range(size)]).first()
    return np.array([0.0 if x is None else float(x) for x in row])


def _top_ritz(alphas: list[float], betas: list[float]) -> tuple[float, np.ndarray, float]:
    """Largest eigenvalue of the tridiagonal matrix, its eigenvector, and the next one."""
    t = np.diag(alphas)
    if betas:
        off = np.array(betas[: len(alphas) - 1])
        t += np.diag(off, 1) + np.diag(off, -1)
    w, v = np.linalg.eigh(t)
    second = w[-2] if len(w) > 1 else -np.inf
    return float(w[-1]), v[:, -1], float(second)


def dominant_eigenvector(g: DataFrame, tol: float = DEFAULT_TOL,
                         basis_size: int = DEFAULT_BASIS_SIZE) -> DataFrame:
    """Unit eigenvector of the largest eigenvalue of the symmetric matrix ``g(j, l, v)``.

    Returns ``j``, ``x`` (the eigenvector entry, sign chosen so the entry of largest
    magnitude is positive) and ``lambda`` (the eigenvalue, as the Rayleigh quotient). Stops
    when the residual bound of the top Ritz pair is below ``tol`` times both the Ritz value
    and its distance to the next Ritz value, or when the basis spans the whole space. A basis of
    ``basis_size`` vectors (2 at least) that has not converged is replaced by its best vector.
    """
    spark = g.sparkSession
    scratch_root(spark)
    # The matrix is hash-partitioned on its column label once and kept so (a checkpoint keeps
    # the partitioning); each product then moves only the vector to the matrix's partitions.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    mat = (g.select("j", "l", F.col("v").cast("double").alias("v"))
           .repartition(parts, "l").checkpoint(eager=True))
    seed = (F.pmod(F.xxhash64("j"), F.lit(1000)) + 1).cast("double") / 1000.0
    start = mat.select("j").distinct().select("j", seed.alias("x"))
    norm0 = start.agg(F.sqrt(F.sum(F.col("x") * F.col("x")))).first()[0]
    if not norm0:
        return spark.createDataFrame([], "j string, x double, lambda double")
    basis = start.select("j", F.array(F.col("x") / norm0).alias("q")).checkpoint(eager=True)
    n = basis.count()

    def side(vector: DataFrame) -> DataFrame:
        return vector.repartition(parts, "l")

    alphas: list[float] = []
    betas: list[float] = []
    theta, y = 0.0, np.array([1.0])
    while True:
        k = len(alphas)
        newest = basis.select("j", F.element_at("q", -1).alias("x"))
        gq = (mat.join(side(newest.withColumnRenamed("j", "l")), "l")
              .groupBy("j").agg(F.sum(F.col("v") * F.col("x")).alias("w")))
        w = basis.join(gq, "j", "left").select(
            "j", "q", F.coalesce(F.col("w"), F.lit(0.0)).alias("w")).checkpoint(eager=True)
        size = k + 1
        c1 = _column_sums(w.select(F.transform("q", lambda e: e * F.col("w")).alias("p")), "p", size)
        w1 = F.col("w") - _dot(F.col("q"), _lit_array(c1))
        # The second pass's coefficients and the squared norm, in one job.
        stats = w.select(F.concat(F.transform("q", lambda e: e * w1), F.array(w1 * w1)).alias("p"))
        sums = _column_sums(stats, "p", size + 1)
        c2, ss = sums[:size], sums[size]
        alphas.append(float(c1[k] + c2[k]))
        beta = float(np.sqrt(max(ss - float(np.dot(c2, c2)), 0.0)))
        theta, y, second = _top_ritz(alphas, betas)
        residual = beta * abs(y[-1])
        gap = theta - second if np.isfinite(second) else abs(theta)
        if beta == 0.0 or residual <= tol * min(abs(theta), gap) or size == n:
            break
        if size >= max(basis_size, 2):
            best = _dot(F.col("q"), _lit_array(y))
            restart = w.select("j", best.alias("x")).checkpoint(eager=True)
            norm = restart.agg(F.sqrt(F.sum(F.col("x") * F.col("x")))).first()[0]
            basis = restart.select("j", F.array(F.col("x") / norm).alias("q"))
            alphas, betas = [], []
            continue
        betas.append(beta)
        w2 = (w1 - _dot(F.col("q"), _lit_array(c2))) / beta
        # A projection of the checkpointed table: the lineage stays one step deep.
        basis = w.select("j", F.concat("q", F.array(w2)).alias("q"))
    x = _dot(F.col("q"), _lit_array(y))
    vec = basis.select("j", x.alias("x")).checkpoint(eager=True)
    lead = vec.agg(F.max_by("x", F.abs("x"))).first()[0]
    sign = -1.0 if lead is not None and lead < 0 else 1.0
    norm = vec.agg(F.sqrt(F.sum(F.col("x") * F.col("x")))).first()[0]
    unit = vec.select("j", (F.col("x") * sign / norm).alias("x")).checkpoint(eager=True)
    gx = (mat.join(side(unit.withColumnRenamed("j", "l").withColumnRenamed("x", "xl")), "l")
          .groupBy("j").agg(F.sum(F.col("v") * F.col("xl")).alias("gx")))
    rayleigh = unit.join(gx, "j").agg(F.sum(F.col("x") * F.col("gx"))).first()[0]
    return unit.select("j", "x", F.lit(float(rayleigh)).alias("lambda"))
