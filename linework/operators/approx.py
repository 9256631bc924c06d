"""Sketch-based and bounded-memory summaries of tokens, lines and followers.

Every estimator here is a Spark aggregate with a fixed-size buffer per group (HyperLogLog++
for distinct counts, Greenwald-Khanna for quantiles), so partial buffers merge across tasks
and memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.functions.text import token_count

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Quantile accuracy: the rank error is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 10_000
LINE_LENGTH_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct(tokens: DataFrame, col: str = "word") -> DataFrame:
    """Estimated number of distinct values of ``col``: one row, ``n_distinct``."""
    return tokens.agg(F.approx_count_distinct(col, DISTINCT_RSD).cast("long").alias("n_distinct"))


def heavy_hitters(counts: DataFrame, share: float = 0.001, key: str = "word") -> DataFrame:
    """Keys whose count is at least ``share`` of the total: ``key``, ``n_est``.

    Counts come from a spillable hash aggregation, so they are exact and every key above
    the share is reported; the total is a scalar subquery computed once.
    """
    total = counts.agg(F.sum("n")).scalar()
    return (counts.filter(F.col("n") >= F.lit(share) * total)
            .select(key, F.col("n").cast("long").alias("n_est")))


def line_length_quantiles(lines: DataFrame, text: str = "line",
                          quantiles: tuple[float, ...] = LINE_LENGTH_QUANTILES) -> DataFrame:
    """Approximate quantiles of tokens per non-NULL line: ``q``, ``tokens``."""
    t = lines.filter(F.col(text).isNotNull()).select(token_count(F.col(text)).alias("t"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    values = t.agg(F.percentile_approx("t", qs, QUANTILE_ACCURACY).alias("_v"))
    return values.select(F.posexplode("_v").alias("_k", "tokens")).select(
        F.element_at(qs, F.col("_k") + 1).alias("q"), F.col("tokens").cast("long"))


def approx_distinct_per_key(df: DataFrame, key: str, col: str, name: str = "n_est") -> DataFrame:
    """Estimated distinct ``col`` values per ``key``, a fixed-size sketch per key."""
    return df.groupBy(key).agg(F.approx_count_distinct(col, DISTINCT_RSD).cast("long").alias(name))
