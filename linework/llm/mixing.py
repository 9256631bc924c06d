"""Mix sources to target weights by repeating or leaving out documents at random.

A source whose share of the words should be twice its present share gets a mean repetition rate of
two, and so on. Each document appears as often as a Poisson distribution with its source's rate
says: the distribution is inverted at a number that is hashed from the document's id and a seed,
so the same input always gives the same mixture, whatever the partitions. The copies are then
shuffled over the whole output.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.components import stored

#: Power of a source's size that gives its weight: 1 keeps the shares, 0 makes all sources equal.
TEMPERATURE = 0.7


def poisson_count(rate: Column, uniform: Column) -> Column:
    """The smallest k whose cumulative Poisson probability exceeds ``uniform`` (from 0 to 1).

    The probabilities are summed term by term up to far beyond the mean (``rate`` + 12 standard
    deviations + 20), where the rest is too small to matter for 53-bit numbers. Rates above 500
    are split in equal parts by :func:`repetitions`, as their first term would be too small.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.exp(-rate).alias("term"), F.exp(-rate).alias("total"),
                     F.when(uniform >= F.exp(-rate), 1).otherwise(0).alias("k"))

    def step(state: Column, k: Column) -> Column:
        term = state.term * rate / k
        total = state.total + term
        return F.struct(term.alias("term"), total.alias("total"),
                        (state.k + F.when(uniform >= total, 1).otherwise(0)).alias("k"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state.k)


def uniform_hash(*columns: Column | str) -> Column:
    """A number from 0 up to 1 that depends on the columns only."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) * F.lit(2.0**-53)


def source_rates(docs: DataFrame, weights: DataFrame | None = None, temperature: float = TEMPERATURE) -> DataFrame:
    """``source, rate``: how often each source's documents should appear on average.

    ``weights (source, weight)`` gives the target share of characters; without it a source of n
    characters weighs n to the power ``temperature``. Sources without a weight get the rate 0. The
    mixture has about as many characters as the input. NULL is a source like any other.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size"))
    if weights is None:
        shares = sizes.withColumn("weight", F.pow("size", F.lit(temperature)))
    else:
        target = weights.groupBy(F.col("source").alias("_source")).agg(F.sum("weight").alias("weight"))
        shares = (sizes.join(target, F.col("source").eqNullSafe(F.col("_source")), "left")
                  .select("source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    shares = stored(shares, "source-shares")
    total = shares.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    factor = (total["size"] or 0) / total["weight"] if total["weight"] else 0.0
    return stored(shares.select("source", (F.col("weight") * factor / F.col("size")).alias("rate")), "source-rates")


def _copies(docs: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    """``row, copy``: the rows as structs, so that their columns can't clash with others, in random order."""
    parts = F.greatest(F.ceil(F.col("rate") / 500), F.lit(1)).cast("int")
    count = F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda n, part: n + poisson_count(
        F.col("rate") / parts, uniform_hash("doc_id", "text_hash", F.lit(seed), part)))
    known = rates.select(F.col("source").alias("known_source"), "rate")
    copies = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "source", F.xxhash64("text").alias("text_hash"))
              .join(known, F.col("source").eqNullSafe(F.col("known_source")))
              .withColumn("count", F.when(F.col("rate") > 0, count).otherwise(F.lit(0))).where("count > 0")
              .select("row", "doc_id", "text_hash", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("copy"))
              .select("row", "copy", F.xxhash64(F.lit(seed + 1), "doc_id", "text_hash", "copy").alias("order")))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return copies.repartition(partitions, "order").sortWithinPartitions("order").select("row", "copy")


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each repeated by its source's rate, in random order over all partitions.

    Adds ``copy``, from 0. Rows that repeat an id and text get equal counts. Rows of sources without a
    rate are left out, as are rows whose count is 0.
    """
    names = [c for c in docs.columns if c != "copy"]
    return _copies(docs, rates, seed).select(*[F.col("row").getField(c).alias(c) for c in names], "copy")


def mixture_table(spark: SparkSession, tables: str) -> DataFrame:
    """All of ``documents`` mixed so that large sources weigh less than their size."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return mix_sources(docs, source_rates(docs))


def mix_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """``docs`` mixed like :func:`mixture_table`, with the same columns, whatever their names are.

    NULL is a source like any other, and a NULL text counts like an empty one.
    """
    return _copies(docs, source_rates(docs), 0).select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
