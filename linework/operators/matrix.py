"""Sparse integer matrices in coordinate form ``(i, j, v)``.

Labels are opaque (text labels match textually, so ``07`` is not ``7``); values are 64-bit
integers and sums raise on overflow rather than wrap. Matrices stay in coordinate form until
a writer packs them into rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.operators.components import stored
from linework.operators.pairs import (
    join_in_grid,
    pairs_within_groups,
    rows_per_task_partitions,
    spread_by_group,
)

# The right-hand factor is broadcast to every task when it has at most this many cells
# (after summing repeated cells); larger factors are joined with a shuffle.
BROADCAST_CELLS_LIMIT = 4_000_000
# A dense product completes its rows in blocks of about this many column labels.
LABELS_PER_BLOCK = 4096
# Rows are scored against blocks of columns with about this many cells, which are broadcast one after another.
SCORED_CELLS = 2_000_000


def _v(col: str = "v"):
    return F.col(col).cast("long")


def _complete(m: DataFrame) -> DataFrame:
    """Cells with a label and a value; a NULL label or value is not a cell."""
    return m.filter(F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("v").isNotNull())


def transpose(m: DataFrame) -> DataFrame:
    """Swap row and column labels; values and any other columns unchanged. No shuffle."""
    swap = {"i": F.col("j").alias("i"), "j": F.col("i").alias("j")}
    return m.select(*[swap.get(c, F.col(c)) for c in m.columns])


def pack_rows(m: DataFrame) -> DataFrame:
    """One row per row label: ``i``, ``cells`` sorted by ``j`` then ``v`` (repeats kept)."""
    return m.groupBy("i").agg(F.sort_array(F.collect_list(F.struct("j", "v"))).alias("cells"))


def row_sums(m: DataFrame) -> DataFrame:
    """Sum and number of cells of every row: ``i``, ``s``, ``n_cells``."""
    return m.groupBy("i").agg(F.sum(_v()).alias("s"), F.count(F.lit(1)).alias("n_cells"))


def column_sums(m: DataFrame) -> DataFrame:
    """Sum and number of cells of every column: ``j``, ``s``, ``n_cells``."""
    return m.groupBy("j").agg(F.sum(_v()).alias("s"), F.count(F.lit(1)).alias("n_cells"))


def summary(m: DataFrame, name: str) -> DataFrame:
    """Shape and content of one matrix, as one row (also for an empty matrix)."""
    per_cell = m.groupBy("i", "j").agg(F.count(F.lit(1)).alias("_c"),
                                       F.sum((F.col("v") == 0).cast("long")).alias("_z"),
                                       F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    return per_cell.agg(
        F.count_distinct("i").alias("n_rows"), F.count_distinct("j").alias("n_cols"),
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n_cells"),
        F.coalesce(F.sum("_z"), F.lit(0)).cast("long").alias("n_zero"),
        F.min("_lo").cast("long").alias("min_v"), F.max("_hi").cast("long").alias("max_v"),
        F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))), F.lit(0)).cast("long")
        .alias("n_repeated"),
    ).select(F.lit(name).alias("matrix"), "n_rows", "n_cols", "n_cells", "n_zero", "min_v",
             "max_v", "n_repeated")


def multiply(a: DataFrame, b: DataFrame, dense: bool = True) -> DataFrame:
    """The product C = A x B: ``C[i, j] = sum_k A[i, k] * B[k, j]``.

    Repeated cells all contribute; cells with a NULL label or value are skipped. The right
    factor is first summed per ``(k, j)`` and broadcast when it has at most
    :data:`BROADCAST_CELLS_LIMIT` cells. Otherwise both sides are shuffled on ``k``, and a label with
    many cells is joined in a grid of blocks, each in a task of its own.
    The left cells are hash-partitioned by row label into enough tasks for the exact number
    of terms the join makes (a very long row is split by column label), so each row's terms
    are summed per ``(i, j)`` inside its task before anything is shuffled.

    ``dense=False`` returns only cells with at least one matching term (a cell whose terms
    sum to 0 stays). ``dense=True`` returns every row label of A times every column label of
    B, 0 where nothing matches: the column labels are cut into blocks, and each row's cells are
    gathered per block and completed with the labels they lack.
    """
    left = _complete(a).select("i", F.col("j").alias("k"), _v().alias("x"))
    b = _complete(b)
    right = b.groupBy(F.col("i").alias("k"), "j").agg(F.sum(_v()).alias("y"))
    columns = F.count_distinct("j") if dense else F.lit(0)
    stats = right.agg(F.count(F.lit(1)).alias("cells"), columns.alias("cols")).first()
    if stats["cells"] <= BROADCAST_CELLS_LIMIT:
        r = F.broadcast(right)
        # Spread the left rows over enough tasks for the exact number of terms the join
        # produces; a row keeps to one task (its terms then sum up before any shuffle) unless
        # it is very long, in which case it is split by column label.
        terms = (left.groupBy("k").agg(F.count(F.lit(1)).alias("_nl"))
                 .join(right.groupBy("k").agg(F.count(F.lit(1)).alias("_nr")), "k")
                 .agg(F.sum(F.col("_nl") * F.col("_nr"))).first()[0] or 0)
        left = spread_by_group(left, ["i"], "k", rows_per_task_partitions(a.sparkSession, terms))
        joined = left.join(r, "k")
    else:
        joined = join_in_grid(left, right, "k", "i", "j")
    cells = joined.groupBy("i", "j").agg(F.sum(F.col("x") * F.col("y")).alias("v"))
    if not dense:
        return cells
    # Every row gets each block of column labels once: the cells found there, and zeros for the rest.
    blocks = stats["cols"] // LABELS_PER_BLOCK + 1
    block = F.pmod(F.xxhash64("j"), F.lit(blocks)).alias("_b")
    labels = b.select("j").distinct().groupBy(block).agg(F.collect_list("j").alias("_all"))
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    every = left.select("i").distinct().select("i", F.explode(numbers).alias("_b"))
    parts = (cells.select("i", block, F.struct("j", "v").alias("_c"))
             .unionByName(every, allowMissingColumns=True)
             .groupBy("i", "_b").agg(F.collect_list("_c").alias("_found")).join(labels, "_b"))
    zeros = F.transform(F.array_except("_all", F.col("_found.j")),
                        lambda j: F.struct(j.alias("j"), F.lit(0).cast("long").alias("v")))
    return parts.select("i", F.explode(F.concat("_found", zeros)).alias("_c")).select("i", "_c.*")


def row_dot_products(left: DataFrame, right: DataFrame, dense: bool = True) -> DataFrame:
    """Dot product of every left row with every right row: ``left x transpose(right)``."""
    return multiply(left, transpose(right), dense=dense)


def cross_product(a: DataFrame) -> DataFrame:
    """The sparse product ``transpose(A) x A``: ``j``, ``l``, ``v`` for every ordered pair of
    columns that share a row, ``j = l`` included.

    Cells are first summed per ``(i, j)`` (the sum of products of repeated cells equals the
    product of their sums), then the columns of each row are paired with the blocked pair
    join, so a row with very many cells is spread over many tasks.
    """
    s = a.groupBy("i", "j").agg(F.sum(_v()).alias("s"))
    diagonal = s.groupBy("j").agg(F.sum(F.col("s") * F.col("s")).alias("v")).select(
        "j", F.col("j").alias("l"), "v")
    pairs = pairs_within_groups(s, ["i"], "j", carry=["j", "s"])
    off = (pairs.groupBy(F.col("a_j").alias("j"), F.col("b_j").alias("l"))
           .agg(F.sum(F.col("a_s") * F.col("b_s")).alias("v")))
    # Both orientations of each summed pair, from one expansion.
    both = off.select(F.explode(F.array(F.struct("j", "l", "v"), F.struct(
        F.col("l").alias("j"), F.col("j").alias("l"), "v"))).alias("_c")).select("_c.*")
    return diagonal.unionByName(both)


def _numbered(m: DataFrame, label: str) -> DataFrame:
    """The different labels of a column with numbers in the same order, which are faster to add up by."""
    return stored(m.select(label).distinct().orderBy(label).withColumn(f"{label}_number", F.monotonically_increasing_id()), "labels")


def row_recommendations(a: DataFrame, k: int = 10) -> DataFrame:
    """For each row, up to ``k`` columns that it lacks and that go best with its cells: ``i, rank, j, score``.

    The score of a column is the row's cell in ``A x (transpose(A) x A)``: it adds up how often the column
    goes together with each of the row's columns, weighted by the row's values. Columns that never share
    a row with one of the row's columns are no candidates; negative scores are. Ties go to the smaller label.
    """
    given = _complete(a).select("i", "j", "v")
    rows, columns = _numbered(given, "i"), _numbered(given, "j")
    a = stored(given.join(rows, "i").join(columns, "j").select(F.col("i_number").alias("i"), F.col("j_number").alias("j"), "v"), "cells")
    together = stored(cross_product(a).select(F.col("j").alias("i"), F.col("l").alias("j"), "v"), "column-products")
    blocks = -(-together.count() // SCORED_CELLS) or 1
    own = a.groupBy("i").agg(F.collect_set("j").alias("own")).withColumnRenamed("i", "row")

    def best(scores: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("i").orderBy(F.desc("v"), "j"))
        return scores.withColumn("rank", rank).where(F.col("rank") <= k)

    def block_scores(block: int) -> DataFrame:
        scores = multiply(a, together.where(F.pmod(F.xxhash64("j"), F.lit(blocks)) == block), dense=False)
        known = (F.col("i") == F.col("row")) & F.array_contains("own", F.col("j"))
        return best(scores.join(own.hint("shuffle_hash"), known, "left_anti")).drop("rank")

    # The product lies by rows, and all but the best columns of a block are left out there, so it is never shuffled.
    found = best(reduce(DataFrame.unionByName, [stored(block_scores(block), "best-columns") for block in range(blocks)]))
    return (found.toDF("i_number", "j_number", "score", "rank").join(rows, "i_number").join(columns, "j_number")
            .select("i", "rank", "j", "score"))
