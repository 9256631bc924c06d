"""Connected components of an undirected graph, by hooking nodes to neighbours and contracting the graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.session import fresh_path

#: Tables of up to so many rows (of an id and a label) are sent to all executors; larger ones are shuffled.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared scratch folder and read back."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame) -> DataFrame:
    """``table`` marked for a broadcast if it is small. Otherwise a join splits keys with many rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _ranked(node: str, step: int) -> Column:
    """A node behind a random number that differs from step to step."""
    return F.struct(F.xxhash64(node, F.lit(step)).alias("rank"), F.col(node).alias("node"))


def contraction_steps(links: DataFrame) -> list[DataFrame]:
    """Merge the ends of ``links (a, b)`` until none is left.

    Each step returns a table ``node, into``. Every node hooks to the neighbour of lowest rank, if that
    is below its own. Hooks form trees, and a node goes into the node two hooks up. Links between the
    merged nodes remain for the next step. Ranks are drawn anew in each step, so less than half of the
    nodes are left on average, whatever the graph looks like: a chain takes as few steps as a star.
    """
    steps: list[DataFrame] = []
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct(), "links")
    while not links.isEmpty():
        ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        both = links.select(F.explode(ends).alias("ends")).select("ends.*")
        lowest = both.groupBy("a").agg(F.min(_ranked("b", len(steps))).alias("near"))
        hooks = lowest.select(F.col("a").alias("node"), F.least("near", _ranked("a", len(steps))).node.alias("parent"))
        above = hooks.select(F.col("node").alias("parent"), F.col("parent").alias("into"))
        merged = stored(hooks.join(above, "parent").select("node", "into"), "merged-nodes")
        steps.append(merged)
        moved = (links.join(merged.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
                 .join(merged.select(F.col("node").alias("b"), F.col("into").alias("y")), "b"))
        links = stored(moved.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    return steps


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that occurs in ``edges (a, b)``.

    Returns ``node, component``. Repeated links and their direction don't matter. NULL ends and
    self-links are ignored, except that a node linked only to itself is its own component. The number
    of steps grows with the logarithm of the number of nodes, and the tables shrink from step to step.
    """
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b")
    groups = None
    for merged in reversed(contraction_steps(edges)):
        if groups is not None:
            later = groups.withColumnRenamed("node", "into")
            merged = merged.join(later, "into", "left").select("node", F.coalesce("group", "into").alias("into"))
        groups = stored(merged.select("node", F.col("into").alias("group")), "groups")
    alone = edges.where("a = b").select(F.col("a").alias("node")).distinct()
    if groups is None:
        return alone.select("node", F.col("node").alias("component"))
    smallest = groups.groupBy("group").agg(F.min("node").alias("component"))
    linked = groups.join(smallest, "group").select("node", "component")
    alone = alone.join(groups.select("node"), "node", "left_anti")
    return linked.unionByName(alone.select("node", F.col("node").alias("component")))
