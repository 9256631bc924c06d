"""Friend graphs without direction: islands, triangles and how closely knit a person's circle is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.operators.components import connected_components, small_side, stored


def friend_links(edges: DataFrame) -> DataFrame:
    """Each pair of different people of whom at least one lists the other: ``a < b``."""
    return (edges.where("person != friend")
            .select(F.least("person", "friend").alias("a"), F.greatest("person", "friend").alias("b")).distinct())


def everyone(lists: DataFrame) -> DataFrame:
    """``id`` of every person who has a list, even an empty one, or is listed."""
    return lists.select(F.explode(F.array_append("friends", F.col("person"))).alias("id")).distinct()


def friend_components(edges: DataFrame, people: DataFrame) -> DataFrame:
    """The islands of the friend graph: ``id``, ``component`` and ``n_members`` of everyone in ``people (id)``.

    Two people are on the same island if a chain of friendships of any length joins them, whoever lists
    whom. ``component`` is the smallest id on the island.
    """
    alone = people.select(F.col("id").alias("a"), F.col("id").alias("b"))
    found = stored(connected_components(friend_links(edges).unionByName(alone)), "components")
    sizes = small_side(found.groupBy("component").agg(F.count("*").alias("n_members")))
    return found.join(sizes, "component").select(F.col("node").alias("id"), "component", "n_members")


def friend_triangles(edges: DataFrame) -> DataFrame:
    """Triangles around each person with a friendship: ``id, n_links, n_triangles, cohesion``.

    Every link points from the person with fewer links to the one with more (ties by id). A triangle
    then has one path of two arrows, u -> v -> w, closed by u -> w. However many people are linked to a
    hub, few arrows leave it: at most the square root of twice the number of links. So hubs don't open
    the quadratic number of pairs among their friends, and no key of the closing join is heavy.
    """
    links = stored(friend_links(edges), "friend-links")
    ends = links.select(F.explode(F.array("a", "b")).alias("id"))
    degrees = stored(ends.groupBy("id").agg(F.count("*").alias("n_links")), "link-counts")
    side = small_side(degrees)
    ranked = (links.join(side.select(F.col("id").alias("a"), F.col("n_links").alias("n")), "a")
              .join(side.select(F.col("id").alias("b"), F.col("n_links").alias("m")), "b"))
    up = F.struct("n", "a") < F.struct("m", "b")
    arrows = stored(ranked.select(F.when(up, F.col("a")).otherwise(F.col("b")).alias("u"),
                                  F.when(up, F.col("b")).otherwise(F.col("a")).alias("v")), "arrows")
    onward = arrows.groupBy(F.col("u").alias("v")).agg(F.collect_list("v").alias("next"))
    paths = arrows.join(onward, "v").select("u", "v", F.explode("next").alias("w"))
    closed = paths.join(arrows.select("u", F.col("v").alias("w")), ["u", "w"])
    corners = closed.select(F.explode(F.array("u", "v", "w")).alias("id")).groupBy("id").agg(F.count("*").alias("n_triangles"))
    found = degrees.join(corners, "id", "left").select("id", "n_links", F.coalesce("n_triangles", F.lit(0)).alias("n_triangles"))
    pairs = F.col("n_links") * (F.col("n_links") - 1) / 2
    return found.withColumn("cohesion", F.when(F.col("n_links") > 1, F.col("n_triangles") / pairs))
