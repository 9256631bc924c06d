"""Directed friend graphs: edges, the follower index and common friends of pairs.

A friend list ``p: f1, f2`` is a set of directed edges p -> f. The follower index inverts it
(for each f, everyone who lists f); the common friends of a pair (a, b) are the f listed by
both. Pairs are generated through the inverted index, so only pairs that share a friend are
ever produced. Follower lists are sent to the tasks that gather the pairs of some of the people
(:func:`linework.operators.pairs.pairs_by_block`), so a friend listed by a large part of the graph
is spread over many tasks, and the pairs themselves are never shuffled.
"""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.operators.latest import latest_per_key
from linework.operators.pairs import block_count, hash_blocks, pairs_by_block, pairs_within_arrays, pairs_within_groups


def friend_edges(lists: DataFrame) -> DataFrame:
    """One edge per list item: ``line_id``, ``pos`` (1-based), ``friend``, ``person``.

    Repeated items, self-listing and repeated lines all stay.
    """
    return (lists.select("line_id", "person", F.posexplode("friends").alias("_p", "friend"))
            .select("line_id", (F.col("_p") + 1).cast("int").alias("pos"), "friend", "person"))


def collect_followers(edges: DataFrame) -> DataFrame:
    """The follower index: ``friend``, ``persons`` (sorted, one entry per edge)."""
    return edges.groupBy("friend").agg(F.sort_array(F.collect_list("person")).alias("persons"))


def follower_counts(edges: DataFrame) -> DataFrame:
    """In-degree per friend: distinct followers and edges (repeats included)."""
    per_person = edges.groupBy("friend", "person").agg(F.count(F.lit(1)).alias("_e"))
    return per_person.groupBy("friend").agg(F.count(F.lit(1)).alias("n_followers"),
                                            F.sum("_e").alias("n_edges"))


def top_followed(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` friends with the most edges, with the pair rows each adds to common friends."""
    top = counts.orderBy(F.desc("n_edges"), F.asc("friend")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_edges"), F.asc("friend")))
    n = F.col("n_edges")
    return top.select(rank.alias("rank"), "friend", "n_edges", "n_followers",
                      F.shiftright(n * (n - 1), 1).cast("long").alias("n_pairs"))


def follower_pairs(followers: DataFrame, key: str = "line_id") -> DataFrame:
    """Every 2-combination by position of each sorted follower list, with its friend.

    Input rows: ``key`` (identifying the list), ``friend``, ``persons``. A list of d persons
    gives d(d-1)/2 rows (repeats give pairs of a person with itself); ``person_a <= person_b``.
    Output: ``key`` (unless it is ``friend``), ``person_a``, ``person_b``, ``friend``.
    """
    keys = [key, "friend"] if key != "friend" else ["friend"]
    sorted_lists = followers.select(*keys, F.sort_array("persons").alias("_p"))
    pairs = pairs_within_arrays(sorted_lists, "_p", keys)
    return pairs.select(*keys[:-1], F.col("a").alias("person_a"), F.col("b").alias("person_b"),
                        "friend")


def edge_pairs(edges: DataFrame) -> DataFrame:
    """Pair rows of common friends with multiset semantics: ``person_a, person_b, friend``.

    For each friend, its edges are ordered by person (ties by edge id) and every two edges
    form one row, so repeated edges yield self pairs and repeated friends, as in a positional
    pairing of the sorted follower list.
    """
    order = F.struct("person", "line_id", "pos")
    pairs = pairs_within_groups(edges, ["friend"], order, carry=["person"])
    return pairs.select(F.col("a_person").alias("person_a"), F.col("b_person").alias("person_b"),
                        "friend")


def _follower_sets(edges: DataFrame) -> DataFrame:
    """Everyone who lists each friend, once each and sorted: ``friend, persons``."""
    return (edges.where("friend IS NOT NULL").groupBy("friend")
            .agg(F.sort_array(F.collect_set("person")).alias("persons")))


def _pairs_at_home(followers: DataFrame) -> DataFrame:
    """The pairs within sorted follower lists: ``block, a, b, friend``."""
    blocks = block_count(followers, "persons")
    return pairs_by_block(followers, "persons", hash_blocks("persons", blocks), blocks, ["friend"])


def _gathered(pairs: DataFrame) -> DataFrame:
    return (pairs.groupBy("block", F.col("a").alias("person_a"), F.col("b").alias("person_b"))
            .agg(F.sort_array(F.collect_list("friend")).alias("friends")))


def shared_friends(followers: DataFrame) -> DataFrame:
    """Per pair of people in the same lists of ``followers (friend, persons)``, the sorted friends of those lists.

    Pairs are made by position in the sorted list, so a person who is in a list twice is also paired with itself.
    """
    lists = followers.select("friend", F.sort_array("persons").alias("persons"))
    return _gathered(_pairs_at_home(lists)).drop("block")


#: Names drawn for each block to find the bounds between blocks in order.
NAMES_PER_BLOCK = 50


def _first_part(name: str) -> str:
    """The text that decides where the pairs of ``name`` stand among all texts ``a-b``.

    Only names with the same part before their first '-' can have mixed pairs.
    """
    return name.split("-", 1)[0] + "-"


def shared_friends_in_order(followers: DataFrame) -> DataFrame:
    """The rows of :func:`shared_friends`, in partitions that follow one another in the order of the text ``a-b``.

    Bounds between the partitions come from drawn names, each as likely as it has pairs. They only decide
    how evenly the pairs are spread.
    """
    lists = followers.select("friend", F.sort_array("persons").alias("persons"))
    blocks = block_count(lists, "persons")
    later = lists.select(F.size("persons").alias("n"), F.posexplode("persons").alias("i", "person")).select(
        "person", (F.col("n") - 1 - F.col("i")).alias("pairs"))
    total = later.agg(F.sum("pairs")).first()[0] or 1
    drawn = later.where(F.rand(1) < F.col("pairs") * (NAMES_PER_BLOCK * blocks / total)).select("person").collect()
    bounds = sorted({_first_part(name) for name in sorted(r.person for r in drawn)[NAMES_PER_BLOCK::NAMES_PER_BLOCK]})

    @F.pandas_udf("array<int>")
    def places(persons: pd.Series) -> pd.Series:
        return persons.map(lambda names: [bisect_right(bounds, _first_part(name)) for name in names])

    placed = lists.withColumn("places", places("persons"))
    return _gathered(pairs_by_block(placed, "persons", "places", len(bounds) + 1, ["friend"])).drop("block")


def common_friends(edges: DataFrame) -> DataFrame:
    """Common friends of each pair (multiset): ``person_a <= person_b``, sorted ``friends``."""
    return shared_friends(collect_followers(edges.where("friend IS NOT NULL")))


def common_friends_distinct(edges: DataFrame) -> DataFrame:
    """Common friends with set semantics: ``person_a < person_b``, distinct sorted friends."""
    return shared_friends(_follower_sets(edges))


def common_friend_counts(edges: DataFrame) -> DataFrame:
    """Number of distinct friends each pair shares (pairs sharing none are absent)."""
    return (_pairs_at_home(_follower_sets(edges)).groupBy("block", F.col("a").alias("person_a"), F.col("b").alias("person_b"))
            .agg(F.count(F.lit(1)).alias("n")).drop("block"))


def top_pairs(counts: DataFrame, k: int = 1000) -> DataFrame:
    """The ``k`` pairs sharing the most friends (ties by the pair): ``rank``, pair, ``n``."""
    order = [F.desc("n"), F.asc("person_a"), F.asc("person_b")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "person_a", "person_b", "n")


def friend_recommendations(edges: DataFrame, k: int = 10) -> DataFrame:
    """Per person, up to ``k`` people they do not list who share the most friends with them.

    All candidates of a person are counted in one block, to which the person's own lists are sent as
    well. Those already listed are left out there, and the rest is ranked without another shuffle.
    """
    followers = _follower_sets(edges)
    blocks = block_count(followers, "persons")
    shared = followers.withColumn("blocks", hash_blocks("persons", blocks))
    # A pair without a friend says that the first person lists the second one.
    home = F.element_at(hash_blocks(F.array("person"), blocks), 1)
    listed = edges.select(F.lit(None).cast("string").alias("friend"), F.array("person", "friend").alias("persons"),
                          F.array(home, F.lit(None)).alias("blocks"))
    pairs = pairs_by_block(shared.union(listed), "persons", "blocks", blocks, ["friend"], both_ways=True)
    fresh = (pairs.groupBy("block", F.col("a").alias("person"), F.col("b").alias("candidate"))
             .agg(F.count("friend").alias("n_common"), F.count(F.lit(1)).alias("rows")).where("n_common = rows"))
    rank = F.row_number().over(Window.partitionBy("block", "person").orderBy(F.desc("n_common"), "candidate"))
    return fresh.withColumn("rank", rank).where(F.col("rank") <= k).select("person", "candidate", "n_common", "rank")


def mutual_friendships(edges: DataFrame) -> DataFrame:
    """Pairs ``person_a < person_b`` who list each other (on any of their lines)."""
    e = edges.filter(F.col("person") != F.col("friend"))
    forward = F.col("person") < F.col("friend")
    keyed = e.select(F.least("person", "friend").alias("person_a"),
                     F.greatest("person", "friend").alias("person_b"),
                     forward.alias("_fwd"))
    return (keyed.groupBy("person_a", "person_b")
            .agg(F.max(F.col("_fwd").cast("int")).alias("_f"),
                 F.min(F.col("_fwd").cast("int")).alias("_b"))
            .filter((F.col("_f") == 1) & (F.col("_b") == 0))
            .select("person_a", "person_b"))


def latest_lists(lists: DataFrame, key: str = "person",
                 order: tuple[str, ...] = ("arrived_at", "line_id")) -> DataFrame:
    """One row per ``key``: the list of its latest line (ties by the larger line id)."""
    return latest_per_key(lists, [key], list(order))


def list_changes(lists: DataFrame) -> DataFrame:
    """Whom each line of ``lists (line_id, person, friends, arrived_at)`` added to its person's list or removed.

    A person's lines follow one another by ``arrived_at``, ties by ``line_id``; each replaces the list
    before it, and the first starts from an empty one. Returns ``line_id, friend, person, arrived_at,
    change``, with ``change`` either ``added`` or ``removed``. Repeated items and their order don't matter.
    """
    before = F.lag("friends", 1).over(Window.partitionBy("person").orderBy("arrived_at", "line_id"))
    earlier = F.coalesce(before, F.array().cast("array<string>"))

    def marked(items: Column, change: str) -> Column:
        return F.transform(items, lambda friend: F.struct(friend.alias("friend"), F.lit(change).alias("change")))

    changes = F.concat(marked(F.array_except("friends", "earlier"), "added"), marked(F.array_except("earlier", "friends"), "removed"))
    return (lists.withColumn("earlier", earlier).select("line_id", "person", "arrived_at", F.explode(changes).alias("_c"))
            .select("line_id", "_c.friend", "person", "arrived_at", "_c.change"))


def link_differences(one: DataFrame, other: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Links ``(friend, person)`` that only one of two tables holds: ``friend, person, missing_from``.

    ``names`` are those of the two tables. All links go through a single aggregation with a mark of
    their table, so each is shuffled once, and repeated ones are merged before that.
    """
    marked = one.select("friend", "person", F.lit(1).alias("mark")).unionByName(other.select("friend", "person", F.lit(2).alias("mark")))
    found = marked.groupBy("friend", "person").agg(F.min("mark").alias("low"), F.max("mark").alias("high")).where("low = high")
    return found.select("friend", "person", F.when(F.col("low") == 1, names[1]).otherwise(names[0]).alias("missing_from"))
