"""Skew-safe pair expansion: every 2-combination of the members of each group.

The expansion of a group of d members is d(d-1)/2 rows, and one group may hold a large share
of all rows (a friend listed by everyone, a line with thousands of words). Expanding a group
inside one task would put all of it on one executor, and AQE cannot split a generator.

:func:`pairs_within_groups` therefore expands groups with a blocked self-join. Members of a
group with more than ``block_size`` members are hashed into ``nb = ceil(d / block_size)``
buckets; bucket pair (s, t) with s <= t becomes its own join key ``(group, s, t)``, so no join
key holds more than about ``block_size`` members a side and every task's output is bounded
by about ``block_size`` squared rows. Each member is copied nb + 1 times, far fewer rows than
the output itself. Small groups (one bucket) go through the same join with key (group, 0, 0).

:func:`pairs_within_arrays` expands arrays held in one row: short arrays in place, long
ones by exploding them into members and using the blocked join.

Before expanding, a sizing pass computes the exact number of pairs from the group sizes, and
the expansion is hash-partitioned into enough tasks for that many rows (a numbered
repartition, which AQE does not coalesce): the inputs are small next to their output, and
partitioning by input size would leave the whole expansion to a few tasks.

Pairs that are grouped afterwards come from :func:`pairs_by_block`. It sends whole lists to the tasks
that group their pairs, so that pairs are never shuffled: a list of d members is sent at most once to
each task, where its pairs would be d(d-1)/2 rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1024
# Most groups that may be broadcast as the table of oversized groups (group keys and a count).
HUB_BROADCAST_LIMIT = 2_000_000
# Pair rows one join task should produce; the join's partition count follows from it.
PAIRS_PER_TASK = 4_000_000
# A smaller step is not cut into tasks of fewer pair rows than this.
FEWEST_PAIRS_PER_TASK = 50_000
# Beyond so many tasks, each one produces more rows instead: every task costs the scheduler and the shuffle.
MOST_PARTITIONS = 20_000


def _pair_stats(sizes: DataFrame, n: str, block_size: int):
    """Exact number of pairs and number of oversized groups, from per-group sizes."""
    d = F.col(n).cast("long")
    pairs = F.coalesce(F.sum(F.shiftright(d * (d - 1), 1)), F.lit(0)).cast("long")
    return sizes.agg(pairs.alias("pairs"),
                     F.count(F.when(d > block_size, 1)).alias("hubs")).first()


def rows_per_task_partitions(spark, rows: int) -> int:
    """Partitions for a step producing ``rows`` rows: at least the shuffle default, and
    enough that no task produces much more than :data:`PAIRS_PER_TASK` rows, up to
    :data:`MOST_PARTITIONS`."""
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(base, min(-(-rows // PAIRS_PER_TASK), MOST_PARTITIONS))


# Rows of one group that one task takes before the group is split over several tasks.
GROUP_BLOCK_ROWS = 200_000


def spread_by_group(df: DataFrame, group_cols: Sequence[str], spread_col: str, partitions: int,
                    block_rows: int | None = None) -> DataFrame:
    """Hash-partition ``df`` by its group, so per-group partial aggregation is complete
    within a task, except that a group with more than ``block_rows`` rows is split into
    ``ceil(n / block_rows)`` parts by a hash of ``spread_col``.

    With no oversized group the result is partitioned by ``group_cols`` alone, which later
    aggregations on those columns reuse without another shuffle. ``block_rows`` defaults to
    :data:`GROUP_BLOCK_ROWS`.
    """
    block_rows = block_rows or GROUP_BLOCK_ROWS
    g = list(group_cols)
    sizes = df.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"))
    big = (sizes.filter(F.col("_n") > block_rows)
           .select(*g, F.ceil(F.col("_n") / F.lit(block_rows)).cast("long").alias("_nb")))
    n_big = big.count()
    if n_big == 0:
        return df.repartition(partitions, *g)
    big = F.broadcast(big) if n_big <= HUB_BROADCAST_LIMIT else big
    part = F.when(F.col("_nb").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(F.col(spread_col)), F.col("_nb")))
    split = df.join(big, on=g, how="left").withColumn("_part", part)
    return split.repartition(partitions, *g, "_part").drop("_nb", "_part")


def pairs_within_groups(members: DataFrame, group_cols: Sequence[str], order: Column | str,
                        carry: Sequence[str] = (), block_size: int | None = None) -> DataFrame:
    """Every unordered pair of rows of ``members`` that share ``group_cols``.

    ``order`` must be distinct within a group; of each pair, the row with the smaller
    ``order`` becomes ``a_<col>`` and the other ``b_<col>`` for each ``carry`` column.
    Output columns: ``group_cols``, ``a_*``, ``b_*``. Rows with a NULL group key or ``order`` are skipped.
    ``block_size`` defaults to :data:`DEFAULT_BLOCK_SIZE`.
    """
    block_size = block_size or DEFAULT_BLOCK_SIZE
    g = list(group_cols)
    carry = list(carry)
    order_col = F.col(order) if isinstance(order, str) else order
    m = members.select(*g, order_col.alias("_o"), *carry)
    for c in [*g, "_o"]:
        m = m.filter(F.col(c).isNotNull())

    sizes = m.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"))
    stats = _pair_stats(sizes, "_n", block_size)
    if stats["hubs"] == 0:
        m = m.withColumn("_nb", F.lit(1))
    else:
        hubs = (sizes.filter(F.col("_n") > block_size)
                .select(*g, F.ceil(F.col("_n") / F.lit(block_size)).cast("int").alias("_nb")))
        hubs = F.broadcast(hubs) if stats["hubs"] <= HUB_BROADCAST_LIMIT else hubs
        m = m.join(hubs, on=g, how="left").withColumn("_nb", F.coalesce(F.col("_nb"), F.lit(1)))
    partitions = rows_per_task_partitions(members.sparkSession, stats["pairs"])
    return _blocked_self_join(m, g, carry, partitions)


def _blocked_self_join(m: DataFrame, g: list[str], carry: list[str], partitions: int) -> DataFrame:
    """Pairs of rows of ``m`` (columns ``g``, ``_o``, ``carry``, ``_nb``) by bucket pairs.

    Both sides are hash-partitioned on the join key into ``partitions`` parts, a numbered
    repartition that AQE does not coalesce: the inputs are small next to the pairs they
    produce, and coalescing them by input size would put the whole expansion in few tasks.
    """
    m = m.withColumn("_s", F.when(F.col("_nb") == 1, F.lit(0)).otherwise(
        F.pmod(F.xxhash64(F.col("_o")), F.col("_nb").cast("long")).cast("int")))
    side_cols = ["_o", *carry]
    left = m.select(*g, F.col("_s").alias("_s1"),
                    F.explode(F.sequence(F.col("_s"), F.col("_nb") - 1)).alias("_s2"),
                    *[F.col(c).alias("_l" + c) for c in side_cols])
    right = m.select(*g, F.explode(F.sequence(F.lit(0), F.col("_s"))).alias("_s1"),
                     F.col("_s").alias("_s2"),
                     *[F.col(c).alias("_r" + c) for c in side_cols])
    keys = [*g, "_s1", "_s2"]
    left = left.repartition(partitions, *keys)
    right = right.repartition(partitions, *keys)
    # Both sides are copies of the members, so they are never broadcast: the planner's size
    # estimate does not see the copies made by explode. A sort-merge join spills if needed.
    joined = left.join(right.hint("merge"), on=keys, how="inner").filter(
        (F.col("_s1") < F.col("_s2")) | (F.col("_l_o") < F.col("_r_o")))
    left_first = F.col("_l_o") < F.col("_r_o")
    out = [F.col(c) for c in g]
    for c in carry:
        out.append(F.when(left_first, F.col("_l" + c)).otherwise(F.col("_r" + c)).alias("a_" + c))
        out.append(F.when(left_first, F.col("_r" + c)).otherwise(F.col("_l" + c)).alias("b_" + c))
    return joined.select(*out)


def pairs_within_arrays(rows: DataFrame, array_col: str, key_cols: Sequence[str],
                        block_size: int | None = None) -> DataFrame:
    """For each row, every pair of elements at positions x < y of ``array_col``.

    Returns ``key_cols``, ``a`` (element at x) and ``b`` (element at y); a row with d elements
    gives d(d-1)/2 rows. ``key_cols`` must identify the row. Arrays of at most ``block_size``
    elements are expanded in place; longer ones through :func:`pairs_within_groups`.
    """
    block_size = block_size or DEFAULT_BLOCK_SIZE
    keys = list(key_cols)
    arr = F.col(array_col)
    # The output is up to block_size^2 / 2 rows per input row, so the input is spread over
    # a fixed number of tasks first (a numbered repartition is never coalesced by AQE);
    # otherwise a small input held in one split would expand in one task.
    spark = rows.sparkSession
    sized = rows.select(*keys, arr.alias("_arr"), F.size(arr).alias("_d"))
    d = F.col("_d").cast("long")
    pairs = F.shiftright(d * (d - 1), 1)
    stats = sized.agg(
        F.coalesce(F.sum(F.when(d <= block_size, pairs)), F.lit(0)).cast("long").alias("short"),
        F.coalesce(F.sum(F.when(d > block_size, pairs)), F.lit(0)).cast("long").alias("long"),
        F.count(F.when(d > block_size, 1)).alias("n_long")).first()
    short = (sized.filter(F.col("_d") <= block_size).select(*keys, "_arr")
             .repartition(rows_per_task_partitions(spark, stats["short"]), *keys))
    in_place = (short.select(*keys, "_arr", F.posexplode("_arr").alias("_x", "a"))
                .select(*keys, "a",
                        F.explode(F.slice("_arr", F.col("_x") + 2, F.size("_arr"))).alias("b")))
    # Long arrays: every one is oversized, so its bucket count follows from its length.
    if stats["n_long"] == 0:
        return in_place
    long_members = (sized.filter(F.col("_d") > block_size)
                    .select(*keys, F.ceil(F.col("_d") / F.lit(block_size)).cast("int").alias("_nb"),
                            F.posexplode("_arr").alias("_o", "_e")))
    spread = _blocked_self_join(long_members, keys, ["_e"],
                                rows_per_task_partitions(spark, stats["long"]))
    spread = spread.select(*keys, F.col("a__e").alias("a"), F.col("b__e").alias("b"))
    return in_place.unionByName(spread)


def block_count(lists: DataFrame, members: str) -> int:
    """Blocks for :func:`pairs_by_block`, by the exact number of pairs in the lists of the column ``members``."""
    d = F.size(members).cast("long")
    pairs = lists.agg(F.sum(F.shiftright(d * (d - 1), 1))).first()[0] or 0
    most = rows_per_task_partitions(lists.sparkSession, pairs)
    return max(1, min(most, -(-pairs // FEWEST_PAIRS_PER_TASK)))


def hash_blocks(members: Column | str, blocks: int) -> Column:
    """The block of each of the ``members``, by a hash."""
    return F.transform(members, lambda m: F.pmod(F.xxhash64(m), F.lit(blocks)).cast("int"))


def pairs_by_block(lists: DataFrame, members: str, member_blocks: Column | str, blocks: int,
                   carry: Sequence[str] = (), both_ways: bool = False) -> DataFrame:
    """Every pair of elements of each list, in the block of its first element: ``block, a, b`` and ``carry``.

    ``member_blocks`` gives the block of each element, from 0 to ``blocks`` - 1, and must be the same for equal
    elements; an element without a block is only the second one of pairs. Block k is partition k of the result, so grouping by ``block, a, b`` needs no further shuffle. The
    first element is the one that comes first in its list; with ``both_ways``, each pair also comes the other way round.
    """
    own = F.filter(F.sequence(F.lit(0), F.size("_m") - 1), lambda i: F.get("_k", i) == F.col("block"))
    sent = (lists.select(*carry, F.col(members).alias("_m"), (F.col(member_blocks) if isinstance(member_blocks, str) else member_blocks).alias("_k"))
            .where(F.size("_m") > 1).select("*", F.explode(F.array_distinct("_k")).alias("block")).where("block IS NOT NULL").withColumn("_own", own))
    if not both_ways:  # elements before the block's first one make no pairs in it
        first = F.get("_own", F.lit(0))
        sent = sent.where(first < F.size("_m") - 1).withColumns({
            "_own": F.transform("_own", lambda i: i - first), "_m": F.slice("_m", first + 1, F.size("_m"))})
    at_home = sent.select("block", *carry, "_own", "_m").repartitionById(blocks, F.col("block"))
    others = F.col("_m") if both_ways else F.slice("_m", F.col("_i") + 2, F.size("_m"))
    pairs = (at_home.select("block", *carry, "_m", F.explode("_own").alias("_i"))
             .select("block", *carry, "_i", F.get("_m", F.col("_i")).alias("a"), F.posexplode(others).alias("_j", "b")))
    return (pairs.where("_i != _j") if both_ways else pairs).select("block", "a", "b", *carry)


def join_in_grid(left: DataFrame, right: DataFrame, key: str, left_spread: str, right_spread: str,
                 block_rows: int | None = None) -> DataFrame:
    """``left`` joined with ``right`` on ``key``, heavy keys spread over a grid of tasks.

    A key with n rows on the left and m on the right gives n * m rows, all in one task of a plain join.
    Here its left rows are dealt to ceil(n / block_rows) parts by a hash of ``left_spread`` and its right
    rows to parts by ``right_spread``, and every pair of parts is joined under a key of its own. ``key`` is the only common column.
    """
    block_rows = block_rows or DEFAULT_BLOCK_SIZE
    counts = [side.groupBy(key).agg(F.count(F.lit(1)).alias(name)) for side, name in ((left, "_n"), (right, "_m"))]
    both = counts[0].join(counts[1], key)
    heavy = (F.col("_n") > block_rows) | (F.col("_m") > block_rows)
    stats = both.agg(F.sum(F.col("_n") * F.col("_m")).alias("rows"), F.count_if(heavy).alias("heavy")).first()
    grid = both.where(heavy).select(key, *[F.ceil(F.col(n) / block_rows).alias(p) for n, p in (("_n", "_p"), ("_m", "_q"))])
    grid = F.broadcast(grid) if stats["heavy"] <= HUB_BROADCAST_LIMIT else grid

    def dealt(side: DataFrame, spread: str, own: tuple[str, str], other: tuple[str, str]) -> DataFrame:
        parts = side.join(grid, key, "left").fillna(1, ["_p", "_q"])
        return parts.select(*side.columns, F.pmod(F.xxhash64(spread), own[0]).alias(own[1]),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other[0]) - 1)).alias(other[1]))

    keys, partitions = [key, "_s", "_t"], rows_per_task_partitions(left.sparkSession, stats["rows"] or 0)
    x = dealt(left, left_spread, ("_p", "_s"), ("_q", "_t")).repartition(partitions, *keys)
    y = dealt(right, right_spread, ("_q", "_t"), ("_p", "_s")).repartition(partitions, *keys)
    return x.join(y.hint("merge"), keys).drop("_s", "_t")
