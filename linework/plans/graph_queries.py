"""Graph queries over a folder of raw tables (``friend_lists``, ``follower_lists``, and the
shared ``lineitem`` and ``orders`` tables).

Each function takes a session and the folder holding the tables and returns a lazy DataFrame.
Parsing quarantines malformed lines; the parse queries also store them under the scratch root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.text import day_of
from linework.operators import approx, circles, graph, quality
from linework.operators.components import stored
from linework.operators.format import common_friend_lines, follower_lines
from linework.operators.page_rank import page_rank as _page_rank
from linework.operators.similarity import similar_people
from linework.plans import jobs
from linework.session import fresh_path
from linework.sources.lines import read_table
from linework.sources.parse import parse_follower_lists as _parse_followers
from linework.sources.parse import parse_friend_lists as _parse_friends
from linework.sources.text_files import write_sorted_lines
from linework.streaming import graph as sg


def _friend_lists(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return _parse_friends(read_table(spark, tables_dir, "friend_lists"), keep).valid


def _follower_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parse_followers(read_table(spark, tables_dir, "follower_lists")).valid


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.friend_edges(_friend_lists(spark, tables_dir))


def _read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def parse_friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid friend lists; lines without ':' are stored in a quarantine table."""
    parsed = _parse_friends(read_table(spark, tables_dir, "friend_lists"))
    parsed.write_rejected(fresh_path(spark, "friend_lists_quarantine"))
    return parsed.valid


def parse_follower_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid follower lists; lines without a TAB are stored in a quarantine table."""
    parsed = _parse_followers(read_table(spark, tables_dir, "follower_lists"))
    parsed.write_rejected(fresh_path(spark, "follower_lists_quarantine"))
    return parsed.valid


def friend_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One directed edge per friend-list item."""
    return _edges(spark, tables_dir)


def collect_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follower index of the friend lists."""
    return graph.collect_followers(_edges(spark, tables_dir))


def follower_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct followers and edges of every listed person."""
    return graph.follower_counts(_edges(spark, tables_dir))


def approx_follower_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct followers of every listed person, one small sketch each."""
    return approx.approx_distinct_per_key(_edges(spark, tables_dir), "friend", "person")


def top_followed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most-listed people and the pair rows each adds."""
    return graph.top_followed(graph.follower_counts(_edges(spark, tables_dir)), 100)


def follower_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every positional pair of every sorted follower list."""
    return graph.follower_pairs(_follower_lists(spark, tables_dir))


def collect_pair_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair from the follower lists, all friends the pair shares."""
    return graph.shared_friends(_follower_lists(spark, tables_dir))


def common_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common friends of each pair over the directed friend lists (multiset)."""
    return graph.common_friends(_edges(spark, tables_dir))


def common_friends_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common friends with set semantics."""
    return graph.common_friends_distinct(_edges(spark, tables_dir))


def common_friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct friends each pair shares."""
    return graph.common_friend_counts(_edges(spark, tables_dir))


def top_common_friend_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1,000 pairs sharing the most friends."""
    return graph.top_pairs(graph.common_friend_counts(_edges(spark, tables_dir)), 1000)


def friend_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten people per person to add, by shared friends."""
    return graph.friend_recommendations(_edges(spark, tables_dir), 10)


def mutual_friendships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of people who list each other."""
    return graph.mutual_friendships(_edges(spark, tables_dir))


def friend_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The island of the friend graph on which each person is, with its size."""
    return circles.friend_components(_edges(spark, tables_dir), circles.everyone(_friend_lists(spark, tables_dir)))


def friend_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, triangles and cohesion of each person's circle."""
    return circles.friend_triangles(_edges(spark, tables_dir))


def page_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence score of each person in the friend graph."""
    return _page_rank(_edges(spark, tables_dir), circles.everyone(_friend_lists(spark, tables_dir)))


def similar_people_minhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of people with similar friend sets, found through MinHash signatures."""
    return similar_people(_edges(spark, tables_dir))


def list_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines per list length, for friend and follower lists."""
    return quality.list_size_histogram(_friend_lists(spark, tables_dir),
                                       _follower_lists(spark, tables_dir))


def pair_row_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact pair rows the pairing steps will produce, before running them."""
    return quality.pair_row_totals(_edges(spark, tables_dir), _follower_lists(spark, tables_dir))


def bulk_buyer_common_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common friends over customers listing the parts they bought in bulk (quantity >= 45)."""
    lineitem = read_table(spark, tables_dir, "lineitem")
    orders = read_table(spark, tables_dir, "orders")
    edges = (lineitem.filter(F.col("l_quantity") >= 45)
             .join(orders, lineitem.l_orderkey == orders.o_orderkey)
             .select(F.col("o_custkey").cast("string").alias("person"),
                     F.col("l_partkey").cast("string").alias("friend")))
    common = graph.common_friends_distinct(edges)
    return common.select("person_a", "person_b", F.array_join("friends", " ").alias("friends"))


def export_follower_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follower index written as sorted ``friend<TAB>p1,p2,`` files, read back."""
    out = fresh_path(spark, "follower_lists")
    write_sorted_lines(follower_lines(graph.collect_followers(_edges(spark, tables_dir))), out, "_key")
    return _read_back(spark, out)


def export_common_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common friends written as sorted ``a-b<TAB>f1 f2 `` files, read back."""
    out = fresh_path(spark, "common_friends")
    common = graph.shared_friends_in_order(graph.collect_followers(_edges(spark, tables_dir)))
    write_sorted_lines(common_friend_lines(common), out, "_key", ranges=True)
    return _read_back(spark, out)


def follower_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first common-friends step over the friend-list table, output read back."""
    out = fresh_path(spark, "follower_lists_job")
    jobs.follower_lists_job(spark, f"{tables_dir.rstrip('/')}/friend_lists.parquet", out,
                            input_format="parquet")
    return _read_back(spark, out)


def pair_friends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second common-friends step over the follower-list table, output read back."""
    out = fresh_path(spark, "pair_friends_job")
    jobs.pair_friends_job(spark, f"{tables_dir.rstrip('/')}/follower_lists.parquet", out,
                          input_format="parquet")
    return _read_back(spark, out)


def common_friends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both common-friends steps chained over the friend-list table, output read back."""
    out = fresh_path(spark, "common_friends_job")
    jobs.common_friends_job(spark, f"{tables_dir.rstrip('/')}/friend_lists.parquet", out,
                            out + "_followers", input_format="parquet")
    return _read_back(spark, out)


def friend_list_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom each friend-list line added to its person's list or removed from it."""
    return graph.list_changes(_friend_lists(spark, tables_dir, keep=("arrived_at",)))


def follower_export_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follower links that only the friend lists or only the follower lists hold."""
    followers = _follower_lists(spark, tables_dir).select("friend", F.explode("persons").alias("person"))
    return graph.link_differences(_edges(spark, tables_dir), followers, ("friend_lists", "follower_lists"))


def _before_last_week(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Friend-list lines that arrived before the last seven days of arrivals, and the others."""
    lines = read_table(spark, tables_dir, "friend_lists")
    day = F.unix_date(day_of("arrived_at"))
    last = lines.agg(F.max(day)).first()[0] or 0
    return lines.filter(day <= last - 7), lines.filter(day > last - 7)


def current_friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend lists upserted as they arrive, the last week after the rest; each person's latest list."""
    table = fresh_path(spark, "friend_list_table")
    for lines in _before_last_week(spark, tables_dir):
        sg.merge_friend_lists(lines, table)
    return sg.current_friend_lists(spark, table)


def current_common_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common friends over each person's latest friend list, kept up to date as lists are
    replaced.

    The common friends of the lists before the last week of arrivals are stored; then the last
    week is upserted, and only the pairs of people whose list was replaced are recomputed.
    """
    earlier, last_week = _before_last_week(spark, tables_dir)
    table = fresh_path(spark, "friend_list_table")
    sg.merge_friend_lists(earlier, table)
    before = sg.current_friend_lists(spark, table)
    pairs = stored(graph.common_friends(graph.friend_edges(before)), "common-friends")
    sg.merge_friend_lists(last_week, table)
    return sg.refresh_common_friends(before, sg.current_friend_lists(spark, table), pairs)
