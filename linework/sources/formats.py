"""Named readers and writers for the line formats, from and to folders of text files.

Readers scan every file of a folder (nested folders included) and return the parsed rows and
the quarantined lines; writers format a DataFrame and write it sorted by its key, failing if
the location exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linework.operators.format import (
    common_friend_lines,
    follower_lines,
    matrix_lines,
    word_count_lines,
)
from linework.operators.matrix import pack_rows
from linework.sources.lines import read_raw_lines
from linework.sources.parse import (
    Parsed,
    parse_follower_lists,
    parse_friend_lists,
    parse_matrix_rows,
)
from linework.sources.text_files import write_sorted_lines


def read_friend_lists(spark: SparkSession, path: str) -> Parsed:
    """``person:f1,f2`` files as ``line_id, person, friends``."""
    return parse_friend_lists(read_raw_lines(spark, path))


def read_follower_lists(spark: SparkSession, path: str) -> Parsed:
    """``friend<TAB>p1,p2,`` files as ``line_id, friend, persons``."""
    return parse_follower_lists(read_raw_lines(spark, path))


def read_matrix(spark: SparkSession, path: str, value_type: str = "long") -> Parsed:
    """``row<TAB>col_value,...`` files as one cell per row: ``line_id, pos, i, j, v``."""
    return parse_matrix_rows(read_raw_lines(spark, path), value_type)


def write_word_counts(counts: DataFrame, path: str) -> None:
    """``word, n`` as ``word<TAB>n`` lines sorted by word."""
    write_sorted_lines(word_count_lines(counts), path, "_key")


def write_follower_lists(index: DataFrame, path: str) -> None:
    """``friend, persons`` as ``friend<TAB>p1,p2,`` lines sorted by friend."""
    write_sorted_lines(follower_lines(index), path, "_key")


def write_common_friends(common: DataFrame, path: str) -> None:
    """``person_a, person_b, friends`` as ``a-b<TAB>f1 f2 `` lines sorted by pair."""
    write_sorted_lines(common_friend_lines(common), path, "_key")


def write_matrix(cells: DataFrame, path: str) -> None:
    """Coordinate cells ``i, j, v`` as ``i<TAB>j_v,...`` row lines sorted by row label."""
    write_sorted_lines(matrix_lines(pack_rows(cells.select("i", "j", "v"))), path, "_key")
