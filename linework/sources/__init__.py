"""Readers and writers: raw line tables, text folders, and the three list formats."""

from linework.sources.lines import clean_lines, read_lines, read_raw_lines, read_table
from linework.sources.parse import (
    Parsed,
    classify_follower_lines,
    classify_friend_lines,
    classify_matrix_lines,
    parse_follower_lists,
    parse_friend_lists,
    parse_matrix_rows,
)

__all__ = [
    "Parsed",
    "classify_follower_lines",
    "classify_friend_lines",
    "classify_matrix_lines",
    "clean_lines",
    "parse_follower_lists",
    "parse_friend_lists",
    "parse_matrix_rows",
    "read_lines",
    "read_raw_lines",
    "read_table",
]
