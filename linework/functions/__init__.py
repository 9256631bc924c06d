"""Column expressions shared by the parsers and operators (all Spark built-ins)."""

from linework.functions.text import (
    TOKEN_PATTERN,
    day_of,
    hour_of,
    non_empty_items,
    strip_trailing_cr,
    token_array,
    token_count,
)

__all__ = [
    "TOKEN_PATTERN",
    "day_of",
    "hour_of",
    "non_empty_items",
    "strip_trailing_cr",
    "token_array",
    "token_count",
]
