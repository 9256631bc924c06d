"""Column expressions for lines, tokens, list items and UTC time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than space, TAB, LF, CR and form feed.
# Vertical tab, no-break space, ideographic space and every other character belong to tokens.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_array(text: Column | str) -> Column:
    """All tokens of a text, in order; NULL text gives NULL, separator-only text an empty array."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def token_count(text: Column | str) -> Column:
    """Number of tokens of a text, 0 for NULL or blank text (whatever ``size`` of NULL gives
    under the session's ANSI setting)."""
    c = _col(text)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(token_array(c))).cast("long")


def strip_trailing_cr(line: Column | str) -> Column:
    """Remove one trailing CR (the rest of a CRLF ending); nothing else is trimmed."""
    c = _col(line)
    return F.when(c.endswith("\r"), F.substr(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def non_empty_items(text: Column | str, sep: str) -> Column:
    """Split on a one-character separator and drop every empty item; nothing is trimmed."""
    return F.array_remove(F.split(_col(text), _regex_literal(sep)), "")


def _regex_literal(sep: str) -> str:
    return "\\" + sep if sep in r".$|()[]{}^?*+\\" else sep


def day_of(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def hour_of(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))
