"""Parsers for the three list formats, with quarantine of malformed lines.

Every parser first classifies each raw line (``classify_*``): the trailing CR is removed, empty
lines are marked ``empty`` and skipped, malformed lines get a reason and are quarantined, and
valid lines get ``reason = NULL``. Parsing then only touches valid lines. The same
classification feeds the line quality report, so the two never disagree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.functions.text import non_empty_items, strip_trailing_cr

# A matrix cell: a column label without '_', one '_', then an optionally signed decimal
# integer with blanks allowed around it.
CELL_PATTERN = r"^[^_]*_ *[+-]?[0-9]+ *\z"


@dataclass(frozen=True)
class Parsed:
    """Valid rows and quarantined lines (``line_id``, ``reason``, ``line``) of one parse."""

    valid: DataFrame
    rejected: DataFrame

    def write_rejected(self, path: str, mode: str = "errorifexists") -> None:
        """Store the quarantined lines as a Parquet table."""
        self.rejected.write.mode(mode).parquet(path)


def _split_fields(text, sep: str):
    """Field 0 and field 1 of a line; text after a second separator is ignored."""
    parts = F.split(text, sep, 3)
    return F.get(parts, 0), F.get(parts, 1)


def _classify(raw: DataFrame, sep: str, missing_reason: str) -> DataFrame:
    text = strip_trailing_cr(F.col("line"))
    reason = (F.when(text.isNull() | (text == ""), F.lit("empty"))
              .when(~text.contains(sep), F.lit(missing_reason)))
    return raw.withColumn("_text", text).withColumn("reason", reason)


def classify_friend_lines(raw: DataFrame) -> DataFrame:
    """Friend-list lines with ``reason``: ``empty``, ``no_colon`` or NULL (valid)."""
    return _classify(raw, ":", "no_colon")


def classify_follower_lines(raw: DataFrame) -> DataFrame:
    """Follower lines with ``reason``: ``empty``, ``no_tab`` or NULL (valid)."""
    return _classify(raw, "\t", "no_tab")


def _rejected(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return (classified.filter(F.col("reason").isNotNull() & (F.col("reason") != "empty"))
            .select("line_id", "reason", "line", *keep))


def parse_friend_lists(raw: DataFrame, keep: tuple[str, ...] = ()) -> Parsed:
    """``person:f1,f2`` lines to ``line_id, person, friends`` (plus the ``keep`` columns).

    The person is the text before the first ':' as is; the friends are the text up to a
    second ':' split on ',', empty items dropped, nothing trimmed, order and repeats kept.
    ``p:`` gives an empty list; a line without ':' is quarantined as ``no_colon``.
    """
    c = classify_friend_lines(raw)
    person, items = _split_fields(F.col("_text"), ":")
    valid = (c.filter(F.col("reason").isNull())
             .select("line_id", person.alias("person"),
                     non_empty_items(items, ",").alias("friends"), *keep))
    return Parsed(valid, _rejected(c, keep))


def parse_follower_lists(raw: DataFrame, keep: tuple[str, ...] = ()) -> Parsed:
    """``friend<TAB>p1,p2,`` lines to ``line_id, friend, persons`` (plus ``keep`` columns).

    A trailing comma is optional; ``x<TAB>`` gives an empty list; a line without a TAB is
    quarantined as ``no_tab``. Nothing is trimmed.
    """
    c = classify_follower_lines(raw)
    friend, items = _split_fields(F.col("_text"), "\t")
    valid = (c.filter(F.col("reason").isNull())
             .select("line_id", friend.alias("friend"),
                     non_empty_items(items, ",").alias("persons"), *keep))
    return Parsed(valid, _rejected(c, keep))


def _cell_ok(item):
    value = F.substring_index(item, "_", -1)
    return item.rlike(CELL_PATTERN) & F.trim(value).try_cast("bigint").isNotNull()


def classify_matrix_lines(raw: DataFrame, integers: bool = True) -> DataFrame:
    """Matrix lines with ``reason`` (``empty``, ``no_tab``, ``bad_cell`` or NULL) and the
    parsed ``_i`` and ``_items`` of each line. With ``integers=False`` a cell needs one '_' only."""
    c = _classify(raw, "\t", "no_tab")
    label, cells = _split_fields(F.col("_text"), "\t")
    items = non_empty_items(cells, ",")
    c = c.withColumn("_i", label).withColumn("_items", items)
    bad = ~F.forall(F.col("_items"), _cell_ok if integers else lambda x: x.rlike(r"^[^_]*_[^_]*\z"))
    return c.withColumn("reason", F.when(F.col("reason").isNull() & bad, F.lit("bad_cell"))
                        .otherwise(F.col("reason")))


def parse_matrix_rows(raw: DataFrame, value_type: str = "long") -> Parsed:
    """``row<TAB>col_value,...`` lines to one row per cell: ``line_id, pos, i, j, v``.

    Labels stay text (``07`` is not ``7``); ``pos`` is the 1-based position among the line's
    non-empty items; ``v`` is a 64-bit integer. One bad cell quarantines its whole line
    (``bad_cell``). ``value_type="string"`` keeps values as opaque text, for transposition
    of matrices whose values are not integers.
    """
    if value_type not in ("long", "string"):
        raise ValueError(f"unknown value type {value_type!r}")
    c = classify_matrix_lines(raw, integers=value_type == "long")
    cell = F.col("_cell")
    value = F.substring_index(cell, "_", -1)
    v = value if value_type == "string" else F.trim(value).cast("bigint")
    valid = (c.filter(F.col("reason").isNull())
             .select("line_id", "_i", F.posexplode("_items").alias("_pos", "_cell"))
             .select("line_id", (F.col("_pos") + 1).cast("int").alias("pos"),
                     F.col("_i").alias("i"), F.substring_index(cell, "_", 1).alias("j"),
                     v.alias("v")))
    return Parsed(valid, _rejected(c))
