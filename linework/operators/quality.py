"""Input checks: line validity per table, file deliveries, list sizes and pair volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.functions.text import token_count
from linework.sources.parse import (
    classify_follower_lines,
    classify_friend_lines,
    classify_matrix_lines,
)


def _reasons(classified: DataFrame, table: str) -> DataFrame:
    return classified.select(F.lit(table).alias("table_name"),
                             F.coalesce(F.col("reason"), F.lit("valid")).alias("reason"))


def corpus_line_reasons(corpus: DataFrame) -> DataFrame:
    """``null`` (unreadable line), ``blank`` (no token) or ``valid`` per corpus row."""
    reason = (F.when(F.col("line").isNull(), F.lit("null"))
              .when(token_count("line") == 0, F.lit("blank")).otherwise(F.lit("valid")))
    return corpus.select(F.lit("corpus_lines").alias("table_name"), reason.alias("reason"))


def line_quality_report(corpus: DataFrame, friend_lists: DataFrame, follower_lists: DataFrame,
                        matrix_rows: DataFrame, factor_rows: DataFrame) -> DataFrame:
    """Rows of each raw table by validity or by the reason they are skipped or quarantined."""
    parts = [
        corpus_line_reasons(corpus),
        _reasons(classify_friend_lines(friend_lists), "friend_lists"),
        _reasons(classify_follower_lines(follower_lists), "follower_lists"),
        _reasons(classify_matrix_lines(matrix_rows), "matrix_rows"),
        _reasons(classify_matrix_lines(factor_rows), "factor_rows"),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("n"))


def file_delivery_report(corpus: DataFrame) -> DataFrame:
    """Per file: rows, distinct lines, deliveries, write and arrival spans, worst delay.

    Two aggregations: per (path, line_no) first, which bounds the per-file step to one row
    per line number, then per path.
    """
    delay = F.unix_micros("arrived_at") - F.unix_micros("written_at")
    per_line = corpus.groupBy("path", "line_no").agg(
        F.count(F.lit(1)).alias("_c"), F.min("written_at").alias("_w0"),
        F.max("written_at").alias("_w1"), F.min("arrived_at").alias("_a0"),
        F.max("arrived_at").alias("_a1"), F.max(delay).alias("_d"))
    return per_line.groupBy("path").agg(
        F.sum("_c").cast("long").alias("n_rows"), F.count("line_no").alias("n_lines"),
        F.max("_c").cast("long").alias("n_deliveries"),
        F.min("_w0").alias("first_written"), F.max("_w1").alias("last_written"),
        F.min("_a0").alias("first_arrived"), F.max("_a1").alias("last_arrived"),
        F.max("_d").cast("long").alias("max_delay_us"))


def list_size_histogram(friend_lists: DataFrame, follower_lists: DataFrame) -> DataFrame:
    """Valid lines per list length, for parsed friend lists and parsed follower lists."""
    sizes = (friend_lists.select(F.lit("friend_lists").alias("table_name"),
                                 F.size("friends").cast("long").alias("size"))
             .unionByName(follower_lists.select(F.lit("follower_lists").alias("table_name"),
                                                F.size("persons").cast("long").alias("size"))))
    return sizes.groupBy("table_name", "size").agg(F.count(F.lit(1)).alias("n_lines"))


def pair_row_totals(edges: DataFrame, follower_lists: DataFrame) -> DataFrame:
    """Exact pair rows the two pairing steps will produce, and the largest group, per input."""
    def totals(d: DataFrame, name: str) -> DataFrame:
        n = F.col("d")
        pairs = F.coalesce(F.sum(F.shiftright(n * (n - 1), 1)), F.lit(0)).cast("long")
        return d.agg(pairs.alias("n_pairs"),
                     F.coalesce(F.max(n), F.lit(0)).cast("long").alias("max_d")).select(
            F.lit(name).alias("table_name"), "n_pairs", "max_d")

    per_friend = edges.groupBy("friend").agg(F.count(F.lit(1)).alias("d"))
    per_line = follower_lists.select(F.size("persons").cast("long").alias("d"))
    return totals(per_friend, "friend_lists").unionByName(totals(per_line, "follower_lists"))
