"""Text queries over a folder of raw tables (``corpus_lines``, ``documents``).

Each function takes a session and the folder holding the tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import approx, quality, text
from linework.operators.format import word_count_lines
from linework.plans import jobs
from linework.session import fresh_path
from linework.sources.lines import clean_lines, read_table
from linework.sources.text_files import write_sorted_lines


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable corpus line with its id, one trailing CR removed."""
    return clean_lines(_corpus(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every corpus line: ``line_id, pos, word``."""
    return text.tokenize(_corpus(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token over the whole corpus, repeated deliveries included."""
    return text.word_count(_corpus(spark, tables_dir))


def document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token over ``documents.text``."""
    return text.word_count(read_table(spark, tables_dir, "documents"), "text")


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per corpus file (0 for files without tokens), summed in two phases."""
    return text.tokens_per_key(_corpus(spark, tables_dir), "path").select(
        "path", F.col("n").cast("long"))


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per corpus file and token."""
    return text.word_count_by(_corpus(spark, tables_dir), ["path"])


def word_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each token, the sorted distinct files holding it."""
    return text.word_file_index(_corpus(spark, tables_dir))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct files holding each token."""
    return text.document_frequency(_corpus(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent tokens with ranks (ties by word)."""
    return text.top_words(text.word_count(_corpus(spark, tables_dir)), 100)


def normalized_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of NFC, lower-cased tokens stripped of edge punctuation."""
    return text.normalized_word_count(_corpus(spark, tables_dir))


def word_count_latest_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over the latest delivery of each (path, line_no) only."""
    corpus = _corpus(spark, tables_dir).select("path", "line_no", "line", "arrived_at", "line_id")
    return text.word_count(text.latest_deliveries(corpus))


def daily_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per UTC day of writing and token."""
    return text.daily_word_count(_corpus(spark, tables_dir))


def word_weights_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of each token in each corpus file by how characteristic it is of the file."""
    return text.word_weights(_corpus(spark, tables_dir))


def rising_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens used more in a week than before, over the latest delivery of each line."""
    corpus = _corpus(spark, tables_dir).select("path", "line_no", "line", "arrived_at", "line_id", "written_at")
    return text.rising_words(text.latest_deliveries(corpus))


def word_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines holding both words, for every pair of distinct words."""
    return text.word_cooccurrence(_corpus(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++)."""
    return approx.approx_distinct(text.tokens_of(_corpus(spark, tables_dir)))


def approx_heavy_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens making up at least 0.1% of all tokens, with their counts."""
    return approx.heavy_hitters(text.word_count(_corpus(spark, tables_dir)), 0.001)


def approx_line_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of tokens per readable line."""
    return approx.line_length_quantiles(_corpus(spark, tables_dir))


def file_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus file: rows, lines, deliveries, time spans and the worst delay."""
    return quality.file_delivery_report(_corpus(spark, tables_dir))


def line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every raw table by validity or quarantine reason."""
    t = [read_table(spark, tables_dir, n) for n in
         ("corpus_lines", "friend_lists", "follower_lists", "matrix_rows", "factor_rows")]
    return quality.line_quality_report(*t)


def export_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts written as sorted ``word<TAB>n`` text files, read back as lines."""
    out = fresh_path(spark, "word_counts")
    write_sorted_lines(word_count_lines(text.word_count(_corpus(spark, tables_dir))), out, "_key")
    return spark.read.text(out).withColumnRenamed("value", "line")


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole word-count job over the corpus table, its output read back as lines."""
    out = fresh_path(spark, "word_count_job")
    jobs.word_count_job(spark, f"{tables_dir.rstrip('/')}/corpus_lines.parquet", out,
                        input_format="parquet")
    return spark.read.text(out).withColumnRenamed("value", "line")


def incremental_word_count_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus lines merged into a stored word-count table in daily batches of arrival.

    Each UTC arrival date is one batch (its id is the day number), and the days are merged in order.
    """
    from linework.functions.text import day_of
    from linework.streaming.word_count import current_word_counts, merge_word_count_batches

    table = fresh_path(spark, "word_count_table")
    merge_word_count_batches(_corpus(spark, tables_dir).withColumn("batch_id", F.unix_date(day_of("arrived_at"))), table)
    return current_word_counts(spark, table)


def word_count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words added in each month of arrival, with running totals, from merged and compacted daily batches."""
    from linework.functions.text import day_of
    from linework.streaming import word_history

    table = fresh_path(spark, "word_history")
    word_history.merge_days(_corpus(spark, tables_dir).withColumn("day", day_of("arrived_at")), table, "day")
    word_history.compact(spark, table)
    return word_history.months(spark, table)


def word_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of adjacent token pairs within corpus lines."""
    return text.word_bigrams(_corpus(spark, tables_dir))
