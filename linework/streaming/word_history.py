"""Word counts by month of arrival, kept current day by day.

Every day is a batch. Its counts carry their month, so combining the runs of several days compacts them
to months. A day that is merged again replaces its earlier counts, whether or not they were compacted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.operators.text import sum_by_key, word_count_by
from linework.streaming.result_table import ResultTable

MONTHS_SCHEMA = "month date, word string, n bigint"
_FIRST_DAY = dt.date(1970, 1, 1)


def _table(spark: SparkSession, table: str) -> ResultTable:
    return ResultTable(spark, table, MONTHS_SCHEMA, lambda counts: sum_by_key(counts, ["month", "word"], "n").where("n != 0"),
                       undo=lambda counts: counts.withColumn("n", -F.col("n")))


def merge_days(lines: DataFrame, table: str, day: str) -> None:
    """Merge the ``lines`` of whole days, which are in the date column ``day``, in the order of the days.

    Days without any token are recorded too. Lines without a day are ignored.
    """
    dated = lines.where(F.col(day).isNotNull()).withColumn("batch_id", F.unix_date(day).cast("long"))
    month = F.trunc(day, "month").alias("month")
    batch_ids = [row.batch_id for row in dated.select("batch_id").distinct().collect()]
    _table(lines.sparkSession, table).merge_batches(word_count_by(dated, ["batch_id", month]), batch_ids)


def merged_days(spark: SparkSession, table: str) -> list[dt.date]:
    """The days in the table, in order."""
    return [_FIRST_DAY + dt.timedelta(days=n) for n in _table(spark, table).batches()]


def compact(spark: SparkSession, table: str) -> None:
    """Leave one stored row for each month and word."""
    _table(spark, table).compact()


def totals(spark: SparkSession, table: str) -> DataFrame:
    """Occurrences of each word in all merged days: ``word``, ``n``."""
    return sum_by_key(_table(spark, table).rows(), "word", "n")


def months(spark: SparkSession, table: str) -> DataFrame:
    """``month, word, n_added, n_total``: a word's occurrences in the month, and up to its end."""
    so_far = Window.partitionBy("word").orderBy("month")
    return _table(spark, table).rows().select("month", "word", F.col("n").alias("n_added"), F.sum("n").over(so_far).alias("n_total"))
