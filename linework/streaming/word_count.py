"""Word counts kept current while corpus lines arrive.

A structured stream reads new line files, and each micro-batch adds its counts (per word, or per
hour of writing and word) to a stored result table, which is current after every batch. The
stream itself keeps no aggregation state: its checkpoint records which files each batch read, and
a batch that is run again after a restart is found in the table and not added twice. Late rows
update the counts of their own hour, however late they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linework.operators.text import sum_by_key, word_count, word_count_by
from linework.streaming.result_table import ResultTable

CORPUS_SCHEMA = ("line_id bigint, path string, line_no bigint, line string, "
                 "written_at timestamp, arrived_at timestamp")
COUNTS_SCHEMA = "word string, n bigint"
HOURLY_SCHEMA = "window_start timestamp, word string, n bigint"


def word_count_table(spark: SparkSession, table: str) -> ResultTable:
    """The stored counts per word."""
    return ResultTable(spark, table, COUNTS_SCHEMA, lambda counts: sum_by_key(counts, "word", "n"))


def hourly_count_table(spark: SparkSession, table: str) -> ResultTable:
    """The stored counts per hour of writing and word."""
    return ResultTable(spark, table, HOURLY_SCHEMA, lambda counts: sum_by_key(counts, ["window_start", "word"], "n"))


def _source(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(CORPUS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def start_word_count(spark: SparkSession, source: str, table: str, checkpoint: str,
                     max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Stream the line files under ``source`` into the word-count table ``table``."""
    counts = word_count_table(spark, table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts.merge_batch(word_count(batch), batch_id)

    return _start(_source(spark, source, max_files_per_trigger), handle, checkpoint, available_now)


def hourly_counts(lines: DataFrame) -> DataFrame:
    """Occurrences per UTC hour of writing and token: ``window_start``, ``word``, ``n``."""
    return word_count_by(lines, [F.window("written_at", "1 hour").start.alias("window_start")])


def start_hourly_word_count(spark: SparkSession, source: str, table: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Stream line files into per-hour counts; late rows update their own (old) hour."""
    counts = hourly_count_table(spark, table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts.merge_batch(hourly_counts(batch), batch_id)

    return _start(_source(spark, source, max_files_per_trigger), handle, checkpoint, available_now)


def current_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """The stored word counts: ``word``, ``n``."""
    return word_count_table(spark, table).rows()


def current_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """The stored counts per hour of writing: ``window_start``, ``word``, ``n``."""
    return hourly_count_table(spark, table).rows()


def merge_word_count_batches(lines: DataFrame, table: str, batch: str = "batch_id") -> None:
    """Add each batch of ``lines`` (rows carry its id in ``batch``) to ``table``, in the order of the ids.

    All lines are read and counted once; then the counts of one batch after another are merged. Batches
    that the table holds already are passed over, so merging them again changes nothing. A batch
    without any token is recorded as well.
    """
    staged = lines.withColumn("batch_id", F.col(batch).cast("long")).where("batch_id IS NOT NULL")
    batch_ids = [row.batch_id for row in staged.select("batch_id").distinct().collect()]
    word_count_table(lines.sparkSession, table).merge_batches(word_count_by(staged, ["batch_id"]), batch_ids)
