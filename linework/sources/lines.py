"""Line sources: a folder of text files, or a table that already holds one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.text import strip_trailing_cr


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan every file under ``path`` (nested folders included) as one row per line.

    Lines are split on LF only, so a CR inside a line stays; one trailing CR (CRLF files) is
    removed. Returns ``path`` (the file the line came from) and ``line``. The scan is split by
    Spark into file blocks, so large files are read in parallel.
    """
    raw = (spark.read
           .option("recursiveFileLookup", "true")
           .option("lineSep", "\n")
           .text(path))
    return raw.select(F.col("_metadata.file_path").alias("path"),
                      strip_trailing_cr(F.col("value")).alias("line"))


def read_raw_lines(spark: SparkSession, path: str, input_format: str = "text") -> DataFrame:
    """Raw lines for the file jobs: a text folder, or a Parquet table with ``line`` (and
    optionally ``line_id``) columns. Text lines get a ``line_id`` that is unique per run."""
    if input_format == "parquet":
        df = spark.read.parquet(path)
        if "line_id" not in df.columns:
            df = df.withColumn("line_id", F.monotonically_increasing_id())
        return df
    if input_format != "text":
        raise ValueError(f"unknown input format {input_format!r}")
    raw = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path))
    return raw.select(F.monotonically_increasing_id().alias("line_id"),
                      F.col("_metadata.file_path").alias("path"),
                      F.col("value").alias("line"))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Delivered lines as text: drop unreadable (NULL) lines and one trailing CR of each.

    Empty and whitespace-only lines stay, as do repeated deliveries.
    """
    return (lines.filter(F.col("line").isNotNull())
            .select("line_id", strip_trailing_cr(F.col("line")).alias("line")))
