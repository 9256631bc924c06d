"""Reading and writing plain files from tasks, on any file system that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Bytes that a task reads, in one range or several.
TASK_BYTES = 64 << 20


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, object]]:
    """A new file for this task attempt: its path and an output stream.

    Names are unique to the attempt, so a task that runs again never overwrites or extends a file;
    callers keep a table of the paths that finished tasks report, and read only those.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}{suffix}"
    with store.open_output_stream(f"{root}/{name}", compression=None) as out:
        yield f"{folder}/{name}", out


def open_file(path: str) -> object:
    """A file to read at any position."""
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, length`` of every file under a folder; no content is read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select("path", "length"))


def byte_ranges(files: DataFrame, size: int) -> DataFrame:
    """``path, block, start, end``: every file of ``(path, length)`` cut into ranges of ``size`` bytes."""
    last = F.floor((F.col("length") - 1) / size)
    ranges = (files.where("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0), last)).alias("block"))
              .select("path", "block", (F.col("block") * size).alias("start"),
                      F.least((F.col("block") + 1) * size, "length").alias("end")))
    # The table is tiny next to what its rows stand for. Only a numbered repartition isn't merged into one task.
    n, total = files.where("length > 0").agg(F.sum(last + 1), F.sum("length")).first()
    tasks = max((total or 0) // TASK_BYTES, 2 * files.sparkSession.sparkContext.defaultParallelism)
    return ranges.repartition(max(min(int(n or 0), tasks), 1), "path", "block")
