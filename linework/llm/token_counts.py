"""Count the tokens of every document in flat token files that have no index.

Such a file is only token ids one after another, with a separator id after each document. Blocks of
the files are searched for separators in parallel. A document may run over many blocks, so a
running sum over the blocks of a file then carries the unfinished length and the number of
documents from block to block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.llm.files import byte_ranges, open_file
from linework.operators.components import stored

BLOCK_BYTES = 8 << 20


def count_tokens(files: DataFrame, separator: int, token_bytes: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``path, position, n_tokens`` of every document in ``files (path, length)``.

    Ids are little-endian and ``token_bytes`` long (2 or 4). ``position`` is the document's place in
    its file, from 0. The separator counts as a token of the document it ends. Tokens after the last
    separator form a document of their own. Files may repeat or be empty; a repeated file counts once.
    """
    if block_bytes % token_bytes:
        raise ValueError("a block must hold whole tokens")
    kind = np.dtype(f"<u{token_bytes}")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                with open_file(block["path"]) as file:
                    file.seek(block["start"])
                    ids = np.frombuffer(file.read(block["end"] - block["start"]), kind)
                ends = np.flatnonzero(ids == separator) + 1
                yield pa.RecordBatch.from_pydict({
                    "path": [block["path"]], "block": pa.array([block["block"]], pa.int64()),
                    "lengths": pa.array([np.diff(ends, prepend=0)], pa.list_(pa.int64())),
                    "rest": pa.array([len(ids) - (ends[-1] if len(ends) else 0)], pa.int64())})

    blocks = stored(byte_ranges(files.dropDuplicates(["path"]), block_bytes).mapInArrow(
        scan, "path string, block long, lengths array<long>, rest long"), "token-blocks")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    since = Window.partitionBy("path", "stretch").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # A stretch begins with a block that holds a separator: its rest is what the next blocks add to.
    carried = (blocks.select("path", "block", "rest", F.size("lengths").alias("n"))
               .withColumn("position", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
               .withColumn("stretch", F.coalesce(F.sum(F.when(F.col("n") > 0, 1).otherwise(0)).over(
                   earlier.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)))
               .withColumn("open", F.coalesce(F.sum("rest").over(since), F.lit(0)) + F.col("rest")))
    before = Window.partitionBy("path").orderBy("block")
    carried = (carried.withColumn("carry", F.coalesce(F.lag("open").over(before), F.lit(0)))
               .withColumn("last", F.lead("block").over(before).isNull())
               .select("path", "block", "position", "carry", "open", "last"))
    whole = blocks.join(carried, ["path", "block"])
    documents = whole.select("path", "position", "carry", F.posexplode("lengths").alias("i", "length")).select(
        "path", (F.col("position") + F.col("i")).alias("position"),
        (F.col("length") + F.when(F.col("i") == 0, F.col("carry")).otherwise(0)).alias("n_tokens"))
    unended = whole.where("last AND open > 0").select(
        "path", (F.col("position") + F.size("lengths")).alias("position"), F.col("open").alias("n_tokens"))
    return documents.unionByName(unended)
