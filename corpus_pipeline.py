"""From raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before kept, and the folder with the other
tables. Its result is written as Parquet and read again for the next stage. When a stage is called
with these rows, it deletes the working tables of the stage before, so they don't add up.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from linework.llm.exact_dedup import drop_exact_duplicates
from linework.llm.mixing import mix_documents
from linework.llm.ngram_join import drop_near_duplicates
from linework.llm.packing import pack_table
from linework.llm.quality_rules import keep_good_documents
from linework.operators.components import stored
from linework.session import delete_recorded, recorded_paths

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Working tables of the last stage that was called.
_working: list[str] = []


def _tidy(stage: Stage) -> Stage:
    """The stage, after deleting working tables that its input doesn't read."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
        read = docs.inputFiles() if _working else []
        if read and not any(path in file for path in _working for file in read):
            delete_recorded(spark, _working)
        with recorded_paths() as paths:
            result = stage(spark, docs, tables)
        _working.extend(paths)
        return result

    return run_stage


STAGES = [
    ("quality rules", _tidy(keep_good_documents)),
    ("exact duplicates", _tidy(drop_exact_duplicates)),
    ("near duplicates", _tidy(drop_near_duplicates)),
    ("source mixture", _tidy(mix_documents)),
    ("packing", _tidy(pack_table)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
