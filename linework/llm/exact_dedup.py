"""Exact duplicates of texts, found with counting quotient filters.

Every input partition puts the 64-bit fingerprints of its texts into a counting quotient filter:
the leading bits of a fingerprint (its quotient) name a slot, the rest (its remainder) is stored
in the slot's sorted run with a counter. Filters of any size merge without loss, because quotient
and remainder give the fingerprint back; merging happens per range of quotients. Only texts whose
fingerprint has a count above one go on to the comparison of whole texts, by a SHA-256 of all
their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.operators.components import stored

BLANKS = r"[\x20\x09-\x0D]+"
#: Fingerprints that one merging task gets on average.
FINGERPRINTS_PER_RANGE = 500_000
FILTER_COLUMNS = "range long, quotient_bits int, quotients binary, runs binary, remainders binary, counts binary"


def build_filters(fingerprints: np.ndarray, range_bits: int) -> Iterator[dict]:
    """A counting quotient filter of the fingerprints, cut by their ``range_bits`` leading bits."""
    values, counts = np.unique(fingerprints, return_counts=True)
    bits = min(max(len(values).bit_length(), range_bits, 1), 62)
    quotients = values >> np.uint64(64 - bits)
    ranges = (quotients >> np.uint64(bits - range_bits)).astype(np.int64)
    for part in np.split(np.arange(len(values)), np.flatnonzero(np.diff(ranges)) + 1):
        occupied, runs = np.unique(quotients[part], return_counts=True)
        yield {"range": int(ranges[part[0]]), "quotient_bits": bits, "quotients": occupied.tobytes(),
               "runs": runs.astype(np.uint32).tobytes(),
               "remainders": (values[part] & np.uint64((1 << (64 - bits)) - 1)).tobytes(),
               "counts": counts[part].astype(np.uint64).tobytes()}


def read_filter(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints in a filter, and their counts."""
    quotients = np.repeat(np.frombuffer(row["quotients"], np.uint64), np.frombuffer(row["runs"], np.uint32))
    shift = np.uint64(64 - row["quotient_bits"])
    return ((quotients << shift) | np.frombuffer(row["remainders"], np.uint64),
            np.frombuffer(row["counts"], np.uint64))


def repeated_fingerprints(digests: DataFrame) -> DataFrame:
    """The values of column ``fingerprint`` that occur more than once."""
    range_bits = max(0, (digests.count() // FINGERPRINTS_PER_RANGE).bit_length())
    filter_names = [c.split()[0] for c in FILTER_COLUMNS.split(", ")]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            rows = list(build_filters(values, range_bits)) if len(values) else []
            yield pa.RecordBatch.from_pydict(
                {c: pa.array([r[c] for r in rows], pa.int32() if c == "quotient_bits" else
                             pa.int64() if c == "range" else pa.binary()) for c in filter_names})

    def merge(filters: pa.Table) -> pa.Table:
        parts = [read_filter(row) for row in filters.to_pylist()]
        values, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(values, kind="stable")
        values, counts = values[order], counts[order]
        starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
        return pa.table({"fingerprint": values[starts][np.add.reduceat(counts, starts) > 1].view(np.int64)})

    return (digests.select("fingerprint").mapInArrow(build, FILTER_COLUMNS)
            .groupBy("range").applyInArrow(merge, "fingerprint long"))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For every row of ``docs (doc_id, text)``, the group of equal texts that it belongs to.

    Texts are equal if they are the same after deleting blanks; NULL counts as empty. Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``: of each group the row with the longest
    original text stays, then the one with the smallest ``doc_id`` (NULL ids come last). Rows that
    repeat both id and text count in the group and are all marked like the row that stays.
    """
    bare = F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, "")
    digests = stored(docs.select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("length"), bare.alias("bare")).select(
        "doc_id", "length", F.xxhash64("bare").alias("fingerprint"),
        F.sha2(F.encode("bare", "UTF-8"), 256).alias("text_sha256")), "text-digests")
    groups = (digests.join(repeated_fingerprints(digests), "fingerprint", "left_semi")
              .groupBy("text_sha256")
              .agg(F.count("*").alias("n"), F.max(F.struct("length", (-F.col("doc_id")).alias("id"))).alias("best"))
              .where("n > 1").select("text_sha256", "n", (-F.col("best.id")).alias("best_id")))
    grouped = F.col("n").isNotNull()
    return (digests.join(groups, "text_sha256", "left")
            .withColumn("keep_id", F.when(grouped, F.col("best_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "keep_id", F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def duplicate_table(spark: SparkSession, tables: str) -> DataFrame:
    """The group of every row of ``documents``."""
    return duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One row of ``docs`` per group of equal texts; of repeated rows too, only one stays.

    NULL and empty texts are one group. Other columns may have any name.
    """
    gone = duplicate_groups(docs).where("NOT kept").select(F.col("doc_id").alias("gone_id"), F.col("text_sha256").alias("gone_sha256")).distinct()
    bare = F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, "")
    # The given columns stay in a struct, so that their names can't clash with others.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id",
                       F.length("text").alias("length"), F.sha2(F.encode(bare, "UTF-8"), 256).alias("text_sha256"))
    same = Window.partitionBy("doc_id", "text_sha256").orderBy(F.desc("length"))
    return (rows.join(gone, F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col("text_sha256") == F.col("gone_sha256")), "left_anti")
            .withColumn("copy", F.row_number().over(same)).where("copy = 1")
            .select(*[F.col("row").getField(c).alias(c) for c in docs.columns]))
