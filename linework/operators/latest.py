"""The latest row per key, for re-delivered lines and replaced lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most repeated keys whose hashes are broadcast to split the input; beyond it, a shuffle join.
REPEATED_KEYS_BROADCAST_LIMIT = 5_000_000


def latest_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``, the greatest by ``order``.

    Usually few keys repeat (a re-delivered file, a second list of a person), so repeated
    keys are found first by counting a 64-bit hash of the key (a fixed-width aggregation
    that moves no other column). Rows whose key hash is unique pass through without a
    shuffle; only the others are reduced with ``max_by``. A hash collision only sends a few
    more rows through the exact reduction.
    """
    keyed = rows.withColumn("_h", F.xxhash64(*key))
    repeated = (keyed.groupBy("_h").agg(F.count(F.lit(1)).alias("_c"))
                .filter(F.col("_c") > 1).select("_h"))
    n_repeated = repeated.count()
    if n_repeated == 0:
        return rows
    if n_repeated <= REPEATED_KEYS_BROADCAST_LIMIT:
        repeated = F.broadcast(repeated)
    single = keyed.join(repeated, "_h", "left_anti").drop("_h")
    multi = keyed.join(repeated, "_h", "left_semi").drop("_h")
    latest = F.max_by(F.struct(*rows.columns), F.struct(*order))
    reduced = multi.groupBy(*key).agg(latest.alias("_r")).select("_r.*")
    return single.unionByName(reduced)
