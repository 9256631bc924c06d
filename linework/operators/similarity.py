"""Similar friend sets through MinHash signatures and banding, instead of comparing all pairs.

Each person's signature is ``NUM_HASHES`` minimums of seeded hashes of their distinct
friends, computed as one aggregation with a fixed-width buffer per hash (map-side partial
step, no explode). Signatures are cut into ``BANDS`` bands; people whose band hashes agree
become candidates, paired with the blocked pair join, and a candidate is kept when the share
of equal signature entries (an estimate of the Jaccard similarity of the two friend sets)
reaches the threshold. With 16 bands of 4 rows, a pair of similarity s becomes a candidate
with probability 1 - (1 - s^4)^16: 0.64 at s = 0.5, 0.99 at s = 0.75.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.operators.pairs import pairs_within_groups

NUM_HASHES = 64
BANDS = 16
ROWS_PER_BAND = NUM_HASHES // BANDS
DEFAULT_THRESHOLD = 0.5


def minhash_signatures(edges: DataFrame, num_hashes: int = NUM_HASHES) -> DataFrame:
    """``person``, ``sig``: array of the minimum seeded hash of each person's friends."""
    e = edges.select("person", "friend")
    mins = [F.min(F.xxhash64(F.lit(seed), F.col("friend"))).alias(f"_h{seed}")
            for seed in range(num_hashes)]
    per_person = e.groupBy("person").agg(*mins)
    return per_person.select("person", F.array(*[f"_h{s}" for s in range(num_hashes)]).alias("sig"))


def similar_people(edges: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Pairs ``person_a < person_b`` whose estimated Jaccard similarity is at least
    ``threshold``: ``person_a``, ``person_b``, ``similarity``."""
    sigs = minhash_signatures(edges)
    bands = sigs.select("person", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda b: F.xxhash64(F.slice("sig", b * ROWS_PER_BAND + 1, ROWS_PER_BAND)))).alias(
        "band", "bucket"))
    candidates = (pairs_within_groups(bands, ["band", "bucket"], "person", carry=["person"])
                  .select(F.col("a_person").alias("person_a"), F.col("b_person").alias("person_b"))
                  .distinct())
    sa = sigs.select(F.col("person").alias("person_a"), F.col("sig").alias("_sa"))
    sb = sigs.select(F.col("person").alias("person_b"), F.col("sig").alias("_sb"))
    scored = candidates.join(sa, "person_a").join(sb, "person_b")
    same = F.size(F.filter(F.arrays_zip("_sa", "_sb"), lambda z: z["_sa"] == z["_sb"]))
    similarity = (same / F.lit(float(NUM_HASHES))).alias("similarity")
    return (scored.select("person_a", "person_b", similarity)
            .filter(F.col("similarity") >= threshold))
