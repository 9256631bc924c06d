"""Influence scores of people: being listed by influential people who list few others counts most."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.operators.components import small_side, stored
from linework.session import fresh_path

#: Share of a person's score that is passed on to the people they list.
DAMPING = 0.85
#: Largest relative error of any score.
TOLERANCE = 0.0005
#: Steps of which the scores are kept, to extrapolate from.
HISTORY = 12
#: A longer list is dealt to several tasks.
LIST_PART = 100_000


def _extrapolated(gram: np.ndarray) -> np.ndarray:
    """Weights, adding up to one, with which the steps' changes nearly cancel out.

    ``gram`` holds the products of the changes with each other.
    """
    scaled = gram / max(np.trace(gram), np.finfo(float).tiny)
    weights = np.linalg.lstsq(scaled + 1e-12 * np.eye(len(gram)), np.ones(len(gram)), rcond=None)[0]
    return weights / weights.sum()


def page_rank(edges: DataFrame, people: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``id, score`` of everyone in ``people (id)``, who must include all ends of ``edges (person, friend)``.

    Everybody passes the share ``damping`` of their score on in equal parts to the different people
    they list; the scores of those who list nobody are spread over all. The rest is spread over all too.
    Scores add up to one.

    Scores are computed up to a common factor first: everybody gets the same fixed amount, and what those who
    list nobody would spread over all only adds to that amount. A step computes all scores from those of the
    step before. After each one, scores are extrapolated from the last ones, which takes out the slowly fading
    parts. The change that one more step would make to them follows from the changes so far. It ends when no
    score would change by more than ``tolerance`` times the fixed amount. As each further step passes at most
    ``damping`` of a change on, in the same proportions as the scores themselves come about, no score is then
    off by more than ``tolerance`` of itself.

    In all steps, numbers stand for the ids, and lists stay where they are. A step sends only the sums for the
    people listed, and each list's score.
    """
    spark = people.sparkSession
    paths = {name: fresh_path(spark, name) for name in ("numbered-people", "numbered-lists", "scores")}
    people.select("id").distinct().withColumn("key", F.monotonically_increasing_id()).write.parquet(paths["numbered-people"])
    numbered = spark.read.schema("id string, key long").parquet(paths["numbered-people"])
    if numbered.isEmpty():
        return spark.createDataFrame([], "id string, score double")
    # A long list is dealt to several tasks.
    long_lists = small_side(stored(edges.groupBy("person").agg(F.ceil(F.count("*") / LIST_PART).alias("of")).where("of > 1"), "long-lists"))
    names = small_side(numbered)
    of = F.coalesce("of", F.lit(1)).cast("int")
    (edges.select("person", "friend").join(long_lists, "person", "left")
     .withColumns({"of": of, "part": F.pmod(F.xxhash64("friend"), of).cast("int")})
     .join(names.withColumnsRenamed({"id": "friend", "key": "to"}), "friend")
     .groupBy("person", "of", "part").agg(F.collect_set("to").alias("friends"))
     .join(names.withColumnRenamed("id", "person"), "person").select("key", "of", "part", "friends").write.parquet(paths["numbered-lists"]))
    # Adaptive plans don't keep track of where checkpointed rows lie, so a session without them does the steps.
    session, parts = spark.newSession(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.shuffle.partitions", parts)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    lists = session.read.schema("key long, of int, part int, friends array<long>").parquet(paths["numbered-lists"])
    keys = session.read.schema("key long").parquet(paths["numbered-people"])
    _scores(lists, keys, parts, damping, tolerance).write.parquet(paths["scores"])
    scores = spark.read.schema("key long, score double").parquet(paths["scores"])
    total = scores.agg(F.sum("score")).first()[0]
    return numbered.join(scores, "key").select("id", (F.col("score") / total).alias("score"))


def _scores(lists: DataFrame, keys: DataFrame, parts: int, damping: float, tolerance: float) -> DataFrame:
    """``key, score`` of all ``keys``, up to a common factor, from the parts of ``lists (key, of, part, friends)``."""
    counts = lists.groupBy("key").agg(F.first("of").alias("of"), F.sum(F.size("friends")).alias("listed"))
    placed = lists.join(counts.drop("of"), "key").select("key", "part", "listed", "friends").repartition(parts, "key", "part").checkpoint()
    state = (keys.join(counts.drop("listed"), "key", "left").select("key", "of", F.array(F.lit(1.0)).alias("scores"))
             .repartition(parts, "key").checkpoint())
    steps = 0
    while True:
        given = state.where("of IS NOT NULL").select("key", F.explode(F.sequence(F.lit(0), F.col("of") - 1)).alias("part"),
                                                     F.element_at("scores", -1).alias("score")).repartition(parts, "key", "part")
        received = (placed.join(given.hint("merge"), ["key", "part"])
                    .select(F.explode("friends").alias("key"), (F.col("score") / F.col("listed")).alias("share"))
                    .groupBy("key").agg(F.sum("share").alias("sum")))
        score = 1 - damping + damping * F.coalesce("sum", F.lit(0.0))
        state = state.join(received.hint("merge"), "key", "left").select("key", "of", F.concat("scores", F.array(score)).alias("scores")).checkpoint()
        steps += 1
        moves = [F.get("scores", F.lit(i + 1)) - F.get("scores", F.lit(i)) for i in range(steps)]
        pairs = [(i, j) for i in range(steps) for j in range(i + 1)]
        gram = np.zeros((steps, steps))
        for value, (i, j) in zip(state.agg(*[F.sum(moves[i] * moves[j]) for i, j in pairs]).first(), pairs):
            gram[i, j] = gram[j, i] = value
        weights = [float(w) for w in _extrapolated(gram)]
        best = sum(F.get("scores", F.lit(i + 1)) * w for i, w in enumerate(weights))
        change = state.agg(F.max(F.abs(sum(move * w for move, w in zip(moves, weights))))).first()[0]
        if change <= tolerance * (1 - damping):
            return state.select("key", best.alias("score"))
        if steps == HISTORY:
            state, steps = state.withColumn("scores", F.array(best)), 0
