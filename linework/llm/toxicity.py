"""Score texts for toxicity with a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and digits used as letters
become plain letters. An Aho-Corasick automaton then finds all lexicon entries in one pass. An
entry is a whole word or the beginning of one, so it also covers inflected and compound forms.
Matches inside an exception phrase don't count. The weights of the matches are summed, set against
the length of the text, and mapped to a probability.

The lexicon is learned from labelled documents: an entry's weight is the log ratio of its
frequencies in toxic and other documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Letters of other scripts that look like Latin ones, and the Latin letters.
_LOOKALIKES = str.maketrans("авеікјмнорѕстухԁԛԝαεικνορτυχɑɡ", "abeikjmhopsctyxdqwaeiknoptuxag")
#: Digits and signs written for letters, and the letters; they count only next to a letter.
_DIGITS = str.maketrans("0134578@$", "oieastbas")
_DISGUISED = re.compile(r"(?<![^\W\d_])[^\W\d_]*[0134578@$][^\W_]*(?:[@$][^\W_]*)*")
_WORDS = re.compile(r"[^\W\d_]+")
_MARKS = re.compile("[­​-‏⁠﻿]")

#: Phrases in which an insulting word has a plain meaning.
EXCEPTIONS = ("trash can", "trash cans", "trash bag", "trash bags", "clown fish", "pond scum", "soap scum",
              "sore loser", "circus clown")
#: Labelled documents of each class that the lexicon is learned from: those with the smallest id hashes.
LEARNED_PER_CLASS = 6_000
LEXICON_SIZE = 1_000
LEAST_DOCUMENTS = 5
LEAST_WEIGHT = 2.5
PREFIXES = range(4, 9)


def fold(text: str) -> str:
    """Lower case with disguised letters made plain; words are kept apart by single spaces."""
    text = _MARKS.sub("", text).lower()
    if not text.isascii():
        text = text.translate(_LOOKALIKES)
    text = _DISGUISED.sub(lambda m: m[0].translate(_DIGITS) if any(c.isalpha() for c in m[0]) else m[0], text)
    return f" {' '.join(_WORDS.findall(text))} "


def _entries(word: str) -> Iterator[str]:
    """What a word can match: its beginnings, and itself up to its end."""
    yield f" {word} "
    for n in PREFIXES:
        if n <= len(word):
            yield f" {word[:n]}"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its exception phrases, and the line that maps a text's sum to log-odds."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    slope: float = 1.0
    intercept: float = -1.0

    def automaton(self) -> ahocorasick.Automaton:
        """The automaton of all entries; an exception phrase has no weight."""
        found = ahocorasick.Automaton()
        for entry, weight in [*self.weights.items(), *((f" {x} ", None) for x in self.exceptions)]:
            found.add_word(entry, (len(entry), weight))
        if self.weights or self.exceptions:
            found.make_automaton()
        return found

    def density(self, text: str, automaton: ahocorasick.Automaton) -> float:
        """The weights of a text's matches, once per word, over the root of its length in words."""
        folded = fold(text)
        best: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (length, weight) in automaton.iter(folded) if len(automaton) else ():
            start = end - length + 1
            if weight is None:
                excused.append((start, end))
            elif weight > best.get(start, 0):
                best[start] = weight
        total = sum(w for at, w in best.items() if not any(a <= at < b for a, b in excused))
        return total / (folded.count(" ") + 20) ** 0.5

    def score(self, density: float) -> float:
        """The probability that a text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * density + self.intercept, -30, 30))))


def learn_toxicity(labelled: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learn the lexicon and its scale from ``labelled (doc_id, text, toxic)``.

    At most ``LEARNED_PER_CLASS`` documents of each class are used, chosen by the hash of their
    ids. Rows without a text or label are ignored. Without both classes, every score is low.
    """
    usable = labelled.where("text IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "text", "toxic")
    ids = usable.select("doc_id", "toxic")
    chosen = None
    for label in (0, 1):
        part = ids.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARNED_PER_CLASS)
        chosen = part if chosen is None else chosen.union(part)
    learned = usable.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(fold(text).split())
                seen[toxic].update({e for w in words for e in _entries(w)} | {""})
            entries = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_pydict({"entry": pa.array(entries, pa.string()),
                                              "plain": pa.array([seen[0][e] for e in entries], pa.int64()),
                                              "toxic": pa.array([seen[1][e] for e in entries], pa.int64())})

    counts = (learned.select("text", F.col("toxic").cast("int")).mapInArrow(count, "entry string, plain long, toxic long")
              .groupBy("entry").agg(F.sum("plain").alias("plain"), F.sum("toxic").alias("toxic"))).persist()
    totals = counts.where("entry = ''").first()
    if not totals or not totals.plain or not totals.toxic:
        counts.unpersist()
        return ToxicityModel({}, exceptions)
    weight = (F.log((F.col("toxic") + 0.5) / F.lit(totals.toxic + 1.0))
              - F.log((F.col("plain") + 0.5) / F.lit(totals.plain + 1.0)))
    best = (counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("entry") != "")).withColumn("weight", weight)
            .where(F.col("weight") >= LEAST_WEIGHT)
            .orderBy(F.desc(F.col("weight") * F.log1p("toxic")), "entry").limit(LEXICON_SIZE).collect())
    counts.unpersist()
    model = ToxicityModel({r.entry: r.weight for r in best}, exceptions)
    sample = text_densities(learned, model, "toxic").select("toxic", "density").toPandas()  # bounded like the sample
    return ToxicityModel(model.weights, exceptions, *_fit(sample.density.to_numpy(), sample.toxic.to_numpy()))


def _fit(density: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression on one number, by Newton's method."""
    x, beta = np.c_[density, np.ones(len(density))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-3
        beta += np.linalg.solve(hessian, x.T @ (toxic - p) - 1e-3 * beta)
    return float(max(beta[0], 1e-6)), float(beta[1])


def text_densities(docs: DataFrame, model: ToxicityModel, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` with each text's ``density`` and ``score``; NULL counts as empty."""
    def score(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in texts:
            density = [model.density(t.as_py() or "", automaton) for t in batch.column("_text")]
            rest = batch.select([c for c in batch.schema.names if c != "_text"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(density, pa.float64()), pa.array(map(model.score, density), pa.float64())],
                [*rest.schema.names, "density", "score"])

    rows = docs.select(*columns, F.col("text").alias("_text"))
    schema = rows.drop("_text").schema.add("density", "double").add("score", "double")
    return rows.mapInArrow(score, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: one in five, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_table(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of all ``documents``; held-out labels are never read."""
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    known = known.where("toxic IN (0, 1)")
    chosen = known.where("toxic = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARNED_PER_CLASS).unionByName(
        known.where("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARNED_PER_CLASS))
    model = learn_toxicity(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return text_densities(docs, model, "doc_id").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
