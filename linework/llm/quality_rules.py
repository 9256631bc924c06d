"""Keep documents that read like trusted text and pass basic length and repetition rules.

Every document gets the mean log-likelihood ratio of its hashed words and word pairs between two multinomials:
one estimated from trusted documents, one from the whole raw corpus. A low mean says that the
document is made of n-grams that trusted text seldom uses (symbol noise, tables, shouting,
repeated or shuffled words). The whole computation runs on Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.components import stored

BLANKS = r"\x20\x09-\x0D"
BUCKETS = 16_384
#: Trusted documents used for the target distribution: those with the smallest id hashes.
TRUSTED_LIMIT = 20_000
#: Mean log-likelihood ratio per n-gram from which a document is kept.
THRESHOLD = -0.06
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8


def _words(text: Column) -> Column:
    """Runs of characters other than blanks, in order."""
    return F.filter(F.split(text, f"[{BLANKS}]+"), lambda w: w != "")


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _pairs(items: Column, step: int) -> Column:
    """Hashes of each item with the one ``step`` places on; the last items stand alone."""
    return _given(items, lambda x: F.zip_with(
        x, F.slice(x, F.lit(step + 1), F.greatest(F.size(x), F.lit(1))),
        lambda a, b: F.xxhash64(a, b)))


def hashed_ngrams(words: Column, buckets: int = BUCKETS) -> Column:
    """Buckets of a text's hashed words and word pairs."""
    grams = _given(words, lambda w: F.concat(w, _pairs(w, 1)))
    return F.transform(grams, lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def log_ratios(grams: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """The log-likelihood ratio of every bucket over all rows of ``(grams, trusted)``.

    Counts are smoothed by one, so a bucket that trusted text never uses still gets a finite ratio.
    """
    # An outer explode spares Spark from computing the array again in a filter on its size.
    counts = (grams.select("trusted", F.explode_outer("grams").alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("raw"), F.count_if("trusted").alias("target")))
    raw, target = [1] * buckets, [1] * buckets
    for row in counts.where("bucket IS NOT NULL").collect():  # one row per bucket at most
        raw[row.bucket] += row.raw
        target[row.bucket] += row.target
    shift = math.log(sum(raw)) - math.log(sum(target))
    return [math.log(t) - math.log(r) + shift for t, r in zip(target, raw, strict=True)]


def trusted_documents(labels: DataFrame, limit: int = TRUSTED_LIMIT) -> DataFrame:
    """Ids of at most ``limit`` documents labelled as good, chosen by the hash of the id."""
    return (labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))


def _repeated_words(hashes: Column) -> Column:
    """Words lying in a window of eight words that occurs twice or more in the text.

    Windows are compared by 64-bit hashes, built by joining neighbours three times. A text without
    a repeated window of four words needs no window of eight, and only one with a repeated window
    is sorted.
    """
    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        equal = _given(ordered, lambda o: F.zip_with(
            F.slice(o, F.lit(1), F.size(o) - 1), F.slice(o, F.lit(2), F.size(o)),
            lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i))))
        starts = F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda p: p.isNotNull()))))
        steps = _given(starts, lambda s: F.zip_with(
            s, F.slice(s, F.lit(2), F.size(s)),
            lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(windows: Column) -> Column:
        return F.size(F.array_distinct(windows)) < F.size(windows)

    none = F.lit(0).cast("long")

    def eights(fours: Column) -> Column:
        return _given(_pairs(fours, 4), lambda w: F.when(repeated(w), covered(w)).otherwise(none))

    return _given(_pairs(_pairs(hashes, 1), 2),
                  lambda w: F.when(repeated(w), eights(w)).otherwise(none))


def quality_scores(docs: DataFrame, labels: DataFrame, columns: list[str] | None = None,
                   threshold: float = THRESHOLD) -> DataFrame:
    """``columns`` of ``docs`` (default: all) and a struct column ``quality_rules``.

    Its fields: ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in eight-word windows found twice or more), ``base_failed`` (under 20
    words, or over 30 % of the words repeated), ``score`` (mean log-likelihood ratio per n-gram, 0
    without words) and ``kept``. A NULL or blank text has no words and is rejected. Each row is
    judged by itself, so repeated rows get equal verdicts. Without usable ``labels`` (``doc_id``,
    ``quality``), every ratio is even and only the basic rules decide.

    The text is read once: its figures and n-gram buckets are stored in the scratch folder, then
    counted and scored from there.
    """
    columns = docs.columns if columns is None else columns
    text = F.coalesce(F.col("text"), F.lit(""))
    trusted = F.broadcast(trusted_documents(labels).withColumnRenamed("doc_id", "_trusted"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))
    staged = stored(
        docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), "doc_id",
                    text.alias("text"))
        .join(trusted, F.col("doc_id") == F.col("_trusted"), "left")
        .withColumn("words", _words(F.col("text")))
        .withColumns({"hashes": F.transform("words", lambda w: F.xxhash64(w)), "lines": lines})
        .select("row", F.col("_trusted").isNotNull().alias("trusted"),
                hashed_ngrams(F.col("hashes")).alias("grams"),
                F.size("words").cast("long").alias("n_words"),
                F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                _repeated_words(F.col("hashes")).alias("n_repeat_words")), "quality-figures")
    ratios = log_ratios(staged)
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")
    total = F.aggregate("grams", F.lit(0.0), lambda acc, b: acc + F.get(table, b))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = staged.withColumn("score", F.when(F.size("grams") > 0, total / F.size("grams"))
                               .otherwise(F.lit(0.0)))
    return judged.select(*[F.col("row").getField(c).alias(c) for c in columns], F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "score",
        (~failed & (F.col("score") >= threshold)).alias("kept")).alias("quality_rules"))


def quality_table(spark: SparkSession, tables: str) -> DataFrame:
    """The figures and verdict of every row of ``documents``."""
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    return quality_scores(docs, labels, ["doc_id"]).select("doc_id", "quality_rules.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The rows of ``docs`` that pass, with the labels table of the folder as trusted text.

    Rows with a NULL or blank text go. Repeated rows stay or go together. Other columns may have any name.
    """
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "doc_id", "text")
    kept = quality_scores(rows, labels, ["document"]).where("quality_rules.kept")
    return kept.select(*[F.col("document").getField(c).alias(c) for c in docs.columns])
