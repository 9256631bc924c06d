"""Word counting and its variants over a column of text.

All work is built-in Spark expressions: tokens come from one regex extraction per line, and
counts use hash aggregation with a map-side partial step, so a very frequent word costs one
partial row per task before the shuffle, not one row per occurrence.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linework.functions.text import day_of, token_array, token_count
from linework.operators.latest import latest_per_key
from linework.operators.pairs import block_count, hash_blocks, pairs_by_block

# Characters of text whose words one task counts; its table of words then takes up some 100 MB at most.
CHARACTERS_PER_TASK = 4_000_000
# Unicode general category P (punctuation), stripped from both ends of normalized words.
_EDGE_PUNCTUATION = r"^\p{P}+|\p{P}+\z"


def _text(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(lines: DataFrame, text: Column | str = "line",
             keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (1-based in its line) and ``word``.

    Tokens keep case, punctuation and Unicode form; NULL, empty and separator-only text
    give no rows.
    """
    return (lines.select(*keep, F.posexplode(token_array(_text(text))).alias("_p", "word"))
            .select(*keep, (F.col("_p") + 1).cast("int").alias("pos"), "word"))


def tokens_of(lines: DataFrame, text: Column | str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Tokens without positions (cheaper when positions are not needed)."""
    return lines.select(*keep, F.explode(token_array(_text(text))).alias("word"))


def sum_by_key(df: DataFrame, key: str | list[str], value: str, prior: DataFrame | None = None,
               name: str = "n") -> DataFrame:
    """Sum a 64-bit integer per key, partial sums first (map side), then final sums.

    ``prior`` is an earlier result with the same columns; its sums merge with the new ones,
    so counts can be built up batch by batch.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rows = df.select(*keys, F.col(value).cast("long").alias(name))
    if prior is not None:
        rows = rows.unionByName(prior.select(*keys, F.col(name).cast("long")))
    return rows.groupBy(*keys).agg(F.sum(name).alias(name))


def word_count(lines: DataFrame, text: Column | str = "line") -> DataFrame:
    """Occurrences of each token over all rows: ``word``, ``n``."""
    return tokens_of(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def tokens_per_key(lines: DataFrame, key: str, text: Column | str = "line") -> DataFrame:
    """Number of tokens per key (0 for keys whose text holds none), without exploding tokens."""
    return sum_by_key(lines.select(key, token_count(_text(text)).alias("_t")), key, "_t")


def _text_tasks(characters: int | None) -> int:
    return -(-(characters or 1) // CHARACTERS_PER_TASK)


def word_count_by(lines: DataFrame, keys: list[Column | str], text: Column | str = "line") -> DataFrame:
    """Occurrences of each token per key, e.g. per file or per day: ``keys``, ``word``, ``n``.

    The lines of a key are sent to one task and counted there, so its counts are not shuffled. A key
    with more text than a task takes is dealt to several tasks, whose counts are then added up.
    """
    rows = lines.select(*keys, _text(text).alias("_text"))
    names = rows.columns[:-1]
    sizes = rows.groupBy(*names).agg(F.sum(F.length("_text")).alias("_n"))
    is_large = F.col("_n") > CHARACTERS_PER_TASK
    stats = sizes.agg(F.sum("_n").alias("all"), F.sum(F.when(is_large, F.col("_n"))).alias("large")).first()

    def counted(part: DataFrame, tasks: int, *spread: str) -> DataFrame:
        """The counts within each task; lines with equal ``spread`` columns share one."""
        words = part.repartition(tasks, *spread).select(*spread, F.explode(token_array("_text")).alias("word"))
        return words.groupBy(*words.columns).agg(F.count(F.lit(1)).alias("n"))

    if not stats["large"]:
        return counted(rows, _text_tasks(stats["all"]), *names)
    # Few keys are large, as each fills more than a task. Structs are equal also where both hold a NULL.
    large = F.broadcast(sizes.where(is_large).select(F.struct(*names).alias("_key")))
    keyed = rows.withColumn("_key", F.struct(*names))
    small = counted(keyed.join(large, "_key", "left_anti"), _text_tasks(stats["all"]), *names)
    tasks = _text_tasks(stats["large"])
    dealt = keyed.join(large, "_key", "left_semi").withColumn("_part", F.pmod(F.xxhash64("_text"), F.lit(tasks)))
    parts = counted(dealt, tasks, *names, "_part").repartition(tasks, *names, "word")
    return small.unionByName(parts.groupBy(*names, "word").agg(F.sum("n").alias("n")))


def daily_word_count(lines: DataFrame, ts: str = "written_at", text: Column | str = "line") -> DataFrame:
    """Occurrences per UTC day of ``ts`` and token: ``day``, ``word``, ``n``."""
    return word_count_by(lines, [day_of(ts).alias("day")], text)


def word_file_index(lines: DataFrame, path: str = "path", text: Column | str = "line") -> DataFrame:
    """For each token, the sorted distinct paths holding it: ``word``, ``paths``.

    ``collect_set`` deduplicates map side, so a file delivered many times adds one entry.
    """
    return (tokens_of(lines, text, keep=(path,))
            .groupBy("word").agg(F.sort_array(F.collect_set(path)).alias("paths")))


def document_frequency(lines: DataFrame, path: str = "path", text: Column | str = "line") -> DataFrame:
    """Number of distinct paths holding each token: ``word``, ``n_files``."""
    return word_count_by(lines, [path], text).groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words (ties by word): ``rank``, ``word``, ``n``.

    ``orderBy`` + ``limit`` plans a distributed top-k (each task keeps its own k rows), so
    only k rows per task reach the final step; ranks are numbered over those k rows.
    """
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word")))
    return top.select(rank.alias("rank"), "word", "n")


@F.pandas_udf(T.StringType())
def nfc(words: pd.Series) -> pd.Series:
    """Unicode NFC form of each word (Spark has no built-in normalization)."""
    return words.map(lambda w: None if w is None else unicodedata.normalize("NFC", w))


def normalize_words(counts: DataFrame) -> DataFrame:
    """Fold counted words: NFC, then lower case, then strip edge punctuation; drop empties.

    Runs on distinct words after counting, so the Python step sees each word once, not
    each occurrence; the sums are then merged again per folded word.
    """
    folded = counts.select(F.regexp_replace(F.lower(nfc(F.col("word"))), _EDGE_PUNCTUATION, "")
                           .alias("word"), "n")
    return folded.filter(F.col("word") != "").groupBy("word").agg(F.sum("n").alias("n"))


def normalized_word_count(lines: DataFrame, text: Column | str = "line") -> DataFrame:
    """Word counts where case, NFC/NFD spelling and edge punctuation do not matter."""
    return normalize_words(word_count(lines, text))


def latest_deliveries(lines: DataFrame, key: tuple[str, ...] = ("path", "line_no"),
                      order: tuple[str, ...] = ("arrived_at", "line_id")) -> DataFrame:
    """Keep one row per ``key``: the latest by ``order`` (ties by the later columns)."""
    return latest_per_key(lines, list(key), list(order))


def word_cooccurrence(lines: DataFrame, text: Column | str = "line") -> DataFrame:
    """Lines holding both words of each pair: ``word_a < word_b``, ``n_lines``.

    Each line's distinct sorted tokens are sent to the tasks that count the pairs of some of them, so
    the pairs of one huge line are spread over many tasks, and no pair is shuffled.
    """
    sets = lines.select(F.sort_array(F.array_distinct(token_array(_text(text)))).alias("words"))
    blocks = block_count(sets, "words")
    pairs = pairs_by_block(sets, "words", hash_blocks("words", blocks), blocks)
    return (pairs.groupBy("block", F.col("a").alias("word_a"), F.col("b").alias("word_b"))
            .agg(F.count(F.lit(1)).alias("n_lines")).drop("block"))


def word_bigrams(lines: DataFrame, text: Column | str = "line") -> DataFrame:
    """Occurrences of each pair of adjacent tokens within a line: ``first``, ``second``, ``n``.

    Pairs are built per line with array expressions (no join); lines with fewer than two
    tokens give none. Counts are summed with a map-side partial step.
    """
    t = token_array(_text(text))
    n1 = F.greatest(F.size(t) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(t, F.lit(1), n1), F.slice(t, F.lit(2), n1),
                       lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    return (lines.select(F.explode(pairs).alias("_p")).select("_p.first", "_p.second")
            .groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")))


def word_weights(lines: DataFrame, path: str = "path", text: Column | str = "line") -> DataFrame:
    """How characteristic each token is of each file (TF-IDF): ``path``, ``word``, ``n``, ``weight``.

    The weight is ``n * ln(files / files with the token)``, so a token of every file weighs 0. Files
    without tokens count as files; a file delivered twice is one file.
    """
    sizes = lines.groupBy(path).agg(F.sum(F.length(_text(text))).alias("_n")).agg(F.count(F.lit(1)).alias("files"), F.sum("_n").alias("all")).first()
    files = sizes["files"]
    counts = word_count_by(lines, [path], text).repartition(_text_tasks(sizes["all"]), "word")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    weight = F.col("n") * F.log(F.lit(float(files)) / F.col("n_files"))
    return counts.join(spread, "word").select(path, "word", "n", weight.alias("weight"))


def rising_words(lines: DataFrame, ts: str = "written_at", text: Column | str = "line") -> DataFrame:
    """Tokens with a larger share in a week than in all weeks before: ``week``, ``word``, ``n``, ``n_before``, ``score``.

    Weeks begin on Monday, in UTC. The score is the log-likelihood ratio of the two counts against
    an equal share in both periods. New tokens rise too; the first week has no rows.
    """
    counts = word_count_by(lines, [F.trunc(day_of(ts), "week").alias("week")], text)
    # A token has one row a week, and the table of weeks has one row each, so both windows stay small.
    earlier = (Window.unboundedPreceding, -1)
    weeks = counts.groupBy("week").agg(F.sum("n").alias("total")).withColumn(
        "total_before", F.sum("total").over(Window.orderBy("week").rowsBetween(*earlier)))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("word").orderBy("week").rowsBetween(*earlier)), F.lit(0))
    both = counts.withColumn("n_before", before).join(F.broadcast(weeks.where("total_before > 0")), "week")

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(19,0)")

    def surprise(n: str, total: str) -> Column:
        expected = F.col(total) * ((F.col("n") + F.col("n_before")) / (F.col("total") + F.col("total_before")))
        return F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / expected)).otherwise(0.0)

    return (both.where(exact("n") * exact("total_before") > exact("n_before") * exact("total"))
            .select("week", "word", "n", "n_before", (2 * (surprise("n", "total") + surprise("n_before", "total_before"))).alias("score")))
