"""Word-count variants and the error bounds of the sketch-based queries."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from linework.operators import approx, graph, text
from linework.operators.similarity import similar_people
from linework.plans import graph_queries, text_queries
from linework.sources import parse_friend_lists


def test_normalized_word_count_folds_case_form_and_edge_punctuation(spark):
    words = ["Word", "word,", "«WORD»", "café", "café", "CAFÉ!", "...", "don't", "ΣΟΦΙΑΣ"]
    df = spark.createDataFrame([(" ".join(words),)], "line string")
    got = {r.word: r.n for r in text.normalized_word_count(df).collect()}
    assert got == {"word": 3, "café": 3, "don't": 1, "σοφιας": 1}


def test_latest_delivery_wins(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(1, "p", 1, "old text", t), (2, "p", 1, "new text", t + dt.timedelta(days=2)),
            (3, "p", 2, "kept", t), (4, "q", 1, None, t + dt.timedelta(days=1)),
            (5, "q", 1, "earlier", t), (6, "r", 1, "tie low", t), (7, "r", 1, "tie high", t)]
    df = spark.createDataFrame(rows, "line_id long, path string, line_no long, line string, "
                                     "arrived_at timestamp")
    got = {r.word: r.n for r in text.word_count(text.latest_deliveries(df)).collect()}
    assert got == {"new": 1, "text": 1, "kept": 1, "tie": 1, "high": 1}


def test_daily_count_uses_utc_days(spark):
    rows = [("a b", dt.datetime(2026, 3, 1, 23, 59)), ("a", dt.datetime(2026, 3, 2, 0, 1))]
    df = spark.createDataFrame(rows, "line string, written_at timestamp")
    got = sorted((str(r.day), r.word, r.n) for r in text.daily_word_count(df).collect())
    assert got == [("2026-03-01", "a", 1), ("2026-03-01", "b", 1), ("2026-03-02", "a", 1)]


def test_word_count_sums_to_token_count(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    n_tokens = text_queries.tokenize(spark, tables).count()
    assert text_queries.word_count(spark, tables).agg(F.sum("n")).first()[0] == n_tokens


def test_sketch_error_bounds(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    exact = {r.word: r.n for r in text_queries.word_count(spark, tables).collect()}
    est = text_queries.approx_distinct_words(spark, tables).first()[0]
    assert abs(est - len(exact)) <= 0.05 * len(exact)
    total = sum(exact.values())
    heavy = {r.word: r.n_est for r in text_queries.approx_heavy_words(spark, tables).collect()}
    assert all(w in heavy for w, n in exact.items() if n >= 0.001 * total)
    assert all(exact[w] >= 0.0005 * total and abs(n - exact[w]) <= 0.0001 * total
               for w, n in heavy.items())


def test_quantile_error_bounds(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    lines = spark.read.parquet(f"{tables}/corpus_lines.parquet").filter("line is not null")
    counts = sorted(r[0] for r in lines.select(
        F.size(F.regexp_extract_all("line", F.lit(r"[^ \t\n\r\f]+"), 0))).collect())
    n = len(counts)
    for r in approx.line_length_quantiles(lines).collect():
        below = sum(1 for c in counts if c < r.tokens)
        at_or_below = sum(1 for c in counts if c <= r.tokens)
        assert below <= r.q * n + 0.001 * n and at_or_below >= r.q * n - 0.001 * n


def test_follower_count_sketch_bounds(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    exact = {r.friend: r.n_followers for r in graph_queries.follower_counts(spark, tables).collect()}
    est = {r.friend: r.n_est for r in graph_queries.approx_follower_counts(spark, tables).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[f] - n) <= max(0.05 * n, 2) for f, n in exact.items())


def test_minhash_finds_near_duplicate_friend_sets(spark):
    # Made-up friend lists: 40 people with random lists, 20 of them with a near copy.
    rng = random.Random(1)
    universe = [f"u{k}" for k in range(400)]
    lines, twins = [], []
    for p in range(40):
        friends = rng.sample(universe, 30)
        lines.append(f"p{p}:{','.join(friends)}")
        if p < 20:
            copy = friends[:28] + rng.sample(universe, 2)
            lines.append(f"q{p}:{','.join(copy)}")
            twins.append((f"p{p}", f"q{p}"))
    raw = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    edges = graph.friend_edges(parse_friend_lists(raw).valid)
    found = {(r.person_a, r.person_b) for r in similar_people(edges).collect()}
    recall = sum(1 for t in twins if tuple(sorted(t)) in found) / len(twins)
    assert recall >= 0.9
    sets = {line.split(":")[0]: set(line.split(":")[1].split(",")) for line in lines}
    assert all(len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.3 for a, b in found)


def test_tokens_match_python_split(spark):
    rng = random.Random(4)
    alphabet = ["a", "b", " ", "\t", "\x0b", "\xa0", "\f", "\r", ",", "é", "　"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 20))) for _ in range(200)]
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    want = Counter(w for t in texts for w in t.replace("\t", " ").replace("\r", " ")
                   .replace("\f", " ").split(" ") if w)
    assert {r.word: r.n for r in text.word_count(df).collect()} == dict(want)


def test_bigrams_match_python(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice("abcA,") for _ in range(rng.randint(0, 8))) for _ in range(50)]
    texts += [None, "", "  one  "]
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    want = Counter()
    for t in texts:
        toks = (t or "").split()
        want.update(zip(toks, toks[1:]))
    got = {(r.first, r.second): r.n for r in text.word_bigrams(df).collect()}
    assert got == dict(want)


def test_normalized_counts_match_python_unicode_rules(spark, data_dir):
    import re
    import unicodedata

    tables = f"{data_dir}/odd"
    raw = spark.read.parquet(f"{tables}/corpus_lines.parquet").select("line").collect()
    want = Counter()
    for (line,) in raw:
        for tok in re.findall(r"[^ \t\n\r\f]+", line or ""):
            w = unicodedata.normalize("NFC", tok).lower()
            i, j = 0, len(w)
            while i < j and unicodedata.category(w[i]).startswith("P"):
                i += 1
            while j > i and unicodedata.category(w[j - 1]).startswith("P"):
                j -= 1
            if w[i:j]:
                want[w[i:j]] += 1
    got = {r.word: r.n for r in text_queries.normalized_word_count(spark, tables).collect()}
    assert got == dict(want)
