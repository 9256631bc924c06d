"""Operators on documents against plain Python, with NULLs, repeated rows and clashing column names."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linework.llm.exact_dedup import duplicate_groups
from linework.llm.mixing import mix_sources, poisson_count, source_rates
from linework.llm.ngram_join import similar_groups
from linework.llm.quality_rules import quality_scores
from linework.llm.surrogates import draw_surrogates, replace_personal_data
from linework.llm.toxicity import learn_toxicity, text_densities

# Columns beyond the first three only clash with names that the operators might use inside.
SCHEMA = "doc_id long, source string, text string, n int, value string, hash long, `a.b` string"
BLANKS = r"[\x20\x09-\x0D]+"


def documents(spark, texts):
    return spark.createDataFrame([(i, "s", t, 1, "v", 2, "x") for i, t in texts], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies with small edits, repeated windows, blanks, NULL and a very long text."""
    rng = random.Random(3)
    vocabulary = [f"{w}{i}" for w in ("Ab", "é", "#x", "中", "y|") for i in range(60)]
    made = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([3, 30, 80, 200]))
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            made.append("".join(w + rng.choice([" ", " ", " ", "\n", "\t"]) for w in copy))
    made += [None, "", " \n ", "one", "ONE", "same line\nsame line\n\n", made[0], made[0] + "  ", " ".join(vocabulary[:12] * 9),
             " ".join(rng.choices(vocabulary, k=60_000))]
    return list(enumerate(made))


def test_exact_duplicates(spark, texts):
    bare = {i: re.sub(BLANKS, "", t or "") for i, t in texts}
    groups = defaultdict(list)
    for i, t in texts:
        groups[bare[i]].append((-len(t or ""), i))
    got = {r.doc_id: r for r in duplicate_groups(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, b in bare.items():
        keep = min(groups[b])[1]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(groups[b]), keep == i)
        assert got[i].text_sha256 == hashlib.sha256(b.encode()).hexdigest()


def test_similar_documents(spark, texts):
    sets = {}
    for i, t in texts:
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in words(t)]
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(documents(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in sets}


def test_quality_figures(spark, texts):
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    docs = documents(spark, texts)
    scored = quality_scores(docs, labels)
    assert scored.columns == [*docs.columns, "quality_rules"]
    got = {r.doc_id: r.quality_rules for r in scored.collect()}
    for i, t in texts:
        w, lines = words(t), [x for x in (t or "").split("\n") if words(x)]
        windows = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        counts = Counter(windows)
        repeated = len({k + j for k, x in enumerate(windows) if counts[x] > 1 for j in range(8)})
        failed = len(w) < 20 or 100 * repeated > 30 * len(w)
        assert tuple(got[i])[:6] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")),
                                     len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and got[i].kept)


def test_quality_scores_depend_on_word_order(spark):
    # Made-up texts: the same words in a trusted order and shuffled.
    ordered = [f"w{i}" for i in range(40)]
    shuffled = random.Random(5).sample(ordered, 40)
    docs = documents(spark, [(i, " ".join(ordered if i < 20 else shuffled)) for i in range(40)])
    labels = spark.createDataFrame([(i, 1) for i in range(10)], "doc_id long, quality int")
    got = {r.doc_id: r.quality_rules for r in quality_scores(docs, labels).collect()}
    assert got[15].score > got[25].score


def test_poisson_inversion(spark):
    cases = [(rate, u) for rate in (0.01, 0.7, 3.0, 40.0) for u in (0.0, 0.2, 0.5, 0.9, 0.9999)]
    rows = spark.createDataFrame(cases, "rate double, u double")
    for r in rows.withColumn("k", poisson_count(F.col("rate"), F.col("u"))).collect():
        k, term = 0, math.exp(-r.rate)
        total = term
        while total <= r.u:
            k += 1
            term *= r.rate / k
            total += term
        assert r.k == k


def test_mixture_meets_target_weights(spark):
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"),
                                      F.when(F.col("id") % 4 == 0, "small").otherwise("large").alias("source"))
    weights = spark.createDataFrame([("small", 0.5), ("large", 0.5)], "source string, weight double")
    rates = source_rates(docs, weights)
    mixed = mix_sources(docs, rates)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["small"] - 6000) < 400 and abs(counts["large"] - 6000) < 400
    again = mix_sources(docs.repartition(5), rates)
    assert mixed.exceptAll(again).isEmpty() and again.exceptAll(mixed).isEmpty()


def test_toxic_words_in_disguise(spark):
    # Made-up labelled rows: every toxic one holds an insult.
    plain = ["the pond is calm", "a report on trade", "we met at noon"]
    rows = [(i, f"{plain[i % 3]} {'moronic scum' if i % 2 else 'people'}", i % 2) for i in range(200)]
    model = learn_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    docs = documents(spark, [(1, "we met m0r0n1c people"), (2, "pond scum is calm"), (3, None), (4, ""), (5, "мoronic trade")])
    scores = {r.doc_id: r.score for r in text_densities(docs, model, "doc_id").collect()}
    assert {i for i, s in scores.items() if s >= 0.5} == {1, 5}


def test_surrogates_keep_format_and_identity(spark):
    # The personal data is made up for this test.
    docs = documents(spark, [(1, "Ask ann.lee@corp.example or +1 (441) 555-0182."), (2, "ANN.LEE@corp.example, 441-55-0182"),
                             (3, "Nothing here."), (4, None), (5, ""), (3, "Nothing here.")])
    got = replace_personal_data(docs, "key").collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == 6 and [by_id[i].text for i in (3, 4, 5)] == ["Nothing here.", None, ""]
    mail, phone = re.fullmatch(r"Ask (\S+@example\.org) or (\+1 \(\d{3}\) \d{3}-\d{4})\.", by_id[1].text).groups()
    assert phone != "+1 (441) 555-0182"
    assert re.fullmatch(re.escape(mail) + r", \d{3}-\d{2}-\d{4}", by_id[2].text)
    assert (by_id[1].n_replaced, by_id[2].n_replaced) == (2, 2)


def test_a_person_keeps_one_surrogate(spark):
    # The names are made up for this test.
    docs = documents(spark, [(1, "Mr Smith met Mr. Smith. Later Smith wrote to Mrs Ann Smith, and Ann (Smithson's) came."),
                             (2, "Dear Miss Ann Jones, Smith sells apples."), (3, "Господин Иванов и Иванов"), (4, "Mr Smith")]).withColumn("key", F.lit("k"))
    got = {r.doc_id: r for r in replace_personal_data(docs, "secret").collect()}
    smith, ann = re.fullmatch(r"Mr (\w+r) met Mr\. \1\. Later \1 wrote to Mrs (\w+ina) \1, and \2 \(Smithson's\) came\.", got[1].text).groups()
    jones = re.fullmatch(rf"Dear Miss {ann} (\w+r), Smith sells apples\.", got[2].text)[1]
    assert len({smith, jones, "Smith", "Jones"}) == 4 and got[4].text == f"Mr {smith}"
    assert re.fullmatch(r"Господин ([А-Я][а-я]+) и \1", got[3].text) and "Иванов" not in got[3].text
    assert (got[1].n_replaced, got[2].n_replaced, got[1].key) == (6, 2, "k")


def test_many_names_stay_apart(spark):
    """More first names than the shortest surrogates, which are 6,400."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = spark.createDataFrame([(f"X{a}{b}{c}", "male") for a in letters for b in letters for c in letters[:12]], "value string, kind string")
    drawn = draw_surrogates(names, "secret")
    assert drawn.select("surrogate").distinct().count() == names.count() == drawn.count()
