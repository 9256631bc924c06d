"""Token weights by file and rising tokens against plain Python."""

import math
from collections import Counter
from datetime import datetime, timedelta

import pytest

from linework.operators import text
from linework.operators.text import document_frequency, rising_words, word_count_by, word_weights

LINES = [("a", "x x y", 0), ("a", "z", 1), ("b", "x é", 6), ("b", "x é", 7), ("c", None, 8), ("d", " ", 9), ("e", "x y y y", 13), ("e", "new x", 14),
         ("e", "x", 30), ("f", "X y", 30)]
START = datetime(2026, 1, 5)  # a Monday


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(p, t, START + timedelta(days=d, hours=23)) for p, t, d in LINES], "path string, line string, written_at timestamp")


def test_word_weights(lines):
    counts = Counter((p, w) for p, t, _ in LINES for w in (t or "").split())
    files = Counter(w for _, w in counts)
    got = {(r.path, r.word): (r.n, r.weight) for r in word_weights(lines).collect()}
    assert got.keys() == counts.keys()
    for (path, word), n in counts.items():
        assert got[path, word] == (n, pytest.approx(n * math.log(6 / files[word])))


def test_tasks_grow_with_the_text(spark, monkeypatch):
    monkeypatch.setattr(text, "CHARACTERS_PER_TASK", 40)
    rows = [(f"p{i % 9}", f"w{i % 5} x") for i in range(60)] + [(None, "x y z"), (None, "x"), ("none", None)]
    rows += [("long", f"x w{i % 7} w{i}") for i in range(200)] + [(None, f"w{i % 3}") for i in range(40)]
    lines = spark.createDataFrame(rows, "path string, line string")
    counts = word_count_by(lines, ["path"])
    assert counts.rdd.getNumPartitions() > sum(len(t or "") for _, t in rows) // 40
    want = Counter((p, w) for p, t in rows for w in (t or "").split())
    assert {(r.path, r.word): r.n for r in counts.collect()} == want
    assert counts.count() == len(want)
    assert {r.word: r.n_files for r in document_frequency(lines).collect()} == Counter(w for _, w in want)


def test_rising_words(lines):
    weekly = Counter((d // 7, w) for _, t, d in LINES for w in (t or "").split())
    want = {}
    for (week, word), n in weekly.items():
        before = sum(c for (k, w), c in weekly.items() if k < week and w == word)
        total, total_before = sum(c for (k, _), c in weekly.items() if k == week), sum(c for (k, _), c in weekly.items() if k < week)
        if n * total_before > before * total:
            share = (n + before) / (total + total_before)
            score = n * math.log(n / (total * share)) + (before * math.log(before / (total_before * share)) if before else 0)
            want[(START + timedelta(weeks=week)).date(), word] = (n, before, pytest.approx(2 * score))
    got = {(r.week, r.word): (r.n, r.n_before, r.score) for r in rising_words(lines).collect()}
    assert want and got == want
