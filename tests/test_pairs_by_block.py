"""Pairs are grouped where they are made: results equal plain computation, and only whole lists are shuffled."""

from collections import defaultdict
from itertools import combinations

import pytest

from linework.operators import graph, pairs, text

# Lists of people with repeats, and names that hold the '-' between the names of a pair.
LISTS = {"f": ["a", "a-b", "a", "a!", "b"], "g": ["a-b", "a", "é", "b-", ""], "h": ["b", "a!", "a-b-c", "a-"], "i": ["x"], "j": []}


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(pairs, "FEWEST_PAIRS_PER_TASK", 3)
    monkeypatch.setattr(graph, "NAMES_PER_BLOCK", 2)


def followers(spark):
    return spark.createDataFrame(list(LISTS.items()), "friend string, persons array<string>")


def edges(spark):
    return spark.createDataFrame([(f, p) for f, ps in LISTS.items() for p in ps], "friend string, person string")


def shared():
    found = defaultdict(list)
    for friend, persons in LISTS.items():
        for pair in combinations(sorted(persons), 2):
            found[pair].append(friend)
    return found


def exchanges(df):
    """Shuffles in the plan of ``df``."""
    return df.select("*")._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_common_friends(spark):
    found = graph.common_friends(edges(spark))
    assert {(r.person_a, r.person_b): r.friends for r in found.collect()} == shared()
    assert exchanges(found) == 2


def test_common_friends_distinct(spark):
    found = graph.common_friends_distinct(edges(spark))
    assert {(r.person_a, r.person_b): r.friends for r in found.collect()} == {
        pair: sorted(set(friends)) for pair, friends in shared().items() if pair[0] != pair[1]}
    assert exchanges(found) == 2


def test_common_friend_counts(spark):
    found = graph.common_friend_counts(edges(spark))
    assert {(r.person_a, r.person_b): r.n for r in found.collect()} == {
        pair: len(set(friends)) for pair, friends in shared().items() if pair[0] != pair[1]}
    assert exchanges(found) == 2


def test_recommendations(spark):
    links = [("f", p) for p in "abcd"] + [("g", p) for p in "abc"] + [("b", "a"), ("b", "a"), ("a", "d")]
    found = graph.friend_recommendations(spark.createDataFrame(links, "friend string, person string"))
    assert {(r.person, r["rank"]): (r.candidate, r.n_common) for r in found.collect()} == {
        ("a", 1): ("c", 2), ("a", 2): ("d", 1), ("b", 1): ("a", 2), ("b", 2): ("c", 2), ("b", 3): ("d", 1),
        ("c", 1): ("a", 2), ("c", 2): ("b", 2), ("c", 3): ("d", 1), ("d", 1): ("b", 1), ("d", 2): ("c", 1)}
    assert exchanges(found) == 2


def test_words_of_a_line(spark):
    found = text.word_cooccurrence(spark.createDataFrame([("b a c a",), ("c b",), ("d",), (None,)], "line string"))
    assert {(r.word_a, r.word_b): r.n_lines for r in found.collect()} == {("a", "b"): 1, ("a", "c"): 1, ("b", "c"): 2}
    assert exchanges(found) == 1
