"""Islands, triangles and influence scores against plain Python over small friend graphs."""

import random
from itertools import combinations

import numpy as np
import pytest

from linework.operators import circles
from linework.operators.graph import friend_edges
from linework.operators.page_rank import page_rank


def table(spark, lists):
    return spark.createDataFrame([(i, p, f) for i, (p, f) in enumerate(lists)], "line_id long, person string, friends array<string>")


def random_lists(seed, people=60):
    rng = random.Random(seed)
    lists = [(f"p{i}", [f"p{rng.randrange(people)}" for _ in range(rng.randrange(6))]) for i in range(people)]
    # A hub whom everybody lists, people cut off from the rest, repeated and mutual links.
    lists = [(p, [*f, "hub"]) for p, f in lists] + [("alone", []), ("self", ["self"]), ("x", ["y"]), ("y", ["x", "x"])]
    return lists + lists[:5]


def undirected(lists):
    return {frozenset((p, f)) for p, friends in lists for f in friends if f != p}


def test_islands(spark):
    lists = random_lists(1)
    got = circles.friend_components(friend_edges(table(spark, lists)), circles.everyone(table(spark, lists)))
    rest = {p for p, f in lists} | {x for _, f in lists for x in f}
    island = rest - {"alone", "self", "x", "y"}
    want = {p: (min(island), len(island)) for p in island}
    want |= {"alone": ("alone", 1), "self": ("self", 1), "x": ("x", 2), "y": ("x", 2)}
    assert {r.id: (r.component, r.n_members) for r in got.collect()} == want


@pytest.mark.parametrize("seed", [2, 3])
def test_triangles(spark, seed):
    lists = random_lists(seed)
    links = undirected(lists)
    near = {}
    for a, b in map(tuple, links):
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    want = {}
    for p, friends in near.items():
        n, found = len(friends), sum(frozenset(pair) in links for pair in combinations(friends, 2))
        want[p] = (n, found, None if n == 1 else found / (n * (n - 1) / 2))
    got = circles.friend_triangles(friend_edges(table(spark, lists)))
    assert {r.id: (r.n_links, r.n_triangles, r.cohesion) for r in got.collect()} == want


def exact_scores(lists):
    ids = sorted({p for p, _ in lists} | {x for _, f in lists for x in f})
    place, n = {p: i for i, p in enumerate(ids)}, len(ids)
    spread = np.zeros((n, n))
    for p, f in {(p, x) for p, f in lists for x in f}:
        spread[place[f], place[p]] = 1
    total = spread.sum(axis=0)
    spread = np.where(total > 0, spread / np.maximum(total, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * spread, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("lists", [random_lists(4), [("a", ["b"]), ("b", [])], [("a", ["a"])], [("a", []), ("b", [])]])
def test_scores_equal_the_direct_solution(spark, monkeypatch, lists):
    monkeypatch.setattr("linework.operators.page_rank.LIST_PART", 3)  # most lists lie in several parts
    want = exact_scores(lists)
    got = {r.id: r.score for r in page_rank(friend_edges(table(spark, lists)), circles.everyone(table(spark, lists))).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[p] - want[p]) <= 0.001 * want[p] for p in want)


def test_steps_send_numbers_instead_of_ids(spark, monkeypatch):
    kept, frame = [], type(spark.range(1))
    plain = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self: kept.append(self.schema.simpleString()) or plain(self))
    lists = table(spark, random_lists(5))
    page_rank(friend_edges(lists), circles.everyone(lists))
    assert kept and not any("string" in schema for schema in kept)


def test_no_lists(spark):
    none = table(spark, [])
    for found in (circles.friend_components(friend_edges(none), circles.everyone(none)), circles.friend_triangles(friend_edges(none)),
                  page_rank(friend_edges(none), circles.everyone(none))):
        assert found.collect() == []
