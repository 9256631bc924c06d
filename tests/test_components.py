"""Connected components against a union-find over random graphs."""

import random

from pyspark.sql import functions as F

from linework.operators.components import connected_components, contraction_steps


def smallest_reachable(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def test_matches_union_find(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 130)]
    edges += [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(7, 7), (200, 200)]
    got = connected_components(spark.createDataFrame([*edges, (None, 5)], "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == smallest_reachable(edges)
    assert got.count() == len(smallest_reachable(edges))


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_a_long_shuffled_chain_takes_few_steps(spark):
    n = 100_000
    ids = list(range(n))
    random.Random(4).shuffle(ids)
    chain = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    assert len(contraction_steps(chain)) < 30
    assert connected_components(chain).select(F.count("*"), F.max("component")).first()[:] == (n, 0)


def test_a_star_and_tables_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr("linework.operators.components.BROADCAST_ROWS", 0)
    edges = [(5, i) for i in range(6, 3000)] + [(3500, 3501), (3501, 3502)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == smallest_reachable(edges)
