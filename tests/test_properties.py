"""Seeded random inputs checked against brute-force Python versions of each result."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from linework.operators import graph, matrix, pairs, text
from linework.operators.eigen import dominant_eigenvector
from linework.sources import parse_friend_lists, parse_matrix_rows


@pytest.fixture(params=[None, 3], ids=["default-blocks", "tiny-blocks"])
def block_size(request, monkeypatch):
    """Run each test as is and with groups split into tiny blocks (every group a hub)."""
    if request.param:
        monkeypatch.setattr(pairs, "DEFAULT_BLOCK_SIZE", request.param)
    return request.param


def random_friend_lines(rng, n_people=25, max_friends=12):
    people = [str(p) for p in range(n_people)] + ["Ana", "ana", "x_1"]
    out = []
    for _ in range(n_people + 10):
        person = rng.choice(people)
        friends = [rng.choice(people) for _ in range(rng.randint(0, max_friends))]
        out.append(f"{person}:{','.join(friends)}")
    return out


def friend_frame(spark, lines):
    raw = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, line string")
    return graph.friend_edges(parse_friend_lists(raw).valid)


def brute_edges(lines):
    return [(line.split(":")[0], f) for line in lines for f in line.split(":")[1].split(",") if f]


def test_common_friends_matches_positional_pairs(spark, block_size):
    rng = random.Random(7)
    lines = random_friend_lines(rng)
    followers = defaultdict(list)
    for person, friend in brute_edges(lines):
        followers[friend].append(person)
    want = defaultdict(list)
    for friend, persons in followers.items():
        for a, b in itertools.combinations(sorted(persons), 2):
            want[(a, b)].append(friend)
    want = {k: sorted(v) for k, v in want.items()}
    got = {(r.person_a, r.person_b): r.friends
           for r in graph.common_friends(friend_frame(spark, lines)).collect()}
    assert got == want


def test_distinct_common_friends_is_set_intersection(spark, block_size):
    rng = random.Random(11)
    lines = random_friend_lines(rng)
    lists = defaultdict(set)
    for person, friend in brute_edges(lines):
        lists[person].add(friend)
    want = {}
    for a, b in itertools.combinations(sorted(lists), 2):
        shared = lists[a] & lists[b]
        if shared:
            want[(a, b)] = sorted(shared)
    e = friend_frame(spark, lines)
    got = {(r.person_a, r.person_b): r.friends for r in graph.common_friends_distinct(e).collect()}
    assert got == want
    counts = {(r.person_a, r.person_b): r.n for r in graph.common_friend_counts(e).collect()}
    assert counts == {k: len(v) for k, v in want.items()}


def test_recommendations_and_mutual_pairs(spark):
    rng = random.Random(5)
    lines = random_friend_lines(rng, n_people=15, max_friends=6)
    lists = defaultdict(set)
    for person, friend in brute_edges(lines):
        lists[person].add(friend)
    e = friend_frame(spark, lines)
    want = []
    for p in lists:
        scored = [(-len(lists[p] & lists[c]), c) for c in lists
                  if c != p and c not in lists[p] and lists[p] & lists[c]]
        for rank, (neg, c) in enumerate(sorted(scored)[:10], 1):
            want.append((p, c, -neg, rank))
    got = [tuple(r) for r in graph.friend_recommendations(e).collect()]
    assert sorted(got) == sorted(want)
    mutual = {(a, b) for a in lists for b in lists[a] if a < b and a in lists.get(b, ())}
    assert {tuple(r) for r in graph.mutual_friendships(e).collect()} == mutual


def test_follower_pairs_expand_long_lists(spark, block_size):
    rng = random.Random(3)
    rows = [(i, f"f{i}", [rng.choice("abcdefgh") for _ in range(rng.randint(0, 30))]) for i in range(20)]
    df = spark.createDataFrame(rows, "line_id long, friend string, persons array<string>")
    got = Counter(tuple(r) for r in graph.follower_pairs(df).collect())
    want = Counter((i, a, b, f) for i, f, ps in rows for a, b in itertools.combinations(sorted(ps), 2))
    assert got == want


def test_word_cooccurrence(spark, block_size):
    rng = random.Random(9)
    vocab = ["a", "b", "c", "d", "e", "f", "g", "A", "é"]
    texts = [" ".join(rng.choice(vocab) for _ in range(rng.randint(0, 12))) for _ in range(30)]
    df = spark.createDataFrame(list(enumerate(texts)), "line_id long, line string")
    want = Counter(p for t in texts for p in itertools.combinations(sorted(set(t.split())), 2))
    got = {(r.word_a, r.word_b): r.n_lines for r in text.word_cooccurrence(df).collect()}
    assert got == dict(want)


def random_cells(rng, rows, cols, n):
    return [(str(rng.randint(1, rows)), str(rng.randint(1, cols)), rng.randint(-9, 9)) for _ in range(n)]


def dense(cells, rows, cols):
    m = np.zeros((rows + 1, cols + 1), dtype=np.int64)
    for i, j, v in cells:
        m[int(i), int(j)] += v
    return m


def test_multiply_matches_numpy(spark, block_size):
    rng = random.Random(1)
    a, b = random_cells(rng, 8, 6, 40), random_cells(rng, 6, 5, 25)
    da = spark.createDataFrame(a, "i string, j string, v long")
    db = spark.createDataFrame(b, "i string, j string, v long")
    ma, mb = dense(a, 8, 6), dense(b, 6, 5)
    expect = ma @ mb
    rows_a, cols_b = {i for i, _, _ in a}, {j for _, j, _ in b}
    got = {(r.i, r.j): r.v for r in matrix.multiply(da, db).collect()}
    assert got == {(i, j): int(expect[int(i), int(j)]) for i in rows_a for j in cols_b}
    sparse = {(r.i, r.j): r.v for r in matrix.multiply(da, db, dense=False).collect()}
    assert all(got[k] == v for k, v in sparse.items())
    assert all(v == 0 for k, v in got.items() if k not in sparse)
    # (AB)^T = B^T A^T
    bt_at = {(r.i, r.j): r.v for r in matrix.multiply(matrix.transpose(db), matrix.transpose(da)).collect()}
    assert bt_at == {(j, i): v for (i, j), v in got.items()}
    cross = {(r.j, r.l): r.v for r in matrix.cross_product(da).collect()}
    gram = ma.T @ ma
    support = defaultdict(set)
    for i, j, _ in a:
        support[i].add(j)
    pairs_seen = {(j, l) for cols in support.values() for j in cols for l in cols}
    assert cross == {(j, l): int(gram[int(j), int(l)]) for j, l in pairs_seen}


@pytest.mark.parametrize("gap", [0.5, 0.02])
def test_lanczos_matches_numpy(spark, gap):
    rng = np.random.default_rng(4)
    n = 30
    q, _ = np.linalg.qr(rng.normal(size=(n, n)))
    values = np.concatenate([[1.0, 1.0 - gap], rng.uniform(-0.9 + gap, 0.9 - gap, n - 2)]) * 1000
    m = (q * values) @ q.T
    m = (m + m.T) / 2
    rows = [(str(j), str(l), float(m[j, l])) for j in range(n) for l in range(n)]
    g = spark.createDataFrame(rows, "j string, l string, v double")
    got = {r.j: (r.x, r["lambda"]) for r in dominant_eigenvector(g).collect()}
    w, v = np.linalg.eigh(m)
    top = v[:, -1] * np.sign(v[np.argmax(np.abs(v[:, -1])), -1])
    assert max(abs(got[str(j)][0] - top[j]) for j in range(n)) < 1e-6
    assert abs(got["0"][1] - w[-1]) <= 1e-6 * abs(w[-1])


def test_fallback_paths_give_the_same_results(spark, monkeypatch):
    """Force the shuffle joins used beyond each broadcast limit, and the split of long rows."""
    from linework.operators import latest

    monkeypatch.setattr(matrix, "BROADCAST_CELLS_LIMIT", 0)
    monkeypatch.setattr(pairs, "HUB_BROADCAST_LIMIT", 0)
    monkeypatch.setattr(pairs, "DEFAULT_BLOCK_SIZE", 3)
    monkeypatch.setattr(pairs, "GROUP_BLOCK_ROWS", 2)
    monkeypatch.setattr(latest, "REPEATED_KEYS_BROADCAST_LIMIT", 0)
    rng = random.Random(12)
    a, b = random_cells(rng, 6, 5, 30), random_cells(rng, 5, 4, 20)
    da = spark.createDataFrame(a, "i string, j string, v long")
    db = spark.createDataFrame(b, "i string, j string, v long")
    expect = dense(a, 6, 5) @ dense(b, 5, 4)
    rows_a, cols_b = {i for i, _, _ in a}, {j for _, j, _ in b}
    got = {(r.i, r.j): r.v for r in matrix.multiply(da, db).collect()}
    assert got == {(i, j): int(expect[int(i), int(j)]) for i in rows_a for j in cols_b}
    monkeypatch.setattr(matrix, "BROADCAST_CELLS_LIMIT", 10**9)
    assert {(r.i, r.j): r.v for r in matrix.multiply(da, db).collect()} == got
    lines = random_friend_lines(rng)
    followers = defaultdict(list)
    for person, friend in brute_edges(lines):
        followers[friend].append(person)
    want = Counter()
    for friend, persons in followers.items():
        for x, y in itertools.combinations(sorted(persons), 2):
            want[(x, y, friend)] += 1
    got_pairs = Counter(tuple(r) for r in graph.edge_pairs(friend_frame(spark, lines)).collect())
    assert got_pairs == want
    rows = [(1, "a", 1), (2, "a", 2), (3, "b", 5), (4, "c", 1), (5, "c", 1)]
    df = spark.createDataFrame(rows, "id long, k string, t long")
    kept = sorted(tuple(r) for r in latest.latest_per_key(df, ["k"], ["t", "id"]).collect())
    assert kept == [(2, "a", 2), (3, "b", 5), (5, "c", 1)]
