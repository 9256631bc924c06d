"""Change feeds, export comparison and row recommendations over rows made by hand or by plain Python."""

import random
from collections import Counter, defaultdict

from linework.operators.graph import latest_lists, link_differences, list_changes
from linework.operators.matrix import multiply, row_recommendations
from linework.operators.pairs import join_in_grid

LISTS = "line_id long, person string, friends array<string>, arrived_at timestamp"


def test_changes_of_lists_follow_arrival(spark):
    lines = [(4, "p", ["a", "b", "a"], 1), (2, "p", ["b", "c"], 2), (3, "p", ["c", "b", "b"], 2), (9, "p", [], 3), (1, "p", ["b"], 4),
             (5, "q", [], 1), (6, "q", ["q"], 1)]
    table = spark.createDataFrame([(i, p, f, at) for i, p, f, at in lines], LISTS.replace("timestamp", "int"))
    table = table.selectExpr("line_id", "person", "friends", "timestamp_seconds(arrived_at) arrived_at")
    got = sorted((r.line_id, r.change, r.friend) for r in list_changes(table).collect())
    assert got == [(1, "added", "b"), (2, "added", "c"), (2, "removed", "a"), (4, "added", "a"), (4, "added", "b"),
                   (6, "added", "q"), (9, "removed", "b"), (9, "removed", "c")]


def test_changes_end_in_the_latest_lists(spark):
    rng = random.Random(6)
    lines = [(i, f"p{rng.randrange(8)}", rng.choices("abcdef", k=rng.randrange(5)), rng.randrange(20)) for i in range(200)]
    table = spark.createDataFrame(lines, LISTS.replace("timestamp", "int")).selectExpr(
        "line_id", "person", "friends", "timestamp_seconds(arrived_at) arrived_at")
    history = defaultdict(list)
    for r in sorted(list_changes(table).collect(), key=lambda r: (r.arrived_at, r.line_id)):
        history[r.person, r.friend].append(r.change)
    assert all(c == ("added", "removed")[i % 2] for changes in history.values() for i, c in enumerate(changes))
    now = {(r.person, friend) for r in latest_lists(table).collect() for friend in r.friends}
    assert {pair for pair, changes in history.items() if changes[-1] == "added"} == now


def test_links_of_one_table_only(spark):
    one = spark.createDataFrame([("f", "a"), ("f", "a"), ("f", "b"), ("only", "x")], "friend string, person string")
    other = spark.createDataFrame([("f", "a"), ("f", "A"), ("f", "A"), ("g", "b ")], "friend string, person string")
    got = Counter(tuple(r) for r in link_differences(one, other, ("one", "other")).collect())
    assert got == Counter([("f", "b", "other"), ("only", "x", "other"), ("f", "A", "one"), ("g", "b ", "one")])


def random_cells(seed, rows, columns, n):
    rng = random.Random(seed)
    return [(str(rng.randrange(rows)), str(int(columns * rng.random() ** 3)), rng.randrange(-4, 5)) for _ in range(n)]


def product(a, b):
    """The sparse product of two lists of cells."""
    rows = defaultdict(list)
    for k, j, y in b:
        rows[k].append((j, y))
    found = defaultdict(int)
    for i, k, x in a:
        for j, y in rows[k]:
            found[i, j] += x * y
    return found


def test_row_recommendations(spark, monkeypatch):
    monkeypatch.setattr("linework.operators.matrix.BROADCAST_CELLS_LIMIT", 500)
    monkeypatch.setattr("linework.operators.matrix.SCORED_CELLS", 300)  # several blocks of columns
    monkeypatch.setattr("linework.operators.matrix.join_in_grid", None)  # would shuffle the whole product
    cells = random_cells(7, 30, 40, 200) + [("alone", "x", 3), ("zero", "39", 0)]
    together = [(k, j, v) for (k, j), v in product([(j, i, v) for i, j, v in cells], cells).items()]
    own, want = {(i, j) for i, j, _ in cells}, defaultdict(list)
    for (i, j), score in product(cells, together).items():
        if (i, j) not in own:
            want[i].append((-score, j))
    want = {(i, rank): (j, -score) for i, found in want.items() for rank, (score, j) in enumerate(sorted(found)[:10], 1)}
    got = row_recommendations(spark.createDataFrame(cells, "i string, j string, v long")).collect()
    assert {(r.i, r["rank"]): (r.j, r.score) for r in got} == want
    assert "alone" not in {r.i for r in got}


def test_a_heavy_label_is_spread_over_many_tasks(spark, monkeypatch):
    # Two thirds of the cells of both factors have the label 0.
    left = [(str(i), "0", i) for i in range(400)] + random_cells(8, 50, 20, 200)
    right = [("0", str(j), j) for j in range(300)] + [(j, i, v) for i, j, v in random_cells(9, 50, 20, 150)]
    tables = [spark.createDataFrame(cells, "i string, j string, v long") for cells in (left, right)]
    monkeypatch.setattr("linework.operators.matrix.BROADCAST_CELLS_LIMIT", 0)
    monkeypatch.setattr("linework.operators.pairs.DEFAULT_BLOCK_SIZE", 32)
    assert {(r.i, r.j): r.v for r in multiply(*tables, dense=False).collect()} == product(left, right)
    monkeypatch.setattr("linework.operators.pairs.PAIRS_PER_TASK", 4_000)
    joined = join_in_grid(tables[0].toDF("i", "k", "x"), tables[1].toDF("k", "j", "y"), "k", "i", "j")
    per_task = [r["count"] for r in joined.selectExpr("spark_partition_id() task").groupBy("task").count().collect()]
    assert sum(per_task) > 120_000 and max(per_task) < sum(per_task) / 5
