"""Incremental maintenance: result tables, streams and refreshes equal full recomputation."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from linework.sources import parse_friend_lists
from linework.streaming import word_count as sw
from linework.streaming import word_history


def rows(df):
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


def friend_lines(spark, entries):
    t0 = dt.datetime(2026, 1, 1)
    data = [(i + 1, "f.txt", line, t0 + dt.timedelta(days=day)) for i, (line, day) in enumerate(entries)]
    return spark.createDataFrame(data, "line_id long, path string, line string, arrived_at timestamp")


ENTRIES = [("A:B,C,D", 0), ("B:A,C", 0), ("C:A,B,D", 1), ("D:A", 1), ("E:B,C", 2),
           ("A:C,E", 3), ("D:", 3), ("F:A,B", 4), ("bad line", 4), ("C:A,B,D,D", 5)]


def test_word_count_batches_are_added_once(spark, tmp_path):
    data = [(1, "a b a", 1), (2, "b c", 1), (3, "c", 2), (4, None, 3), (5, "a", 4)]
    lines = spark.createDataFrame(data, "line_id long, line string, batch_id long")
    table = str(tmp_path / "counts")
    sw.merge_word_count_batches(lines.filter("batch_id = 1"), table)
    assert rows(sw.current_word_counts(spark, table)) == Counter([("a", 2), ("b", 2), ("c", 1)])
    for again in ("true", "batch_id = 2", "true"):
        sw.merge_word_count_batches(lines.filter(again), table)
        assert rows(sw.current_word_counts(spark, table)) == Counter([("a", 3), ("b", 2), ("c", 2)])
    assert sw.word_count_table(spark, table).batches() == [1, 2, 3, 4]  # batch 3 has no token


def summed(counts):
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def test_history_is_compacted_to_months(spark, tmp_path):
    table = str(tmp_path / "history")
    days = {dt.date(2026, 1, 30): "a b a", dt.date(2026, 1, 31): None, dt.date(2026, 2, 1): "b c", dt.date(2026, 4, 2): "a"}

    def merge(found):
        data = [(day, word) for day, word in found.items()]
        word_history.merge_days(spark.createDataFrame(data, "day date, line string"), table, "day")

    def months():
        return {(str(r.month)[:7], r.word): (r.n_added, r.n_total) for r in word_history.months(spark, table).collect()}

    merge(dict(list(days.items())[:2]))
    assert months() == {("2026-01", "a"): (2, 2), ("2026-01", "b"): (1, 1)}
    merge(dict(list(days.items())[2:]))
    want = {("2026-01", "a"): (2, 2), ("2026-01", "b"): (1, 1), ("2026-02", "b"): (1, 2), ("2026-02", "c"): (1, 1),
            ("2026-04", "a"): (1, 3)}
    assert months() == want
    for _ in range(2):
        word_history.compact(spark, table)
        assert months() == want
    merge(days)
    assert months() == want
    assert rows(word_history.totals(spark, table)) == Counter([("a", 3), ("b", 2), ("c", 1)])
    assert word_history.merged_days(spark, table) == sorted(days)
    # A day that comes again with other lines replaces its earlier counts, also after compaction.
    merge({dt.date(2026, 1, 30): "b d"})
    assert months() == {("2026-01", "b"): (1, 1), ("2026-01", "d"): (1, 1), ("2026-02", "b"): (1, 2), ("2026-02", "c"): (1, 1),
                        ("2026-04", "a"): (1, 1)}


def test_word_streams_are_current_after_every_batch(spark, tmp_path):
    hours = [dt.datetime(2026, 1, 1, h, 30) for h in range(3)]
    # The last batch is written late: its rows belong to the first hour.
    arrivals = [[("a b", hours[0]), ("a", hours[1])], [(None, hours[1])], [("c a", hours[2])], [("a c", hours[0])]]
    source, line_id = str(tmp_path / "in"), 0
    counts, by_hour = Counter(), Counter()
    for arrived in arrivals:
        data = [(line_id + i, "f", i, line, at, at) for i, (line, at) in enumerate(arrived)]
        line_id += len(data)
        spark.createDataFrame(data, sw.CORPUS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        for line, at in arrived:
            counts.update((line or "").split())
            by_hour.update((at.replace(minute=0), word) for word in (line or "").split())
        # Every call is a restart of the stream from its checkpoint.
        sw.start_word_count(spark, source, str(tmp_path / "wc"), str(tmp_path / "c1")).awaitTermination()
        sw.start_hourly_word_count(spark, source, str(tmp_path / "hours"), str(tmp_path / "c2")).awaitTermination()
        assert {r.word: r.n for r in sw.current_word_counts(spark, str(tmp_path / "wc")).collect()} == counts
        stored = sw.current_hourly_counts(spark, str(tmp_path / "hours")).collect()
        assert {(r.window_start, r.word): r.n for r in stored} == by_hour
