"""Pipeline stages on odd rows: NULLs, repeated rows, ties, an empty table, and columns named like internal ones."""

from collections import Counter

import pytest

from linework.llm.exact_dedup import drop_exact_duplicates
from linework.llm.mixing import mix_documents
from linework.llm.ngram_join import drop_near_duplicates
from linework.llm.quality_rules import keep_good_documents

STAGES = [keep_good_documents, drop_exact_duplicates, drop_near_duplicates, mix_documents]
# Every column after the third only clashes with names that the stages might use inside.
EXTRA = ["quality_rules", "row", "copy", "count", "rate", "order", "length", "document", "key", "text_sha256", "gone_id", "_key", "_id", "_rate", "a.b"]
SCHEMA = "doc_id long, source string, text string, " + ", ".join(f"`{c}` string" for c in EXTRA)
GOOD = " ".join(f"word{i}" for i in range(40))
OTHER = " ".join(f"other{i}" for i in range(40))
ROWS = [(1, "s", GOOD), (1, "s", GOOD), (2, "s", GOOD + "  "), (3, None, OTHER), (4, "t", None), (5, "t", ""), (None, "t", "few words"),
        (6, None, OTHER + " end"), (None, None, None), (7, "s", "again " * 5000)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 1), (3, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def run(stage, spark, rows, tables):
    docs = spark.createDataFrame([(*r, *EXTRA) for r in rows], SCHEMA).repartition(3)
    result = stage(spark, docs, tables)
    assert result.columns == docs.columns
    found = [tuple(r) for r in result.collect()]
    assert all(r[3:] == tuple(EXTRA) for r in found)
    return Counter(r[:3] for r in found)


@pytest.mark.parametrize("stage", STAGES)
def test_an_empty_table_stays_empty(spark, tables, stage):
    assert not run(stage, spark, [], tables)


def test_good_documents_stay(spark, tables):
    assert run(keep_good_documents, spark, ROWS, tables) == Counter(r for r in ROWS if r[2] and r[2].startswith(("word", "other")))


def test_one_row_of_equal_texts_stays(spark, tables):
    # Of equal texts the longest stays, then the smallest id; NULL and empty texts are equal.
    assert run(drop_exact_duplicates, spark, ROWS, tables) == Counter([ROWS[2], ROWS[3], ROWS[5 - 1], *ROWS[6:8], ROWS[9]])


def test_one_row_of_similar_texts_stays(spark, tables):
    gone = [ROWS[2], ROWS[7]]
    assert run(drop_near_duplicates, spark, ROWS, tables) == Counter(r for r in ROWS if r not in gone)


def test_mixed_rows_are_copies(spark, tables):
    mixed = run(mix_documents, spark, ROWS * 20, tables)
    assert set(mixed) <= set(ROWS) and mixed == run(mix_documents, spark, ROWS * 20, tables)
    assert mixed[ROWS[0]] % 40 == 0  # repeated rows get equal counts
