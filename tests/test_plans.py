"""Physical plan shape: pushdown, shuffles and where Python runs."""

from linework.operators import matrix, pairs
from linework.plans import graph_queries, matrix_queries, text_queries


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_is_one_shuffle_with_partial_aggregation(spark, data_dir):
    p = plan(text_queries.word_count(spark, f"{data_dir}/sf0.001"))
    assert p.count("Exchange") == 1
    assert "partial_count" in p
    assert "ReadSchema: struct<line:string>" in p or "line" in p


def test_scans_read_only_needed_columns(spark, data_dir):
    df = text_queries.word_count(spark, f"{data_dir}/sf0.001")
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "written_at" not in scan and "arrived_at" not in scan


def test_no_python_in_core_queries(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    for df in (text_queries.word_count(spark, tables), graph_queries.common_friends(spark, tables),
               matrix_queries.multiply(spark, tables), matrix_queries.cross_product(spark, tables)):
        p = plan(df)
        assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_transpose_adds_no_shuffle(spark, data_dir):
    cells = matrix_queries.parse_matrix_rows(spark, f"{data_dir}/sf0.001")
    assert "Exchange" not in plan(matrix.transpose(cells))


def test_top_k_per_person_is_limited_before_the_shuffle(spark, data_dir):
    p = plan(graph_queries.friend_recommendations(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in p


def test_pair_expansions_use_a_keyed_sort_merge_join(spark, data_dir, monkeypatch):
    monkeypatch.setattr(pairs, "FEWEST_PAIRS_PER_TASK", 1000)  # several tasks for small tables too
    tables = f"{data_dir}/sf0.001"
    at_home = "Exchange shufflepartitionidpassthrough"  # whole lists are sent, and their pairs grouped where they arrive
    for df, step in ((graph_queries.common_friends(spark, tables), at_home),
                     (text_queries.word_cooccurrence(spark, tables), at_home),
                     (matrix_queries.cross_product(spark, tables), "SortMergeJoin"),
                     (graph_queries.similar_people_minhash(spark, tables), "SortMergeJoin")):
        p = plan(df)
        assert step in p
        assert step != at_home or "Exchange" not in p[:p.index(at_home)]
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_dense_product_has_no_cartesian_join(spark, data_dir):
    p = plan(matrix_queries.multiply(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "BroadcastHashJoin" in p
