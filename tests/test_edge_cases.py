"""Parsing and semantic edge cases, on rows the tests build."""

from linework.operators import graph, matrix, text
from linework.sources import parse_follower_lists, parse_friend_lists, parse_matrix_rows
from linework.sources.lines import clean_lines


def lines(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_id long, line string")


def test_tokens_split_only_on_space_tab_lf_cr_ff(spark):
    df = lines(spark, ["  a\tA  a, ", "", "a\x0bb", "a\xa0b", "a\fa", None, "x\r", "　y"])
    got = {r.word: r.n for r in text.word_count(df).collect()}
    assert got == {"a": 3, "A": 1, "a,": 1, "a\x0bb": 1, "a\xa0b": 1, "x": 1, "　y": 1}


def test_tokenize_positions(spark):
    rows = text.tokenize(lines(spark, [" b  c\td ", None, "   "])).collect()
    assert [(r.line_id, r.pos, r.word) for r in rows] == [(1, 1, "b"), (1, 2, "c"), (1, 3, "d")]


def test_clean_lines_strips_one_cr(spark):
    rows = clean_lines(lines(spark, ["a\r", "b\r\r", " c ", None, ""])).collect()
    assert [r.line for r in rows] == ["a", "b\r", " c ", ""]


def test_friend_list_parsing(spark):
    parsed = parse_friend_lists(lines(spark, ["A:X,,Y,", "A: X:Y", "", "B", "C:", "D:E\r", " p :q"]))
    got = [(r.line_id, r.person, r.friends) for r in parsed.valid.collect()]
    assert got == [(1, "A", ["X", "Y"]), (2, "A", [" X"]), (5, "C", []), (6, "D", ["E"]),
                   (7, " p ", ["q"])]
    assert [(r.line_id, r.reason) for r in parsed.rejected.collect()] == [(4, "no_colon")]


def test_follower_list_parsing(spark):
    parsed = parse_follower_lists(lines(spark, ["x\t", "y\ta,,b,\tz", "no tab", "w\ta"]))
    got = [(r.friend, r.persons) for r in parsed.valid.collect()]
    assert got == [("x", []), ("y", ["a", "b"]), ("w", ["a"])]
    assert [r.reason for r in parsed.rejected.collect()] == ["no_tab"]


def test_matrix_parsing(spark):
    raw = lines(spark, ["1\t01_2,2_ -3 ,", "2\t1_1.5", "3\t1_2_3", "4 1_2", "5\t", "6\t1_+4\r",
                        "7\t1_99999999999999999999", "8\tx_1,y_2\textra"])
    parsed = parse_matrix_rows(raw)
    got = [(r.line_id, r.pos, r.i, r.j, r.v) for r in parsed.valid.collect()]
    assert got == [(1, 1, "1", "01", 2), (1, 2, "1", "2", -3), (6, 1, "6", "1", 4),
                   (8, 1, "8", "x", 1), (8, 2, "8", "y", 2)]
    reasons = {r.line_id: r.reason for r in parsed.rejected.collect()}
    assert reasons == {2: "bad_cell", 3: "bad_cell", 4: "no_tab", 7: "bad_cell"}


def edges(spark, friend_lines):
    return graph.friend_edges(parse_friend_lists(lines(spark, friend_lines)).valid)


def common(spark, friend_lines, distinct=False):
    fn = graph.common_friends_distinct if distinct else graph.common_friends
    return sorted((r.person_a, r.person_b, r.friends) for r in fn(edges(spark, friend_lines)).collect())


def test_repeated_edges_give_self_pairs_and_repeats(spark):
    assert common(spark, ["A:X,X", "B:X"]) == [("A", "A", ["X"]), ("A", "B", ["X", "X"])]
    assert common(spark, ["A:X,X", "B:X"], distinct=True) == [("A", "B", ["X"])]


def test_ids_sort_as_text(spark):
    assert common(spark, ["2:X", "10:X"]) == [("10", "2", ["X"])]


def test_delimiters_in_ids_do_not_merge_pairs(spark):
    assert common(spark, ["a-b:X", "c:X", "a:Y", "b-c:Y"]) == [("a", "b-c", ["Y"]), ("a-b", "c", ["X"])]


def test_graph_is_not_symmetric(spark):
    # Follower lines read as friend lists give a different answer than as follower lists.
    assert common(spark, ["0:1", "1:0,2", "2:1,0"]) == [("0", "2", ["1"]), ("1", "2", ["0"])]


def cells(spark, rows):
    return parse_matrix_rows(lines(spark, rows)).valid.select("i", "j", "v")


def product(spark, a, b, dense=True):
    return sorted(tuple(r) for r in matrix.multiply(cells(spark, a), cells(spark, b), dense).collect())


def test_dense_product_keeps_zero_cells(spark):
    a, b = ["1\t1_2", "2\t2_3"], ["1\t1_5", "2\t2_7"]
    assert product(spark, a, b) == [("1", "1", 10), ("1", "2", 0), ("2", "1", 0), ("2", "2", 21)]
    assert product(spark, a, b, dense=False) == [("1", "1", 10), ("2", "2", 21)]


def test_labels_match_as_text(spark):
    assert product(spark, ["1\t01_2"], ["1\t1_5"]) == [("1", "1", 0)]
    assert product(spark, ["1\t1_2"], ["11\t1_5"]) == [("1", "1", 0)]


def test_repeated_cells_and_split_rows_all_count(spark):
    assert product(spark, ["1\t1_2,1_3"], ["1\t1_5"]) == [("1", "1", 25)]
    assert product(spark, ["1\t1_2", "1\t1_3"], ["1\t1_5"]) == [("1", "1", 25)]


def test_transpose_of_opaque_values(spark):
    parsed = parse_matrix_rows(lines(spark, ["1\t1_1.5,2_x"]), value_type="string")
    got = sorted(tuple(r) for r in matrix.transpose(parsed.valid.select("i", "j", "v")).collect())
    assert got == [("1", "1", "1.5"), ("2", "1", "x")]


def test_line_quality_reasons(spark):
    from linework.operators.quality import line_quality_report

    corpus = lines(spark, ["a b", "   ", None, "\r", "x"])
    friends = lines(spark, ["A:B", "\r", "no colon", "C:"])
    followers = lines(spark, ["f\tp,", "", "no tab"])
    left = lines(spark, ["1\t1_2", "2 1_2", "3\t1_x", "\r", "4\t"])
    right = lines(spark, ["1\t1_2,2_3"])
    got = {(r.table_name, r.reason): r.n for r in
           line_quality_report(corpus, friends, followers, left, right).collect()}
    assert got == {
        ("corpus_lines", "valid"): 2, ("corpus_lines", "blank"): 2, ("corpus_lines", "null"): 1,
        ("friend_lists", "valid"): 2, ("friend_lists", "empty"): 1, ("friend_lists", "no_colon"): 1,
        ("follower_lists", "valid"): 1, ("follower_lists", "empty"): 1,
        ("follower_lists", "no_tab"): 1,
        ("matrix_rows", "valid"): 2, ("matrix_rows", "no_tab"): 1, ("matrix_rows", "bad_cell"): 1,
        ("matrix_rows", "empty"): 1, ("factor_rows", "valid"): 1,
    }
