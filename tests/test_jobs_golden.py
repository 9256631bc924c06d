"""File-to-file jobs on small inputs written by the tests, compared line by line."""

from pathlib import Path

import pytest

from linework.plans import jobs


def write_files(folder: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines))
    return str(folder)


def read_output(folder: Path) -> list[str]:
    """All lines of the part files, in file-name order (the writers' global order)."""
    out = []
    for part in sorted(folder.glob("part-*")):
        out.extend(part.read_text().split("\n")[:-1])
    return out


def test_word_count_job(spark, tmp_path):
    src = write_files(tmp_path / "in", {
        "1.txt": ["word hello", "nice", "new hello", "what"],
        "nested/2.txt": ["new hello", "I love", "great", "nice nice", "nice nice", "great love"],
    })
    jobs.word_count_job(spark, src, str(tmp_path / "out"))
    assert read_output(tmp_path / "out") == [
        "I\t1", "great\t2", "hello\t3", "love\t2", "new\t2", "nice\t5", "what\t1", "word\t1"]


def test_pair_friends_job(spark, tmp_path):
    src = write_files(tmp_path / "in", {"followers.txt": ["0\t1", "1\t0,2", "2\t1,0"]})
    jobs.pair_friends_job(spark, src, str(tmp_path / "out"))
    assert read_output(tmp_path / "out") == ["0-1\t2 ", "0-2\t1 "]


def test_pair_friends_job_counts_every_combination(spark, tmp_path):
    src = write_files(tmp_path / "in", {"f.txt": ["A\tI,K,C,B,G,F,H,O,D,", "B\tA,F,J,E,"]})
    jobs.pair_friends_job(spark, src, str(tmp_path / "out"))
    lines = read_output(tmp_path / "out")
    assert sum(len(line.split("\t")[1].split()) for line in lines) == 36 + 6


def test_common_friends_job_end_to_end(spark, tmp_path):
    src = write_files(tmp_path / "in", {"friends.txt": ["A:B,C,D", "B:A,C", "C:A,B,D", "D:A", "E:B,C"]})
    out, followers = tmp_path / "out", tmp_path / "followers"
    jobs.common_friends_job(spark, src, str(out), str(followers))
    assert read_output(followers) == ["A\tB,C,D,", "B\tA,C,E,", "C\tA,B,E,", "D\tA,C,"]
    assert read_output(out) == ["A-B\tC ", "A-C\tB D ", "A-E\tB C ", "B-C\tA ", "B-D\tA ",
                                "B-E\tC ", "C-D\tA ", "C-E\tB "]


def test_follower_lists_job_trailing_comma_and_repeats(spark, tmp_path):
    src = write_files(tmp_path / "in", {"f.txt": ["A:B,C,D,F,E,O", "J:B", "E:B", "F:B", "A:B"]})
    jobs.follower_lists_job(spark, src, str(tmp_path / "out"))
    lines = read_output(tmp_path / "out")
    assert lines[0] == "B\tA,A,E,F,J,"
    assert len(lines) == 6


MATRIX_A = ["1\t1_0,2_3,3_-1,4_2", "2\t1_1,2_3,3_5,4_-2", "3\t1_0,2_1,3_4,4_-1", "4\t1_-2,2_2,3_-1,4_1"]
MATRIX_B = ["1\t1_0,2_3,3_-1,4_2,5_-3", "2\t1_1,2_3,3_5,4_-2,5_-1", "3\t1_0,2_1,3_4,4_-1,5_2",
            "4\t1_-2,2_2,3_-1,4_1,5_2"]
B_T = ["1\t1_0,2_1,3_0,4_-2", "2\t1_3,2_3,3_1,4_2", "3\t1_-1,2_5,3_4,4_-1", "4\t1_2,2_-2,3_-1,4_1",
       "5\t1_-3,2_-1,3_2,4_2"]
A_B = ["1\t1_-1,2_12,3_9,4_-3,5_-1", "2\t1_7,2_13,3_36,4_-11,5_0", "3\t1_3,2_5,3_22,4_-7,5_5",
       "4\t1_0,2_1,3_7,4_-6,5_4"]


def test_transpose_and_product_jobs(spark, tmp_path):
    a = write_files(tmp_path / "a", {"matrix1.txt": MATRIX_A})
    b = write_files(tmp_path / "b", {"matrix2.txt": MATRIX_B})
    jobs.transpose_matrix_job(spark, b, str(tmp_path / "bt"))
    assert read_output(tmp_path / "bt") == B_T
    jobs.multiply_transposed_job(spark, a, str(tmp_path / "bt"), str(tmp_path / "ab"))
    assert read_output(tmp_path / "ab") == A_B
    jobs.matrix_product_job(spark, a, b, str(tmp_path / "ab2"), str(tmp_path / "bt2"))
    assert read_output(tmp_path / "ab2") == A_B
    assert read_output(tmp_path / "bt2") == B_T


def test_product_is_exact_beyond_32_bits(spark, tmp_path):
    a = write_files(tmp_path / "a", {"m.txt": ["1\t1_65536"]})
    b = write_files(tmp_path / "b", {"m.txt": ["1\t1_32768"]})
    jobs.matrix_product_job(spark, a, b, str(tmp_path / "ab"), str(tmp_path / "bt"))
    assert read_output(tmp_path / "ab") == ["1\t1_2147483648"]


def test_quarantine_is_written(spark, tmp_path):
    src = write_files(tmp_path / "in", {"f.txt": ["A:B", "no colon here", "", "C:"]})
    jobs.follower_lists_job(spark, src, str(tmp_path / "out"))
    rejected = spark.read.parquet(str(tmp_path / "out_quarantine")).collect()
    assert [(r.reason, r.line) for r in rejected] == [("no_colon", "no colon here")]
    assert read_output(tmp_path / "out") == ["B\tA,"]


def test_named_readers_and_writers_round_trip(spark, tmp_path):
    from linework.sources import formats

    src = write_files(tmp_path / "m", {"a/m.txt": MATRIX_A[:2], "b/m.txt": MATRIX_A[2:]})
    cells = formats.read_matrix(spark, src).valid.select("i", "j", "v")
    formats.write_matrix(cells, str(tmp_path / "out"))
    assert read_output(tmp_path / "out") == MATRIX_A
    friends = formats.read_friend_lists(spark, write_files(tmp_path / "f", {"f.txt": ["A:B,C", "B:C"]}))
    from linework.operators.graph import collect_followers, common_friends, friend_edges

    edges = friend_edges(friends.valid)
    formats.write_follower_lists(collect_followers(edges), str(tmp_path / "fl"))
    assert read_output(tmp_path / "fl") == ["B\tA,", "C\tA,B,"]
    back = formats.read_follower_lists(spark, str(tmp_path / "fl")).valid
    assert sorted((r.friend, r.persons) for r in back.collect()) == [("B", ["A"]), ("C", ["A", "B"])]
    formats.write_common_friends(common_friends(edges), str(tmp_path / "cf"))
    assert read_output(tmp_path / "cf") == ["A-B\tC "]


def test_read_lines_scans_nested_folders_and_strips_one_cr(spark, tmp_path):
    from linework.sources import read_lines

    (tmp_path / "in" / "deep" / "er").mkdir(parents=True)
    (tmp_path / "in" / "top.txt").write_bytes(b"a b\r\n\r\n  \n")
    (tmp_path / "in" / "deep" / "er" / "x.log").write_bytes(b"one\rtwo\r\r\nlast")
    got = sorted((r.path.rsplit("/", 1)[-1], r.line) for r in read_lines(spark, str(tmp_path / "in")).collect())
    assert got == [("top.txt", ""), ("top.txt", "  "), ("top.txt", "a b"),
                   ("x.log", "last"), ("x.log", "one\rtwo\r")]


def test_pair_lines_with_dashes_are_written_as_is_in_pair_text_order(spark, tmp_path):
    from linework.sources import formats

    rows = [("a", "b-c", ["Y"]), ("a-b", "c", ["X", "X"]), ("10", "2", ["Z"])]
    common = spark.createDataFrame(rows, "person_a string, person_b string, friends array<string>")
    formats.write_common_friends(common, str(tmp_path / "out"))
    # Equal pair texts are ordered by the whole line.
    assert read_output(tmp_path / "out") == ["10-2\tZ ", "a-b-c\tX X ", "a-b-c\tY "]
