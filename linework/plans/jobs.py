"""File-to-file jobs: read line files, compute, write sorted line files.

Every job takes its input and output locations as parameters, checks that no output location
exists before doing any work (so a failed precondition leaves no output), quarantines
malformed input lines next to its output, and writes range-ordered part files whose
concatenation in name order is the sorted result. :func:`main` runs a job from the command
line with exit status 0 on success and 1 on failure.

Inputs are text folders by default (every file, nested folders included); ``input_format=
"parquet"`` reads a table of delivered lines with a ``line`` column instead.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import StorageLevel
from pyspark.sql import SparkSession

from linework.operators.format import (
    common_friend_lines,
    follower_lines,
    matrix_lines,
    word_count_lines,
)
from linework.operators.graph import (
    collect_followers,
    friend_edges,
    shared_friends_in_order,
)
from linework.operators.matrix import pack_rows, row_dot_products, transpose
from linework.operators.text import word_count
from linework.sources.lines import read_raw_lines
from linework.sources.parse import parse_follower_lists, parse_friend_lists, parse_matrix_rows
from linework.sources.text_files import assert_absent, write_sorted_lines


def quarantine_path(output: str) -> str:
    """Default location of the quarantined lines of a job writing to ``output``."""
    return output.rstrip("/") + "_quarantine"


def word_count_job(spark: SparkSession, input_path: str, output: str,
                   input_format: str = "text") -> None:
    """Count every token of every line; write ``word<TAB>n`` lines sorted by word."""
    assert_absent(spark, output)
    lines = read_raw_lines(spark, input_path, input_format)
    write_sorted_lines(word_count_lines(word_count(lines, "line")), output, "_key")


def follower_lists_job(spark: SparkSession, input_path: str, output: str,
                       quarantine: str | None = None, input_format: str = "text") -> None:
    """Invert friend lists: one ``friend<TAB>p1,p2,`` line per listed person, sorted."""
    quarantine = quarantine or quarantine_path(output)
    assert_absent(spark, output, quarantine)
    parsed = parse_friend_lists(read_raw_lines(spark, input_path, input_format))
    parsed.write_rejected(quarantine)
    index = collect_followers(friend_edges(parsed.valid))
    write_sorted_lines(follower_lines(index), output, "_key")


def pair_friends_job(spark: SparkSession, input_path: str, output: str,
                     quarantine: str | None = None, input_format: str = "text") -> None:
    """Pair the followers of each follower line; one ``a-b<TAB>f1 f2 `` line per pair."""
    quarantine = quarantine or quarantine_path(output)
    assert_absent(spark, output, quarantine)
    parsed = parse_follower_lists(read_raw_lines(spark, input_path, input_format))
    parsed.write_rejected(quarantine)
    common = shared_friends_in_order(parsed.valid)
    write_sorted_lines(common_friend_lines(common), output, "_key", ranges=True)


def common_friends_job(spark: SparkSession, input_path: str, output: str, followers_output: str,
                       quarantine: str | None = None, input_format: str = "text") -> None:
    """Both common-friend steps: write the follower lines, then the pair lines from them.

    The follower index is persisted (memory and disk, recomputed from lineage if an executor
    is lost) so the second step does not parse and group the input again.
    """
    quarantine = quarantine or quarantine_path(output)
    assert_absent(spark, output, followers_output, quarantine)
    parsed = parse_friend_lists(read_raw_lines(spark, input_path, input_format))
    parsed.write_rejected(quarantine)
    index = collect_followers(friend_edges(parsed.valid)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_sorted_lines(follower_lines(index), followers_output, "_key")
        common = shared_friends_in_order(index)
        write_sorted_lines(common_friend_lines(common), output, "_key", ranges=True)
    finally:
        index.unpersist()


def transpose_matrix_job(spark: SparkSession, input_path: str, output: str,
                         quarantine: str | None = None, input_format: str = "text") -> None:
    """Transpose a matrix file: one ``j<TAB>i_v,...`` line per column label, sorted."""
    quarantine = quarantine or quarantine_path(output)
    assert_absent(spark, output, quarantine)
    parsed = parse_matrix_rows(read_raw_lines(spark, input_path, input_format))
    parsed.write_rejected(quarantine)
    write_sorted_lines(matrix_lines(pack_rows(transpose(parsed.valid))), output, "_key")


def multiply_transposed_job(spark: SparkSession, left_path: str, right_transposed_path: str,
                            output: str, quarantine: str | None = None,
                            left_format: str = "text", right_format: str = "text") -> None:
    """Left rows times an already transposed right matrix; product rows sorted by label.

    The transposed right matrix is broadcast to every task when its size allows (see
    :func:`linework.operators.matrix.multiply`); every row of the product lists every column.
    """
    quarantine = quarantine or quarantine_path(output)
    assert_absent(spark, output, quarantine)
    left = parse_matrix_rows(read_raw_lines(spark, left_path, left_format))
    right_t = parse_matrix_rows(read_raw_lines(spark, right_transposed_path, right_format))
    left.write_rejected(f"{quarantine}/left")
    right_t.write_rejected(f"{quarantine}/right")
    product = row_dot_products(left.valid, right_t.valid)
    write_sorted_lines(matrix_lines(pack_rows(product)), output, "_key")


def matrix_product_job(spark: SparkSession, left_path: str, right_path: str, output: str,
                       transposed_output: str, quarantine: str | None = None,
                       left_format: str = "text", right_format: str = "text") -> None:
    """Both matrix steps: write the transposed right matrix, then the product rows.

    The product is computed from the parsed right matrix rather than from the written
    transpose, so labels holding ',' or '_' cannot change it.
    """
    quarantine = quarantine or quarantine_path(output)
    assert_absent(spark, output, transposed_output, quarantine)
    left = parse_matrix_rows(read_raw_lines(spark, left_path, left_format))
    right = parse_matrix_rows(read_raw_lines(spark, right_path, right_format))
    left.write_rejected(f"{quarantine}/left")
    right.write_rejected(f"{quarantine}/right")
    right_t = transpose(right.valid)
    write_sorted_lines(matrix_lines(pack_rows(right_t)), transposed_output, "_key")
    product = row_dot_products(left.valid, right_t)
    write_sorted_lines(matrix_lines(pack_rows(product)), output, "_key")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m linework.plans.jobs", description=__doc__)
    p.add_argument("--input-format", default="text", choices=["text", "parquet"])
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("word-count", "follower-lists", "pair-friends", "transpose-matrix"):
        s = sub.add_parser(name)
        s.add_argument("input")
        s.add_argument("output")
    s = sub.add_parser("common-friends")
    s.add_argument("input")
    s.add_argument("output")
    s.add_argument("followers_output")
    s = sub.add_parser("multiply-transposed")
    s.add_argument("left")
    s.add_argument("right_transposed")
    s.add_argument("output")
    s = sub.add_parser("matrix-product")
    s.add_argument("left")
    s.add_argument("right")
    s.add_argument("output")
    s.add_argument("transposed_output")
    return p


def run(spark: SparkSession, argv: list[str]) -> int:
    """Run one job from command-line arguments; 0 on success, 1 on failure."""
    args = _parser().parse_args(argv)
    fmt = args.input_format
    try:
        if args.job == "word-count":
            word_count_job(spark, args.input, args.output, fmt)
        elif args.job == "follower-lists":
            follower_lists_job(spark, args.input, args.output, input_format=fmt)
        elif args.job == "pair-friends":
            pair_friends_job(spark, args.input, args.output, input_format=fmt)
        elif args.job == "transpose-matrix":
            transpose_matrix_job(spark, args.input, args.output, input_format=fmt)
        elif args.job == "common-friends":
            common_friends_job(spark, args.input, args.output, args.followers_output,
                               input_format=fmt)
        elif args.job == "multiply-transposed":
            multiply_transposed_job(spark, args.left, args.right_transposed, args.output,
                                    left_format=fmt, right_format=fmt)
        elif args.job == "matrix-product":
            matrix_product_job(spark, args.left, args.right, args.output, args.transposed_output,
                               left_format=fmt, right_format=fmt)
    except Exception as exc:  # any failure is reported through the exit status
        print(f"{args.job} failed: {exc}", file=sys.stderr)
        return 1
    return 0


def main(argv: list[str] | None = None) -> int:
    from linework.session import build_session

    return run(build_session(), sys.argv[1:] if argv is None else argv)


if __name__ == "__main__":
    sys.exit(main())
