"""Archives and token files: round trips with ranges and blocks that cut through records."""

import hashlib
import random

import numpy as np
import pytest

from linework.llm.files import byte_ranges, list_files
from linework.llm.token_counts import count_tokens
from linework.llm.warc import read_archives, write_archives


@pytest.mark.parametrize("range_bytes", [97, 5000, 1 << 20])
def test_archives_round_trip(spark, tmp_path, range_bytes):
    rng = random.Random(4)
    shared = "x é" * 900
    pages = [(1, "http://a.example/1", shared), (2, None, None), (3, "a b\r\nc", shared), (9, "u", shared),
             (4, "u", "short"), (5, "u", "short"), (6, "u", "\x1f\x8b\x08WARC/1.1 " * 200)]
    pages += [(i, "u", "".join(chr(rng.randrange(32, 0x600)) for _ in range(rng.randrange(4000)))) for i in range(10, 60)]
    files = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = {r.record_id[10:-1]: r for r in read_archives(files, range_bytes).collect()}
    assert len(found) == len(pages) == read_archives(files, range_bytes).count()
    for page_id, _, html in pages:
        r, payload = found[str(page_id)], (html or "").encode()
        revisit = html == shared and page_id != 9
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:9>") if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.payload == (None if revisit else payload)


def test_damaged_archive_loses_only_the_damaged_record(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"page {i} " * 50) for i in range(20)], "page_id long, url string, html string")
    path = write_archives(pages.coalesce(1), str(tmp_path / "w")).first().path
    with open(path, "r+b") as file:  # the damage is made up for this test
        file.seek(40)
        file.write(b"\0" * 20)
    assert read_archives(list_files(spark, str(tmp_path / "w"))).count() == 19


def test_token_counts_over_block_borders(spark, tmp_path):
    rng = np.random.default_rng(5)
    expected = {}
    for name, end in (("a", True), ("b", False), ("c", True)):
        lengths = [*rng.integers(1, 60, 40), 1, 1, 500]
        ids = np.concatenate([np.r_[rng.integers(1, 9, n - 1), 0] for n in lengths])
        (tmp_path / name).write_bytes(ids[:len(ids) if end else -1].astype("<u2").tobytes())
        lengths[-1] -= not end
        expected |= {(name, i): n for i, n in enumerate(lengths)}
    (tmp_path / "empty").write_bytes(b"")
    counts = count_tokens(list_files(spark, str(tmp_path)), 0, block_bytes=64).collect()
    assert {(r.path[-1], r.position): r.n_tokens for r in counts} == expected
    assert len(counts) == len(expected)


def test_ranges_are_read_by_many_tasks(spark):
    files = spark.createDataFrame([("a", 1000), ("b", 0), ("c", 5)], "path string, length long")
    ranges = byte_ranges(files, 10)
    assert ranges.count() == 101
    assert ranges.selectExpr("spark_partition_id() task").distinct().count() > 3
