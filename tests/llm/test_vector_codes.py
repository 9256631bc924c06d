"""Vector codes against plain clustering of every part with every entry."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from linework.llm.vector_codes import BLOCK, compress_vectors, hilbert_order, shortlists, vector_code_table

SCHEMA = "vec_id long, embedding array<float>, label int, code string, row int"


def plain_codes(rows):
    """Codes, errors and codebooks of ``(vec_id, embedding, label)`` by comparing all distances."""
    kept = [r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])]
    x = np.floor(np.array([r[1] for r in kept], np.float32).astype(float) * 256).astype(int)
    parts = x.reshape(len(x), 16, -1).transpose(1, 0, 2)
    first = sorted(range(len(kept)), key=lambda i: kept[i][0])[:64]
    books = parts[:, first].copy()

    def assign():
        distances = ((parts[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        return distances.argmin(axis=2), distances.min(axis=2)

    for _ in range(2):
        best, _ = assign()
        for p, e in np.ndindex(books.shape[:2]):
            own = parts[p][best[p] == e]
            if len(own):
                books[p, e] = own.sum(axis=0) // len(own)
    best, distance = assign()
    codes = ["".join(f"{c:02x}" for c in column) for column in best.T]
    return [(r[0], code, int(error)) for r, code, error in zip(kept, codes, distance.sum(axis=0))], books


def random_rows(n, dims, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(7, dims))
    x = (centres[rng.integers(7, size=n)] + rng.normal(size=(n, dims)) * rng.choice([0.02, 0.4], size=(n, 1))).astype(np.float32)
    return [(i, v.tolist(), None if i % 9 == 0 else i % 3) for i, v in enumerate(x)]


ODD = [(900_001, None, 1), (900_002, [], 1), (900_003, [None] + [0.0] * 63, 1), (900_004, [float("nan")] * 64, 1),
       (900_005, [float("inf")] * 64, None), (900_006, [0.0] * 64, None), (900_007, [0.0] * 64, 2)]


@pytest.mark.parametrize("n, dims, odd", [(3000, 64, ODD), (40, 64, []), (700, 16, []), (1, 32, [])])
def test_codes_equal_plain_clustering(spark, tmp_path, n, dims, odd):
    rows = random_rows(n, dims, n) + odd
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    got = vector_code_table(spark, str(tmp_path)).collect()
    want, books = plain_codes(rows)
    assert sorted((r.vec_id, r.code, r.error) for r in got) == sorted(want)
    labels = {r[0]: r[2] for r in rows}
    sums = Counter()
    for vec_id, _, error in want:
        sums[labels[vec_id]] += error
    assert all(r.label_error == sums[labels[r.vec_id]] for r in got)
    text = ",".join(str(v) for v in books.ravel())
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(text.encode()).hexdigest()}


def test_no_usable_vector(spark):
    codes, _ = compress_vectors(spark.createDataFrame([(1, None, 1, "", 0)], SCHEMA))
    assert codes.columns == ["vec_id", "label", "code", "error"]
    assert codes.collect() == []


def test_unequal_vectors_are_an_error(spark):
    rows = [(1, [0.0] * 16, 1, "", 0), (2, [0.0] * 32, 1, "", 0)]
    with pytest.raises(Exception, match="components"):
        compress_vectors(spark.createDataFrame(rows, SCHEMA).coalesce(1))[0].collect()


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    steps = np.abs(np.diff(grid[hilbert_order(grid)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_shortlists_hold_every_nearest_entry():
    rng = np.random.default_rng(5)
    points, entries = rng.integers(-50, 50, (BLOCK, 4)), rng.integers(-50, 50, (64, 4))
    listed = shortlists(points.min(axis=0)[None], points.max(axis=0)[None], entries)[0]
    best = ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
    assert listed[best].all()
