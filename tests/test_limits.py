"""Results do not depend on block sizes: small blocks against plain computation."""

import numpy as np
import pytest

from linework.operators import matrix
from linework.operators.eigen import dominant_eigenvector
from linework.operators.pairs import pairs_within_groups
from linework.sources.parse import parse_matrix_rows


@pytest.mark.parametrize("block_size", [2, 1000])
def test_null_members_make_no_pairs(spark, block_size):
    rows = spark.createDataFrame([("g", x) for x in ["a", "b", "c", "d", "e", None]], "g string, m string")
    pairs = pairs_within_groups(rows, ["g"], "m", carry=["m"], block_size=block_size).collect()
    assert sorted((r.a_m, r.b_m) for r in pairs) == [(a, b) for a in "abcde" for b in "abcde" if a < b]


def test_dense_product_over_several_label_blocks(spark, monkeypatch):
    monkeypatch.setattr(matrix, "LABELS_PER_BLOCK", 3)
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-2, 3, shape) * rng.integers(0, 2, shape) for shape in ((7, 9), (9, 20)))
    a[3] = 0

    def cells(m, keep):
        return spark.createDataFrame([(str(i), str(j), int(v)) for (i, j), v in np.ndenumerate(m) if v or j == keep],
                                     "i string, j string, v long")

    got = {(int(r.i), int(r.j)): r.v for r in matrix.multiply(cells(a, 0), cells(b, 0)).collect()}
    labels = {j for (i, j), v in np.ndenumerate(b) if v or j == 0}
    assert got == {(i, j): (a @ b)[i, j] for i in range(7) for j in labels}


def test_eigenvector_after_restarts(spark):
    rng = np.random.default_rng(2)
    m = rng.random((12, 12))
    m = m @ m.T
    g = spark.createDataFrame([(str(i), str(j), float(v)) for (i, j), v in np.ndenumerate(m)], "j string, l string, v double")
    values, vectors = np.linalg.eigh(m)
    got = {int(r.j): r.x for r in dominant_eigenvector(g, basis_size=3).collect()}
    expected = vectors[:, -1] * np.sign(vectors[np.abs(vectors[:, -1]).argmax(), -1])
    assert np.allclose([got[i] for i in range(12)], expected, atol=1e-6)


def test_opaque_cells_hold_one_underscore(spark):
    lines = [("1", "r\t1_x y,2_"), ("2", "r\t5"), ("3", "r\t1_2_3"), ("4", "r\t1_5\r\r")]
    raw = spark.createDataFrame(lines, "line_id string, line string")
    parsed = parse_matrix_rows(raw, value_type="string")
    assert {r.line_id for r in parsed.rejected.collect()} == {"2", "3"}
    assert {r.line_id for r in parse_matrix_rows(raw).rejected.collect()} == {"1", "2", "3", "4"}
