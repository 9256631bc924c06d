"""Whitening against numpy's eigenvectors, and exact sums against Python integers."""

import math

import numpy as np
import pytest

from linework.llm.whitening import fit_whitening, orthogonal_columns, triangular_factor, whitened_table

SCHEMA = "vec_id long, embedding array<float>, whitened int, x string, deviation int"


def store(spark, folder, rows):
    spark.createDataFrame([(i, v, 0, "", 0) for i, v in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_table_equals_numpy(spark, tmp_path):
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(2000, 24)) @ rng.normal(size=(24, 24)) * 0.1 + 0.3).astype(np.float32)
    x[:, 5] = 0.25  # a constant component
    rows = list(enumerate(x.tolist())) + [(9001, None), (9002, []), (9003, [None] * 24), (9004, [math.nan] * 24),
                                          (9005, [-math.inf] * 24), (9006, x[0].tolist()), (9006, x[0].tolist())]
    got = whitened_table(spark, store(spark, tmp_path, rows)).toPandas()

    steps = np.floor(np.r_[x, x[:1], x[:1]].astype(float) * 1024).astype(int) + 100_000
    n, sums = len(steps), steps.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(steps.T, bias=True))
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    want = (steps - sums / n) @ vectors / np.sqrt(values)
    assert len(got) == 8 * n and set(got.n) == {n}
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    deviation = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in steps]
    for component, rows_of in got[got.vec_id < 2000].sort_values("vec_id").groupby("component"):
        w = want[:2000, component - 1]
        sign = np.sign(w[0] * rows_of.whitened.iloc[0])
        np.testing.assert_allclose(rows_of.whitened * sign, w, atol=1e-8)
        np.testing.assert_allclose(rows_of.explained, values[component - 1] / np.var(steps, axis=0).sum(), rtol=1e-10)
        assert rows_of.deviation.tolist() == deviation[:2000]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 1.0])], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]])
def test_without_variance_there_is_no_direction(spark, tmp_path, rows):
    assert whitened_table(spark, store(spark, tmp_path, rows)).collect() == []


def test_few_vectors_have_few_directions(spark, tmp_path):
    got = whitened_table(spark, store(spark, tmp_path, [(1, [0.0, 0.0, 1.0]), (2, [0.0, 1.0, 1.0]), (3, [0.0, 0.5, 1.0])])).collect()
    assert [(r.vec_id, r.component) for r in got if r.component > 1] == []
    assert sorted(round(abs(r.whitened), 6) for r in got) == [0, round(1.5 ** 0.5, 6), round(1.5 ** 0.5, 6)]


def test_unequal_vectors_are_an_error(spark):
    rows = spark.createDataFrame([([1, 2],), ([1, 2, 3],)], "x array<long>").coalesce(1)
    with pytest.raises(Exception, match="components"):
        fit_whitening(rows, "x")


@pytest.mark.parametrize("size, rank", [(1, 1), (5, 5), (12, 7), (9, 1)])
def test_factor_and_rotation(size, rank):
    rng = np.random.default_rng(size)
    half = rng.normal(size=(size, rank)) * 10.0 ** rng.integers(-2, 3, rank)
    scatter = half @ half.T
    factor = triangular_factor(scatter)
    assert factor.shape == (size, rank)
    np.testing.assert_allclose(factor @ factor.T, scatter, atol=1e-9 * scatter.max())
    rotated = orthogonal_columns(factor)
    lengths = (rotated ** 2).sum(axis=0)
    np.testing.assert_allclose(lengths, np.linalg.eigvalsh(scatter)[::-1][:rank], rtol=1e-6, atol=1e-9 * lengths[0])
    unit = rotated / np.sqrt(lengths)
    np.testing.assert_allclose(unit.T @ unit, np.eye(rank), atol=1e-10)
