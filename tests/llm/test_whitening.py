"""Whitened embeddings against numpy's eigenvectors, and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from ordermill.llm import whitening

SCHEMA = "vec_id long, vector array<float>, component int, x string"


def _rows(points):
    return [(i, p if p is None else [None if v is None else float(v) for v in p], 7, "clash") for i, p in enumerate(points)]


def test_whitened_values_equal_numpy(spark):
    rng = np.random.default_rng(3)
    points = (rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12)) * 0.2).astype(np.float32)
    points[:, 11] = points[:, 0]  # one direction has no variance
    points[50:60] = points[0]
    odd = [None, [float("nan")] * 12, [None] * 12, [float("inf")] + [0] * 11, [], [1.0, 2.0], [1.0, 2.0]]
    got = whitening.whiten(spark.createDataFrame(_rows([*points, *odd]), SCHEMA).repartition(5)).toPandas()
    x = np.floor(1024 * points.astype(np.float64)).astype(np.int64) + 100_000
    spread = np.cov(x.T, bias=True)
    values, vectors = np.linalg.eigh(spread)
    assert len(got) == 400 * 8 and (got.n == 400).all() and (got.identity_error < 1e-9).all()
    for component, own in got.sort_values("vec_id").groupby("component"):
        expected = (x - x.mean(axis=0)) @ vectors[:, -component] / np.sqrt(values[-component])
        sign = np.sign(expected @ own.whitened)
        assert own.vec_id.tolist() == list(range(400)) and np.allclose(sign * own.whitened, expected, atol=1e-8)
        assert np.allclose(own.explained, values[-component] / np.trace(spread), rtol=1e-10)
        assert own.deviation.tolist() == ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


@pytest.mark.parametrize("points, rows", [([], 0), ([None], 0), ([[1, 2]], 0), ([[1, 2]] * 3, 0), ([[1, 2], [1, 3]], 2), ([[1e30, 0], [-1e30, 0], [0, 1]], 3)])
def test_few_equal_and_huge_vectors(spark, points, rows):
    got = whitening.whiten(spark.createDataFrame(_rows(points), SCHEMA)).collect()
    assert len(got) == rows and all(abs(r.whitened) < 2 and r.identity_error < 1e-4 for r in got)
    assert all(r.deviation is None for r in got if len(points) == 3 and r.vec_id < 2)


def test_factor_gives_the_matrix_back():
    base = np.random.default_rng(1).standard_normal((7, 4))
    factor = whitening.pivoted_cholesky(base @ base.T)
    values, vectors = whitening.jacobi_columns(factor)
    assert factor.shape == (7, 4) and np.allclose(factor @ factor.T, base @ base.T)
    assert np.allclose(vectors.T @ vectors, np.eye(4)) and np.allclose((vectors * values) @ vectors.T, base @ base.T)
