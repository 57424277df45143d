"""Whitening against numpy's own eigenvectors, on vectors made up for the test."""

import numpy as np
import pytest

from starmart.llm.whitening import principal_components, whiten

SCHEMA = "id int, v array<double>, x string, n string, whitened string"


def vectors(spark, rows):
    return spark.createDataFrame([(k, v, "x", "n", "w") for k, v in enumerate(rows)], SCHEMA)


@pytest.mark.parametrize("n", [1, 2, 7, 40])
def test_components_equal_eigenvectors(n):
    rows = np.random.default_rng(n).standard_normal((5 * n, n)) * np.arange(1, n + 1)
    covariance = rows.T @ rows
    values, directions = principal_components(covariance, 5)
    want, axes = np.linalg.eigh(covariance)
    assert np.allclose(values, want[::-1][:5], rtol=1e-12)
    assert np.allclose(np.abs((directions * axes[:, ::-1][:, :5]).sum(axis=0)), 1, atol=1e-12)


@pytest.mark.parametrize("matrix", [np.eye(4), np.zeros((3, 3)), np.diag([2.0, 1, 3]), np.diag([1.0, 1, 2, 2, 5]), np.ones((4, 4))])
def test_equal_and_zero_eigenvalues(matrix):
    values, directions = principal_components(matrix)
    assert np.allclose(directions * values @ directions.T, matrix) and np.allclose(directions.T @ directions, np.eye(len(matrix)))


def test_whitened_vectors_equal_numpy(spark):
    pick = np.random.default_rng(3)
    good = (pick.standard_normal((90, 6)) @ pick.standard_normal((6, 6))).tolist()
    odd = [None, [1.0, None] + [1.0] * 4, [float("nan")] * 6, [float("inf")] * 6, [1e300] * 6, [], [1.0, 2.0]]
    found = {r.id: r for r in whiten(vectors(spark, good + good[:30] + odd), "id", "v", components=4).collect()}
    assert set(found) == {*range(120), 125, 126}
    assert found[125].whitened is None and found[126].whitened is None  # of another length
    x = np.floor(64 * np.array(good)).astype(np.int64) + 1_000_000
    x, n = np.vstack([x, x[:30]]), len(np.unique(x, axis=0))
    total = np.unique(x, axis=0).sum(axis=0)
    centred = np.unique(x, axis=0) - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = (x - total / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([found[k].whitened for k in range(120)])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert [found[k].deviation for k in range(120)] == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert found[0].n == n and found[0].identity_error < 1e-9
    assert np.allclose(found[0].explained, values[::-1][:4] / values.sum())


def test_vectors_without_variance_or_rows(spark):
    same = whiten(vectors(spark, [[1.0, 2.0]] * 3), "id", "v").collect()
    assert [(r.whitened, r.deviation, r.n) for r in same] == [([], 0, 1)] * 3
    flat = whiten(vectors(spark, [[1.0, float(k)] for k in range(5)]), "id", "v").collect()
    assert all(len(r.whitened) == 1 and r.explained == [1.0] for r in flat)
    assert whiten(vectors(spark, []), "id", "v").count() == 0
    assert {tuple(r.whitened) for r in whiten(vectors(spark, [[], []]), "id", "v").collect()} == {()}
