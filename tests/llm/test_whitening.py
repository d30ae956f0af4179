"""Whitening against a dense eigenvalue solver and exact Python integers."""

import math

import numpy as np
import pytest

from cellarstar.llm import whitening


@pytest.mark.parametrize("size,rank", [(1, 1), (6, 6), (33, 33), (12, 5)])
def test_factor_and_rotation_give_eigenvalues(size, rank):
    rng = np.random.default_rng(size)
    a = rng.normal(size=(size, rank)) * np.exp(rng.normal(size=rank))
    factor = whitening.pivoted_cholesky(a @ a.T)
    assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, a @ a.T)
    turned = whitening.orthogonal_columns(factor)
    products = turned.T @ turned
    assert np.allclose(products, np.diag(np.diag(products)), atol=1e-12 * products.max())
    assert np.allclose(np.diag(products)[:rank], np.linalg.eigvalsh(a @ a.T)[::-1][:rank])


def table(spark, vectors):
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    # Columns with the names of the operator's own results.
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").selectExpr("*", "1 AS vector", "2 AS component")


def test_rows_equal_a_dense_solver(spark):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(300, 12)) * np.linspace(0.1, 1, 12)).astype(np.float32)
    good[7] = good[8]
    odd = [None, [], [None] + [0.5] * 11, [math.nan] * 12, [math.inf] + [0.0] * 11, [0.5] * 3]
    embeddings = table(spark, [v.tolist() for v in good] + odd)
    model = whitening.fit(embeddings)
    x = np.floor(good.astype(float) * 1024).astype(int) + 100_000
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    values, components = values[::-1], components[:, ::-1]
    expected = (x - x.mean(axis=0)) @ components[:, :8] / np.sqrt(values[:8])
    got = whitening.whiten(embeddings, model).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in got] == [(i, c) for i in range(300) for c in range(1, 9)]
    found = np.array([r.whitened for r in got]).reshape(300, 8)
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose([r.explained for r in got[:8]], values[:8] / values.sum())
    sums = [sum(c) for c in zip(*x.tolist())]
    assert [int(r.deviation) for r in got[::8]] == [sum((300 * a - s) ** 2 for a, s in zip(v, sums)) for v in x.tolist()]
    assert whitening.identity_error(embeddings, model) < 1e-9


def test_deviations_are_exact_beyond_64_bits():
    x = np.array([[2 ** 52, 5], [-3, 2 ** 40], [7, 7]])
    centre = whitening.Centre(3, [sum(c) for c in zip(*x.tolist())])
    assert centre.deviations(x) == [sum((3 * a - s) ** 2 for a, s in zip(v, centre.sums)) for v in x.tolist()]


def test_vectors_without_variance_give_no_rows(spark):
    for vectors in ([], [None], [[0.5, 0.25]], [[0.5, 0.25]] * 4):
        embeddings = table(spark, vectors)
        assert whitening.whiten(embeddings, whitening.fit(embeddings)).count() == 0
    line = table(spark, [[0.1 * i, 0.0] for i in range(5)])
    assert [r.component for r in whitening.whiten(line, whitening.fit(line)).select("component").distinct().collect()] == [1]
