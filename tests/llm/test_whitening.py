"""Exact polynomials and eigenvectors against plain computations, and whitened vectors against numpy."""

import os
from fractions import Fraction

import numpy as np
import pytest

from riskloom.llm import exact_eigen, whitening


def characteristic(matrix):
    """Coefficients by the Faddeev-LeVerrier recursion in fractions."""
    side = len(matrix)
    a = np.array([[Fraction(int(x)) for x in row] for row in matrix], object).reshape(side, side)
    m, found = np.full((side, side), Fraction(0), object), [Fraction(1)]
    for k in range(1, side + 1):
        m = a @ m + found[-1] * np.array([[Fraction(int(i == j)) for j in range(side)] for i in range(side)], object)
        found.append(-sum((a @ m).diagonal()) / k)
    return [int(c) for c in reversed(found)]


def scatter(vectors):
    y = np.array(vectors, object)
    return (len(y) * (y.T @ y) - np.outer(y.sum(axis=0), y.sum(axis=0))).tolist()


@pytest.mark.parametrize("kind", ["random", "repeated roots", "low rank", "zero"])
def test_polynomial_and_components(kind):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-(10**6), 10**6, (40, 9))
    if kind == "repeated roots":
        vectors = np.concatenate([np.diag([5, 5, 5, 3, 3, 1, 1, 1, 1]), -np.diag([5, 5, 5, 3, 3, 1, 1, 1, 1])])
    if kind == "low rank":
        vectors = vectors[:, :3] @ rng.integers(-9, 9, (3, 9))
    matrix = scatter(vectors * (kind != "zero"))
    polynomial = exact_eigen.combine({p: exact_eigen.polynomial_modulo(matrix, p) for p in exact_eigen.primes_for(matrix)})
    assert polynomial == characteristic(matrix)
    values = exact_eigen.largest_roots(polynomial, 8)
    assert len(values) == {"low rank": 3, "zero": 0}.get(kind, 8)
    exact = np.array([v / 2**exact_eigen.PLACES for v in values])
    assert np.allclose(exact, np.linalg.eigvalsh(np.array(matrix, float))[::-1][: len(values)], rtol=1e-9)
    axes = exact_eigen.eigenvectors(matrix, values)
    assert np.allclose(axes @ axes.T, np.eye(len(values)), atol=1e-14)
    if values:
        assert np.abs(axes @ np.array(matrix, float) - exact[:, None] * axes).max() <= 1e-12 * exact[0]


def test_products_are_exact():
    numbers = np.floor(np.random.default_rng(1).uniform(-(2.0**40), 2.0**40, (9000, 3)))
    whole = numbers.astype(np.int64).astype(object)
    assert (whitening.exact_products(numbers) == whole.T @ whole).all()


def check(got, rows):
    """``got`` (the query's rows) against the same definition in numpy."""
    ids, x = [i for i, _ in rows], np.floor(np.array([v for _, v in rows]) * 1024).astype(np.int64) + 100000
    n, s = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True).reshape(x.shape[1], -1))
    assert len(got) == n * min(8, x.shape[1])
    assert max(r.identity_error for r in got) < 1e-9
    for k in range(min(8, x.shape[1])):
        part = {r.vec_id: r for r in got if r.component == k + 1}
        axis = axes[:, -1 - k]
        want = (x - s / n) @ axis / values[-1 - k] ** 0.5
        have = np.array([part[i].whitened for i in ids])
        assert np.allclose(have * np.sign(have @ want), want, atol=1e-6)
        assert [part[i].deviation for i in ids] == ((n * x - s) ** 2).sum(axis=1).tolist()
        assert np.allclose([part[i].explained for i in ids], values[-1 - k] / values.sum()) and {part[i].n for i in ids} == {n}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    table = spark.read.parquet(os.path.join(path, "embeddings.parquet")).collect()
    rows = [(r.vec_id, r.embedding) for r in table if r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding)]
    check(whitening.whitened_embeddings(spark, path).collect(), rows)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 1.0]), (2, [3.0, 1.0]), (3, [0.0, 1.0]), (3, [0.0, 1.0]), (4, None), (5, []), (6, [nan, 1.0]), (7, [1.0, -inf]), (8, [None, 1.0]), (9, [1.0]), (10, [2.0**31, 0.0])]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, embedding array<double>, n int")
    white, made = whitening.whiten(table)
    assert made["n"] == 4 and made["explained"] == [1.0] and made["identity_error"] < 1e-12
    got = sorted((r.vec_id, int(r.deviation), round(r.whitened[0] * 3**0.5, 9)) for r in white.collect())
    near, far = (3072**2, -1.0), (9 * 3072**2, 3.0)
    assert got == [(1, *near), (2, *far), (3, *near), (3, *near)]
    for none in (table.where("vec_id = 1"), table.where("false"), table.where("vec_id in (1, 3)")):
        white, made = whitening.whiten(none)
        assert white.count() == 0 and made["explained"] == []
