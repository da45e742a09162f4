from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from relayform.llm import whitening

VECTORS = "vec_id long, embedding array<float>"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v]) for i, v in enumerate(vectors)], VECTORS)


def reference(x, most):
    """Whitened rows by numpy's own eigenvectors."""
    x = np.floor(64 * np.asarray(x, np.float32).astype(float))
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:most], axes[:, ::-1][:, :most]
    return centred @ axes / np.sqrt(values), values / np.trace(centred.T @ centred / len(x)), ((len(x) * centred.round(9)) ** 2).sum(axis=1)


@pytest.mark.parametrize(("n", "dims", "most"), [(300, 12, 32), (200, 40, 32), (50, 3, 2)])
def test_equals_numpy(spark, n, dims, most):
    rng = np.random.default_rng(dims)
    x = rng.normal(size=(n, dims)) * np.linspace(1, 3, dims) + 5
    rows = whitening.whiten(table(spark, x).withColumn("n", F.lit("mine")), most).orderBy("vec_id", "component").collect()
    k = min(most, dims)
    got = np.array([r.whitened for r in rows]).reshape(n, k)
    white, explained, deviation = reference(x, most)
    assert np.allclose(got * np.sign((got * white).sum(axis=0)), white, atol=1e-8)
    assert np.allclose([r.explained for r in rows[:k]], explained)
    assert np.allclose([r.deviation for r in rows[::k]], deviation, rtol=1e-9)
    assert max(r.identity_error for r in rows) < 1e-9 and {r.n for r in rows} == {n}


def test_polynomial_is_exact(spark):
    """Against the Faddeev-LeVerrier recurrence in fractions."""
    rng = np.random.default_rng(1)
    x = rng.integers(-(10**9), 10**9, (5, 7)).astype(object)
    m = x.T @ x  # of rank 5: two roots are 0
    d, work, expected = len(m), np.zeros((7, 7), object), [Fraction(1)]
    for k in range(1, d + 1):
        work = m @ work + expected[-1] * np.eye(d, dtype=int).astype(object)
        expected.append(-Fraction(int((m @ work).trace())) / k)
    assert whitening.characteristic_polynomial(spark, m) == expected[::-1]


def test_repeated_roots_and_low_rank(spark):
    corners = [[s * 2 if i == j else 0 for i in range(4)] + [1] for j in range(4) for s in (1, -1)]
    rows = whitening.whiten(table(spark, corners)).collect()
    assert {r.component for r in rows} == {1, 2, 3, 4}  # equal variances; the fifth dimension has none
    assert max(r.identity_error for r in rows) < 1e-12 and {round(r.explained, 12) for r in rows} == {0.25}
    assert whitening.whiten(table(spark, [[1, 2], [1, 2]])).count() == 0


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1, None], [nan, 1], [inf, 1], [1, 2, 3], [0, 0], [1, 0], [1, 0], [0, 3]]
    rows = whitening.whiten(table(spark, odd)).collect()
    assert sorted(r.vec_id for r in rows) == sorted([6, 7, 8, 9] * 2) and {r.n for r in rows} == {4}
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [None, [None]])).count() == 0
    large = whitening.whiten(table(spark, [[1e9, 0], [-1e9, 1], [3e8, 5]])).collect()
    assert max(r.identity_error for r in large) < 1e-6 and len(large) == 6
