"""Whitening against NumPy's eigenvectors and exact sums."""

from __future__ import annotations

import math

import numpy as np

from loanlens.llm import whitening

SCHEMA = "vec_id bigint, embedding array<double>, n string"


def made_vectors(n=400, width=6, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, width)) * [0.5, 0.3, 0.2, 0.1, 0.05, 0.02][:width]
    rows = [(k, v.tolist(), "old") for k, v in enumerate(x)]
    return rows + [(n + k, rows[0][1], "old") for k in range(100)] + [(-1, None, "old"), (-2, [], "old"), (-3, [math.nan] * width, "old"),
                                                                      (-4, [None] * width, "old"), (-5, [math.inf] * width, "old")]


def test_whitened_vectors_equal_numpys(spark):
    rows = made_vectors()
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(4), 4)
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    found = {(r.vec_id, r.component): r for r in got.collect()}
    x = {k: np.floor(256 * np.array(v)).astype(int) for k, v, _ in rows if k >= 0}
    fit = np.unique(list(x.values()), axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * len(x) and len(fit) == 400
    for c in range(1, 5):
        want = np.array([(x[k] - fit.mean(0)) @ vectors[:, -c] / math.sqrt(values[-c]) for k in x])
        have = np.array([found[k, c].whitened for k in x])
        assert np.allclose(have * np.sign(have[0]), want * np.sign(want[0]), atol=1e-10)
        assert math.isclose(found[0, c].explained, values[-c] / values.sum(), rel_tol=1e-12)
    one = found[5, 1]
    assert one.n == 400 and one.deviation == sum((400 * int(a) - int(s)) ** 2 for a, s in zip(x[5], fit.sum(0)))
    assert one.identity_error < 1e-10


def test_directions_without_variance_have_no_component(spark):
    flat = [(k, [k / 256, 2 * k / 256, 0.5], "old") for k in range(9)]
    rows = whitening.whiten(spark.createDataFrame(flat, SCHEMA)).collect()
    assert {r.component for r in rows} == {1} and len(rows) == 9 and rows[0].explained == 1
    assert whitening.whiten(spark.createDataFrame([flat[1]] * 3, SCHEMA)).collect() == []
    assert whitening.whiten(spark.createDataFrame([(1, None, "old")], SCHEMA)).collect() == []


def test_equal_eigenvalues_get_perpendicular_components(spark):
    corners = [(k, [float(a), float(b), float(c)], "old") for k, (a, b, c) in enumerate(np.ndindex(2, 2, 2))]
    got = whitening.whiten(spark.createDataFrame(corners, SCHEMA))
    assert got.count() == 24 and got.first().identity_error < 1e-12


def test_characteristic_polynomial_is_exact(spark):
    rng = np.random.default_rng(2)
    a = rng.integers(-10**6, 10**6, (7, 5)).astype(object)
    m = a.T @ a
    # Faddeev and LeVerrier's recurrence, in Python integers.
    want, b = [1], np.eye(5, dtype=object) * 1
    for k in range(1, 6):
        b = m @ b
        want.append(-int(np.trace(b)) // k)
        b = b + want[-1] * np.eye(5, dtype=object)
    assert whitening.characteristic(spark, m) == want[::-1]


def test_roots_are_counted_and_found():
    # (x - 2)^2 (x - 5) (x - 1000)
    polynomial = np.poly1d([2, 2, 5, 1000], r=True).c.astype(int).tolist()[::-1]
    assert [whitening.roots_above(polynomial, a) for a in (0, 1, 2, 4, 5, 999, 1000)] == [4, 4, 2, 2, 1, 1, 0]
    roots, shift = whitening.largest_roots(polynomial, 4)
    assert [round(r / 2**shift, 12) for r in roots] == [1000, 5, 2, 2]
