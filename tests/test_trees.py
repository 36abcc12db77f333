"""Tree evaluation and Shapley attributions against brute force on small trees."""

from __future__ import annotations

import itertools
import math

import numpy as np

from loanlens.functions import trees
from loanlens.functions.trees import (
    ensemble_from_nodes,
    kernel_design,
    kernel_projection,
    kernel_shap,
)


def _random_ensemble(rng, n_features=4, n_trees=3, depth=3, arity=3):
    rows = []
    for t in range(n_trees):
        next_id = [0]

        def grow(level, cover):
            nid = next_id[0]
            next_id[0] += 1
            if level == depth or cover < 4:
                rows.append((t, nid, float(rng.normal()), cover, -1, -1, -1, [], -1))
                return nid
            f = int(rng.integers(n_features))
            lc = float(max(1, int(cover * rng.uniform(0.2, 0.8))))
            placeholder = len(rows)
            rows.append(None)
            left = grow(level + 1, lc)
            right = grow(level + 1, cover - lc)
            if f == n_features - 1:
                split = ([0.0, 2.0], arity)
            else:
                split = ([float(rng.normal())], -1)
            rows[placeholder] = (t, nid, 0.0, cover, left, right, f, split[0], split[1])
            return nid

        grow(0, 100.0)
    return ensemble_from_nodes(rows, [1.0] + [0.1] * (n_trees - 1), n_features)


def _cond_expectation(tree, x, subset, node=0):
    f = tree.feature[node]
    if f < 0:
        return tree.value[node]
    if f in subset:
        if tree.categorical[node]:
            left = tree.left_table[node, int(x[f])]
        else:
            left = x[f] <= tree.threshold[node]
        return _cond_expectation(tree, x, subset, tree.left[node] if left else tree.right[node])
    lc, rc = tree.cover[tree.left[node]], tree.cover[tree.right[node]]
    return (lc * _cond_expectation(tree, x, subset, tree.left[node])
            + rc * _cond_expectation(tree, x, subset, tree.right[node])) / (lc + rc)


def _brute_shap(ens, x):
    M = ens.n_features
    phi = np.zeros(M)

    def value(subset):
        return 2 * sum(w * _cond_expectation(t, x, subset) for t, w in zip(ens.trees, ens.weights))

    for i in range(M):
        others = [j for j in range(M) if j != i]
        for k in range(M):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(M - k - 1) / math.factorial(M)
                phi[i] += w * (value(set(s) | {i}) - value(set(s)))
    return phi


def _rows(rng, n, M):
    X = rng.normal(size=(n, M))
    X[:, M - 1] = rng.integers(0, 3, size=n)
    return X


def test_tree_shap_matches_brute_force():
    rng = np.random.default_rng(0)
    ens = _random_ensemble(rng)
    X = _rows(rng, 12, ens.n_features)
    got = ens.shap_log_odds(X)
    for r in range(X.shape[0]):
        np.testing.assert_allclose(got[r], _brute_shap(ens, X[r]), rtol=1e-9, atol=1e-12)


def test_long_paths_are_explained_alike(monkeypatch):
    ens, again = (_random_ensemble(np.random.default_rng(3), n_features=5, depth=5) for _ in range(2))
    X = _rows(np.random.default_rng(4), 40, 5)
    listed = ens.shap_log_odds(X)
    monkeypatch.setattr(trees, "LISTED", 2)
    np.testing.assert_allclose(again.shap_log_odds(X), listed, rtol=1e-9, atol=1e-12)


def test_leaf_shares_are_worked_out_once(monkeypatch):
    ens = _random_ensemble(np.random.default_rng(5))
    X = _rows(np.random.default_rng(6), 20, ens.n_features)
    first = ens.shap_log_odds(X)
    monkeypatch.setattr(trees, "leaf_shares", None)
    np.testing.assert_array_equal(ens.shap_log_odds(X), first)


def test_tree_shap_adds_up_to_log_odds():
    rng = np.random.default_rng(1)
    ens = _random_ensemble(rng, n_features=5, n_trees=6, depth=4)
    X = _rows(rng, 50, 5)
    total = ens.base_log_odds() + ens.shap_log_odds(X).sum(axis=1)
    np.testing.assert_allclose(total, 2 * ens.margin(X), rtol=1e-9, atol=1e-12)


def test_round_margins_end_at_full_margin():
    rng = np.random.default_rng(2)
    ens = _random_ensemble(rng)
    X = _rows(rng, 20, ens.n_features)
    np.testing.assert_allclose(ens.round_margins(X)[:, -1], ens.margin(X))
    np.testing.assert_allclose(ens.round_margins(X)[:, 0], ens.margin(X, 1))


def test_kernel_shap_exact_when_enumerated():
    rng = np.random.default_rng(3)
    M = 4
    coef = rng.normal(size=M)

    def predict(Z):
        return Z @ coef

    background = rng.normal(size=(10, M))
    x = rng.normal(size=M)
    design, weights = kernel_design(M, 200, 42)
    assert design.shape[0] == 2 ** M - 2
    base = float(predict(background).mean())
    phi, fx = kernel_shap(predict, x, background, design, kernel_projection(design, weights), base)
    np.testing.assert_allclose(phi, coef * (x - background.mean(axis=0)), rtol=1e-9, atol=1e-12)
    assert math.isclose(base + phi.sum(), fx, rel_tol=1e-12)


def test_kernel_shap_matches_exact_shapley_on_trees():
    rng = np.random.default_rng(4)
    ens = _random_ensemble(rng, n_features=4, n_trees=2, depth=3)
    background = _rows(rng, 8, 4)
    x = _rows(rng, 1, 4)[0]
    design, weights = kernel_design(4, 200, 1)

    def predict(Z):
        return ens.probability(Z)

    base = float(predict(background).mean())
    phi, fx = kernel_shap(predict, x, background, design, kernel_projection(design, weights), base)
    # Brute-force interventional Shapley values against the same background.
    M = 4
    want = np.zeros(M)

    def v(sub):
        Z = background.copy()
        Z[:, list(sub)] = x[list(sub)]
        return predict(Z).mean()

    for i in range(M):
        others = [j for j in range(M) if j != i]
        for k in range(M):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(M - k - 1) / math.factorial(M)
                want[i] += w * (v(set(s) | {i}) - v(set(s)))
    np.testing.assert_allclose(phi, want, rtol=1e-7, atol=1e-10)
