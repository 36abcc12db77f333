"""Boosted-tree evaluation and Shapley attributions on NumPy batches.

A fitted MLlib boosted-tree model is turned into flat arrays (one set per
tree), small enough to ship to every task. Tasks then evaluate whole Arrow
batches at once: per-round margins for early stopping, probabilities for
sampled Shapley values, and exact path-dependent tree Shapley values
(Lundberg, Erion and Lee, 2018).

For one leaf whose path splits on the distinct features ``U`` (``d`` of
them), feature ``j`` has a zero fraction ``z_j`` (product of the cover
ratios along its edges) and a one fraction ``o_j`` (1 when the row follows
all of its edges). The leaf's share of feature ``i`` is
``v * (o_i - z_i) * sum_k w_k * e_k``, where ``e_k`` is the coefficient of
``t^k`` in ``prod_{j != i} (z_j + o_j t)`` and ``w_k = k!(d-k-1)!/d!``;
summing over leaves gives the attribution of every feature.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

import numpy as np


#: Features on a path up to which a leaf's shares are listed for every set of them.
LISTED = 10


@dataclass
class Tree:
    feature: np.ndarray      # split feature per node, -1 for a leaf
    threshold: np.ndarray    # continuous threshold (go left when x <= t)
    categorical: np.ndarray  # split is a category set
    left_table: np.ndarray   # (nodes, arity) category -> goes left
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def decisions(self, X: np.ndarray) -> np.ndarray:
        """(nodes, rows) booleans: would each row go left at each node."""
        n_nodes = len(self.feature)
        out = np.zeros((n_nodes, X.shape[0]), dtype=bool)
        for n in range(n_nodes):
            f = self.feature[n]
            if f < 0:
                continue
            x = X[:, f]
            if self.categorical[n]:
                cat = np.clip(np.nan_to_num(x, nan=-1.0), -1, self.left_table.shape[1] - 1).astype(np.int64)
                out[n] = np.where(cat >= 0, self.left_table[n, np.maximum(cat, 0)], False)
            else:
                out[n] = x <= self.threshold[n]
        return out

    def predict(self, X: np.ndarray) -> np.ndarray:
        rows = np.arange(X.shape[0])
        idx = np.zeros(X.shape[0], dtype=np.int64)
        while True:
            f = self.feature[idx]
            inner = f >= 0
            if not inner.any():
                return self.value[idx]
            x = X[rows, np.where(inner, f, 0)]
            cat = np.clip(np.nan_to_num(x, nan=-1.0), -1, self.left_table.shape[1] - 1).astype(np.int64)
            go_cat = np.where(cat >= 0, self.left_table[idx, np.maximum(cat, 0)], False)
            go_left = np.where(self.categorical[idx], go_cat, x <= self.threshold[idx])
            idx = np.where(inner, np.where(go_left, self.left[idx], self.right[idx]), idx)

    def expected_value(self) -> float:
        leaves = self.feature < 0
        return float(np.sum(self.value[leaves] * self.cover[leaves]) / self.cover[0])

    @functools.cached_property
    def paths(self) -> list[tuple[list[int], list[list[tuple[int, bool]]], np.ndarray, np.ndarray | None]]:
        """For each leaf below a split: the features on its path, the edges of each (node, and whether to its left), their zero
        fractions, and the leaf's share of each feature for every set of features that a row may follow. Long paths have too
        many sets; they have the leaf's value alone."""
        found, stack = [], [(0, {})]
        while stack:
            node, path = stack.pop()
            f = int(self.feature[node])
            if f >= 0:
                for child, goes in ((self.left[node], True), (self.right[node], False)):
                    ratio = self.cover[child] / self.cover[node] if self.cover[node] > 0 else 0.0
                    edges, z = path.get(f, ([], 1.0))
                    stack.append((child, path | {f: ([*edges, (node, goes)], z * ratio)}))
            elif path:
                found.append((self.value[node], path))
        out = []
        for d in sorted({len(path) for _, path in found}):
            alike = [(v, path) for v, path in found if len(path) == d]
            value = np.array([v for v, _ in alike])
            zero = np.array([[z for _, z in path.values()] for _, path in alike])
            if d <= LISTED:
                sets = (np.arange(1 << d)[:, None] >> np.arange(d) & 1).astype(np.float64)
                shares = value[:, None, None] * leaf_shares(sets, zero)
            else:
                shares = value
            out += [([*path], [edges for edges, _ in path.values()], z, s) for (_, path), z, s in zip(alike, zero, shares)]
        return out

    def shap(self, X: np.ndarray, out: np.ndarray, scale: float) -> None:
        """Add ``scale`` times this tree's path-dependent Shapley values to ``out``."""
        left = self.decisions(X)
        goes = {True: left, False: ~left}
        for features, edges, zero, shares in self.paths:
            follows = [np.logical_and.reduce([goes[side][node] for node, side in e]) for e in edges]
            if len(features) <= LISTED:
                at = np.zeros(len(X), np.intp)
                for j, one in enumerate(follows):
                    at |= one.astype(np.intp) << j
                parts = (scale * shares).T[:, at]
            else:
                parts = scale * shares * leaf_shares(np.array(follows, np.float64).T, zero[None])[0].T
            for f, part in zip(features, parts):
                out[:, f] += part


_WEIGHTS: dict[int, np.ndarray] = {}


def _shapley_weights(d: int) -> np.ndarray:
    if d not in _WEIGHTS:
        _WEIGHTS[d] = np.array([math.factorial(k) * math.factorial(d - k - 1) / math.factorial(d)
                                for k in range(d)])
    return _WEIGHTS[d]


def leaf_shares(follows: np.ndarray, zero: np.ndarray) -> np.ndarray:
    """(leaves, rows, features) shares of leaves of value one. ``follows`` (rows, features) has the one fractions,
    ``zero`` (leaves, features) the zero fractions."""
    d = zero.shape[1]
    out = np.empty((len(zero), *follows.shape))
    for i in range(d):
        poly = np.zeros((len(zero), len(follows), d))
        poly[..., 0] = 1.0
        for j in (j for j in range(d) if j != i):
            rest = poly * zero[:, j, None, None]
            rest[..., 1:] += poly[..., :-1] * follows[:, j, None]
            poly = rest
        out[..., i] = (follows[:, i] - zero[:, i, None]) * (poly @ _shapley_weights(d))
    return out


@dataclass
class Ensemble:
    trees: list[Tree]
    weights: np.ndarray
    n_features: int

    def margin(self, X: np.ndarray, rounds: int | None = None) -> np.ndarray:
        """Weighted tree sum ``F``; the probability is ``1 / (1 + exp(-2F))``."""
        total = np.zeros(X.shape[0])
        for t, w in zip(self.trees[:rounds], self.weights[:rounds]):
            total += w * t.predict(X)
        return total

    def round_margins(self, X: np.ndarray) -> np.ndarray:
        """(rows, rounds) margin after each boosting round."""
        out = np.empty((X.shape[0], len(self.trees)))
        total = np.zeros(X.shape[0])
        for m, (t, w) in enumerate(zip(self.trees, self.weights)):
            total = total + w * t.predict(X)
            out[:, m] = total
        return out

    def probability(self, X: np.ndarray, rounds: int | None = None) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-2.0 * self.margin(X, rounds)))

    def base_log_odds(self) -> float:
        return 2.0 * float(sum(w * t.expected_value() for t, w in zip(self.trees, self.weights)))

    def shap_log_odds(self, X: np.ndarray) -> np.ndarray:
        """(rows, features) exact attributions in log-odds; with the base
        value they add up to ``2F``."""
        out = np.zeros((self.n_features, X.shape[0])).T  # a feature's values side by side
        for t, w in zip(self.trees, self.weights):
            t.shap(X, out, 2.0 * w)
        return out


def ensemble_from_nodes(rows: list, weights: list[float], n_features: int) -> Ensemble:
    """Build an ensemble from collected node-table rows
    ``(treeID, id, prediction, cover, leftChild, rightChild, featureIndex,
    leftCategoriesOrThreshold, numCategories)``."""
    by_tree: dict[int, list] = {}
    for r in rows:
        by_tree.setdefault(r[0], []).append(r)
    arity = max([int(r[8]) for r in rows if r[8] is not None and r[8] > 0] + [1])
    trees = []
    for tid in sorted(by_tree):
        nodes = sorted(by_tree[tid], key=lambda r: r[1])
        pos = {r[1]: i for i, r in enumerate(nodes)}
        n = len(nodes)
        feature = np.full(n, -1, dtype=np.int64)
        threshold = np.zeros(n)
        categorical = np.zeros(n, dtype=bool)
        table = np.zeros((n, arity), dtype=bool)
        left = np.zeros(n, dtype=np.int64)
        right = np.zeros(n, dtype=np.int64)
        value = np.zeros(n)
        cover = np.zeros(n)
        for i, r in enumerate(nodes):
            value[i] = r[2]
            cover[i] = r[3]
            if r[4] is not None and r[4] >= 0:
                feature[i] = r[6]
                left[i] = pos[r[4]]
                right[i] = pos[r[5]]
                if r[8] is not None and r[8] > 0:
                    categorical[i] = True
                    for c in r[7]:
                        table[i, int(c)] = True
                else:
                    threshold[i] = r[7][0]
        trees.append(Tree(feature, threshold, categorical, table, left, right, value, cover))
    return Ensemble(trees, np.asarray(weights, dtype=np.float64), n_features)


def kernel_design(n_features: int, n_coalitions: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """A shared set of feature coalitions (rows of 0/1) and their weights.

    With few enough features every proper coalition is listed, weighted by
    the Shapley kernel ``(M-1) / (C(M,s) s (M-s))``; otherwise sizes are drawn
    from the kernel, each draw paired with its complement, equally weighted.
    """
    M = n_features
    if M <= 1:
        return np.zeros((0, M)), np.zeros(0)
    if 2 ** M - 2 <= n_coalitions:
        masks = np.array([[(c >> j) & 1 for j in range(M)] for c in range(1, 2 ** M - 1)], dtype=np.float64)
        s = masks.sum(axis=1).astype(int)
        w = np.array([(M - 1) / (math.comb(M, k) * k * (M - k)) for k in s])
        return masks, w
    rng = np.random.default_rng(seed)
    sizes = np.arange(1, M)
    p = (M - 1) / (sizes * (M - sizes))
    p = p / p.sum()
    out = []
    while len(out) < n_coalitions:
        k = rng.choice(sizes, p=p)
        z = np.zeros(M)
        z[rng.choice(M, size=k, replace=False)] = 1.0
        out.append(z)
        if len(out) < n_coalitions:
            out.append(1.0 - z)
    return np.array(out), np.full(len(out), 1.0 / len(out))


def kernel_projection(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted least-squares projection for the efficiency-constrained fit.

    With the last feature eliminated (its value is whatever makes the
    attributions add up), the fit of ``y - z_M * total`` on ``z_j - z_M`` is a
    fixed linear map of the coalition values, computed once for all rows.
    """
    X = design[:, :-1] - design[:, -1:]
    root = np.sqrt(weights)[:, None]
    return np.linalg.pinv(X * root) * root.T


def kernel_shap(predict, x: np.ndarray, background: np.ndarray, design: np.ndarray,
                projection: np.ndarray, base: float) -> tuple[np.ndarray, float]:
    """Sampled Shapley values of one row in the units of ``predict``."""
    fx = float(predict(x[None, :])[0])
    B = background.shape[0]
    synth = np.where(design[:, None, :] > 0, x[None, None, :], background[None, :, :])
    fz = predict(synth.reshape(-1, x.shape[0])).reshape(design.shape[0], B).mean(axis=1)
    total = fx - base
    y = fz - base - design[:, -1] * total
    phi = np.empty(x.shape[0])
    phi[:-1] = projection @ y
    phi[-1] = total - phi[:-1].sum()
    return phi, fx
