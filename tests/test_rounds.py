"""Early stopping picks the round with the best exact AUC, however coarse the first count of scores is."""

from __future__ import annotations

import math

import numpy as np
import pytest

from loanlens.functions.trees import Ensemble, Tree
from loanlens.operators import rounds


def step(feature: int, cut: float, value: float) -> Tree:
    """A made-up tree: one value on each side of a threshold."""
    leaf = [0, 0]
    return Tree(np.array([feature, -1, -1]), np.array([cut, 0, 0]), np.zeros(3, bool), np.zeros((3, 1), bool), np.array([1, *leaf]), np.array([2, *leaf]),
                np.array([0, -value, value]), np.ones(3))


def exact_auc(score: np.ndarray, y: np.ndarray) -> float:
    gap = score[y == 1][:, None] - score[y == 0][None, :]
    return ((gap > 0).sum() + (gap == 0).sum() / 2) / gap.size


@pytest.mark.parametrize("bins", [4, 64, 1 << 20])
def test_near_ties_are_told_apart(spark, bins):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 3))
    y = (x[:, 0] + rng.normal(size=400) > 1).astype(int)
    trees = [step(int(rng.integers(3)), float(rng.normal()), float(rng.normal(0.2))) for _ in range(40)]
    ensemble = Ensemble(trees, np.full(40, 0.05), 3)
    rows = spark.createDataFrame([(v.tolist(), int(t)) for v, t in zip(x, y)] + [([0.0, 0.0, 0.0], None)], "x array<double>, TARGET int").repartition(5)
    true = [(m + 1, exact_auc(1 / (1 + np.exp(-2 * margin)), y)) for m, margin in enumerate(ensemble.round_margins(x).T)]
    found = rounds.round_aucs(rows, ensemble, bins=bins)
    for patience in (3, 10, 40):
        kept, stopped = rounds.stopping_round(found, patience)
        assert (kept, stopped) == rounds.stopping_round(true, patience)
    best = rounds.stopping_round(true, 40)[0]
    if bins == 4:
        assert found[best - 1][1] == pytest.approx(true[best - 1][1], abs=1e-12)


def test_only_close_rounds_are_measured():
    bounds = {1: (10, 20), 2: (30, 40), 3: (35, 45), 4: (5, 30), 5: (50, 50), 6: (50, 50), 7: (60, 61)}
    assert rounds.contested(bounds) == [2, 3]
    assert rounds.contested({1: (1, 9), 2: (2, 3), 3: (5, 6)}) == [1, 2, 3]


def test_one_class_only(spark):
    ensemble = Ensemble([step(0, 0.0, 1.0)], np.ones(1), 1)
    rows = spark.createDataFrame([([1.0], 1), ([2.0], 1)], "x array<double>, TARGET int")
    assert math.isnan(rounds.round_aucs(rows, ensemble)[0][1])
    assert math.isnan(rounds.round_aucs(rows.limit(0), ensemble)[0][1])
