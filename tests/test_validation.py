"""Scores from models that never saw the client, and models without one table's features.

Fits use few rounds so the checks stay quick; the laws do not depend on it.
"""

from __future__ import annotations

import math
from collections import Counter

import pytest

from loanlens.operators import models, sampling


@pytest.fixture
def few_rounds(monkeypatch):
    monkeypatch.setattr(models, "UNWEIGHTED", models.with_rounds(models.UNWEIGHTED, 3))


def test_folds_share_every_class(spark):
    rows = [(i, None if i % 50 == 0 else int(i % 7 == 0)) for i in range(1003)]
    df = spark.createDataFrame(rows + rows[:40] + [(None, 1)], "SK_ID_CURR long, TARGET int")
    folds = {r.SK_ID_CURR: r.fold for r in sampling.stratified_folds(df).collect()}
    assert folds == {r.SK_ID_CURR: r.fold for r in sampling.stratified_folds(df.repartition(7)).collect()}
    assert len(folds) == 1003
    for label in (None, 0, 1):
        sizes = Counter(folds[k] for k, y in rows if y == label)
        assert set(sizes) == set(range(5)) and max(sizes.values()) - min(sizes.values()) <= 1
