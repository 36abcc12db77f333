"""Shapley values of scoring functions against full enumeration."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from loanlens.operators import shapley


def enumerated(x, background, f):
    """Shapley values by their definition, over all sets of the other features."""
    n, out = len(x), []

    def worth(chosen):
        rows = background.copy()
        rows[:, list(chosen)] = x[list(chosen)]
        return f(rows).mean()

    for i in range(n):
        others = [k for k in range(n) if k != i]
        out.append(sum(math.factorial(r) * math.factorial(n - r - 1) / math.factorial(n) * (worth((*s, i)) - worth(s))
                       for r in range(n) for s in itertools.combinations(others, r)))
    return out


@pytest.mark.parametrize("orders", [120, 40])
def test_logistic_model_is_explained(spark, tmp_path, orders):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 4))
    label = (x @ [2, -1, 0.5, 0] + rng.normal(size=60) > 0).astype(int)
    rows = spark.createDataFrame([(k, *v, int(y)) for k, (v, y) in enumerate(zip(x.tolist(), label))],
                                 "SK_ID_CURR long, a double, b double, c double, d double, label int")
    names = ["a", "b", "c", "d"]
    assemble = VectorAssembler(inputCols=names, outputCol="_x")
    # A model just fitted holds on to its session, which Spark can't send to tasks once it has observed a query. A saved one doesn't.
    LogisticRegression(featuresCol="_x", labelCol="label", regParam=0.1).fit(assemble.transform(rows)).save(str(tmp_path / "model"))
    model = LogisticRegressionModel.load(str(tmp_path / "model"))

    def scorer(df):
        return (model.transform(assemble.transform(df)).withColumn("score", vector_to_array("probability")[1])
                .drop("_x", "rawPrediction", "probability", "prediction"))

    def plain(v):
        return 1 / (1 + np.exp(-(v @ model.coefficients.toArray() + model.intercept)))

    clients = rows.limit(5).union(rows.limit(2))
    got = shapley.explain(clients, rows.union(rows.limit(9)), names, scorer, orders=orders).collect()
    assert len(got) == 20 and [r.base_value for r in got] == pytest.approx([plain(x).mean()] * 20)
    for k in range(5):
        mine = {r.feature: r for r in got if r.SK_ID_CURR == k}
        assert sum(r.attribution for r in mine.values()) + mine["a"].base_value == pytest.approx(mine["a"].score, abs=1e-9)
        assert [mine[c].attribution for c in names] == pytest.approx(enumerated(x[k], x, plain), abs=1e-9 if orders == 120 else 0.03)


def test_one_feature_gets_all(spark):
    rows = spark.createDataFrame([(1, 0.25), (2, 0.75), (None, 9.0)], "SK_ID_CURR long, a double")
    got = shapley.explain(rows, rows, ["a"], lambda df: df.selectExpr("*", "a AS score")).collect()
    assert {r.SK_ID_CURR: (r.attribution, r.base_value) for r in got} == {1: (-0.25, 0.5), 2: (0.25, 0.5)}
