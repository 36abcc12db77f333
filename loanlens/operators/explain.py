"""Explaining model decisions with Shapley attributions.

Attributions are computed where the rows live: each task evaluates the
broadcast trees on its Arrow batches (``mapInPandas``) and emits one long
row per client and feature. Summaries are then ordinary Spark aggregates
over that long table; per-client breakdowns use a window partitioned by
client, which holds one row per feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.quantiles import exact_quantiles
from loanlens.functions.trees import Ensemble, kernel_design, kernel_projection, kernel_shap

CLIENT = "SK_ID_CURR"
OTHER = "other"

ATTRIBUTION_SCHEMA = (f"{CLIENT} long, feature string, value string, num_value double, "
                      "attribution double, base_value double")


def tree_attributions(vectors: DataFrame, ensemble: Ensemble, names: list[str], categorical: set[str],
                      missing: float) -> DataFrame:
    """Exact path-dependent tree Shapley values in log-odds, one row per
    client and feature, with the feature's value as text and the base value.

    ``vectors`` holds ``(SK_ID_CURR, x, shown)``: the model's input arrays, in
    which ``missing`` stands for a missing number, and the features' values as text.
    """
    base = ensemble.base_log_odds()
    numeric = np.array([c not in categorical for c in names])

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.vstack(pdf["x"].to_numpy())
            rows, m = X.shape
            yield pd.DataFrame({
                CLIENT: np.repeat(pdf[CLIENT].to_numpy(), m),
                "feature": np.tile(np.array(names, dtype=object), rows),
                "value": np.concatenate(pdf["shown"].to_numpy()),
                "num_value": np.where(numeric & (X != missing), X.astype(object), None).reshape(-1),
                "attribution": ensemble.shap_log_odds(X).reshape(-1),
                "base_value": np.full(rows * m, base),
            })

    # A few clients fill little of a partition, but keep a core busy.
    spread = vectors.repartition(vectors.sparkSession.sparkContext.defaultParallelism, CLIENT)
    return spread.mapInPandas(explain, ATTRIBUTION_SCHEMA)


def strongest_reasons(attributions: DataFrame, top: int = 9) -> DataFrame:
    """Per client: the ``top`` features that raise the risk most (ties by name),
    fewer if fewer raise it at all."""
    by_rise = Window.partitionBy(CLIENT).orderBy(F.col("attribution").desc(), F.col("feature").asc())
    return (attributions.where(F.col("attribution") > 0)
            .withColumn("rank", F.row_number().over(by_rise).cast("int")).where(F.col("rank") <= top)
            .select(CLIENT, "rank", "feature", "value", "attribution"))


def mean_abs_ranking(attributions: DataFrame, top: int = 20) -> DataFrame:
    """Features ranked by mean absolute attribution (ties by name), top ``top``."""
    per = attributions.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs"))
    order = Window.orderBy(F.col("mean_abs").desc(), F.col("feature").asc())
    return (per.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= top).select("rank", "feature", "mean_abs"))


def _value_corr(attributions: DataFrame) -> DataFrame:
    v, a = F.col("num_value"), F.col("attribution")
    a2 = F.when(v.isNotNull(), a)
    return attributions.groupBy("feature").agg(
        F.try_divide(F.covar_samp(v, a2), F.stddev_samp(v) * F.stddev_samp(a2)).alias("value_corr"))


def attribution_summary(attributions: DataFrame, top: int = 20) -> DataFrame:
    """For the top features: rank, mean |attribution|, its 5/50/95 percentiles
    and the correlation of the numeric value with the attribution."""
    ranked = mean_abs_ranking(attributions, top).collect()
    spark = attributions.sparkSession
    keep = spark.createDataFrame([(r.feature,) for r in ranked], "feature string")
    top_rows = attributions.join(F.broadcast(keep), "feature")
    qs = exact_quantiles(top_rows, ["feature"], "attribution", [0.05, 0.5, 0.95])
    corr = {r.feature: r.value_corr for r in _value_corr(top_rows).collect()}
    out = [(r["rank"], r.feature, r.mean_abs, qs[(r.feature,)][0.05], qs[(r.feature,)][0.5],
            qs[(r.feature,)][0.95], corr.get(r.feature)) for r in ranked]
    return spark.createDataFrame(out, "rank int, feature string, mean_abs double, q05 double, "
                                      "q50 double, q95 double, value_corr double")


def importance_with_direction(attributions: DataFrame, top: int = 20) -> DataFrame:
    """Rank, feature, mean |attribution| and value correlation of the top features."""
    ranked = mean_abs_ranking(attributions, top)
    return (ranked.join(_value_corr(attributions), "feature", "left")
            .select("rank", "feature", "mean_abs", "value_corr"))


def waterfall(attributions: DataFrame, top: int = 9) -> DataFrame:
    """Per client: the ``top`` largest absolute attributions (ties by name)
    and one ``other`` row summing the rest, with running totals from the
    base value. Input rows: ``(SK_ID_CURR, feature, attribution, base_value)``."""
    by_size = Window.partitionBy(CLIENT).orderBy(F.abs("attribution").desc(), F.col("feature").asc())
    ranked = attributions.withColumn("_r", F.row_number().over(by_size))
    head = ranked.where(F.col("_r") <= top).select(
        CLIENT, F.col("_r").cast("int").alias("rank"), "feature", "attribution", "base_value")
    rest = (ranked.where(F.col("_r") > top).groupBy(CLIENT)
            .agg(F.sum("attribution").alias("attribution"), F.first("base_value").alias("base_value"))
            .select(CLIENT, F.lit(top + 1).alias("rank"), F.lit(OTHER).alias("feature"),
                    "attribution", "base_value"))
    rows = head.unionByName(rest)
    running = Window.partitionBy(CLIENT).orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("cumulative", F.col("base_value") + F.sum("attribution").over(running))


KERNEL_SCHEMA = f"{CLIENT} long, feature string, attribution double, base_value double, probability double"


def kernel_attributions(vectors: DataFrame, ensemble: Ensemble, background: np.ndarray,
                        names: list[str], coalitions: int = 200, seed: int = 42) -> DataFrame:
    """Model-agnostic sampled Shapley values in probability units.

    Every explained row shares one coalition set, so the least-squares
    projection is computed once; each task evaluates the model on its rows'
    coalitions against the (small, broadcast) background sample.
    """
    design, weights = kernel_design(len(names), coalitions, seed)
    projection = kernel_projection(design, weights)
    base = float(ensemble.probability(background).mean())

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for key, x in zip(pdf[CLIENT].to_numpy(), pdf["x"]):
                phi, fx = kernel_shap(ensemble.probability, np.asarray(x, dtype=np.float64),
                                      background, design, projection, base)
                yield pd.DataFrame({CLIENT: np.full(len(names), key), "feature": names,
                                    "attribution": phi, "base_value": base, "probability": fx})

    # Each row costs (coalitions x background) model evaluations, so the rows
    # are spread over every core first rather than left in the few partitions
    # a small sample arrives in.
    spread = vectors.repartition(vectors.sparkSession.sparkContext.defaultParallelism, CLIENT)
    return spread.mapInPandas(explain, KERNEL_SCHEMA)
