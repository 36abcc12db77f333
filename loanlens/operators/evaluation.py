"""Evaluation of default scores: ROC, confusion counts, threshold tables.

The input is a scored frame with a label (1 = default) and a score; a row
is predicted positive when ``score >= threshold``. Rows whose label or
score is missing are left out.

Threshold tables take one scan: each row is put in the bucket of the
number of grid thresholds at or below its score, and the at-most-K+1
bucket counts are summed from the top. ROC needs running sums over the
distinct scores; those are computed inside equal-size score ranges (cut at
approximate quantiles) with broadcast range offsets, so no window ever sees
the whole scored set.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import zero_divide
from loanlens.operators.ordering import round_metrics

LABEL = "TARGET"
SCORE = "score"
# Score ranges for running sums over distinct scores: each window holds about
# 1/1024 of the distinct scores.
SCORE_BUCKETS = 1024


def percent_grid(first: int, last: int) -> list[float]:
    """Thresholds exactly ``i / 100`` for ``i = first..last``."""
    return [i / 100 for i in range(first, last + 1)]


SWEEP_GRID = percent_grid(5, 94)
OPERATING_GRID = percent_grid(5, 50)
SHORTLIST = [0.1, 0.2, 0.3, 0.4, 0.5]


def _valid(scored: DataFrame, label: str, score: str) -> DataFrame:
    return (scored.where(F.col(label).isNotNull() & F.col(score).isNotNull()
                         & ~F.isnan(F.col(score)))
            .select(F.col(label).cast("int").alias("_y"), F.col(score).cast("double").alias("_s")))


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _count_below(column: str, op: str, values: list[float]) -> Column:
    """How many of ``values`` satisfy ``column op value``, as one SQL
    expression (values written exactly, as parsed doubles)."""
    terms = [f"CASE WHEN {column} {op} CAST('{v!r}' AS DOUBLE) THEN 1 ELSE 0 END" for v in values]
    return F.expr(" + ".join(terms) if terms else "0")


def grid_confusion(scored: DataFrame, thresholds: list[float], label: str = LABEL,
                   score: str = SCORE) -> DataFrame:
    """``(threshold, tn, fp, fn, tp)`` at each threshold, in one scan."""
    grid = sorted(set(float(t) for t in thresholds))
    data = _valid(scored, label, score)
    bucket = _count_below("_s", ">=", grid)
    counts = (data.groupBy(bucket.alias("_b"))
              .agg(F.sum("_y").cast("long").alias("_pos"),
                   F.sum(1 - F.col("_y")).cast("long").alias("_neg")))
    spine = _spark(scored).createDataFrame(
        [(k, grid[k - 1] if k > 0 else None) for k in range(len(grid) + 1)],
        "_b int, threshold double")
    table = (spine.join(F.broadcast(counts), "_b", "left")
             .select("_b", "threshold",
                     F.coalesce("_pos", F.lit(0)).alias("_pos"),
                     F.coalesce("_neg", F.lit(0)).alias("_neg")))
    from_top = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding,
                                                                 Window.unboundedFollowing)
    cum = table.select(
        "_b", "threshold",
        F.sum("_pos").over(from_top).alias("tp"),
        F.sum("_neg").over(from_top).alias("fp"),
        F.sum("_pos").over(everything).alias("_P"),
        F.sum("_neg").over(everything).alias("_N"))
    return (cum.where(F.col("_b") > 0)
            .select("threshold",
                    (F.col("_N") - F.col("fp")).cast("long").alias("tn"),
                    F.col("fp").cast("long").alias("fp"),
                    (F.col("_P") - F.col("tp")).cast("long").alias("fn"),
                    F.col("tp").cast("long").alias("tp")))


def _rates(c: DataFrame) -> dict[str, Column]:
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return {
        "fp_rate": zero_divide(fp, fp + tn),
        "fn_rate": zero_divide(fn, fn + tp),
        "precision": zero_divide(tp, tp + fp),
        "recall": zero_divide(tp, tp + fn),
        "positives_pred": (tp + fp).cast("long"),
    }


def confusion_matrix(scored: DataFrame, threshold: float = 0.2, label: str = LABEL,
                     score: str = SCORE) -> DataFrame:
    """``tn, fp, fn, tp`` at one threshold."""
    return grid_confusion(scored, [threshold], label, score)


def threshold_sweep(scored: DataFrame, thresholds: list[float] = SWEEP_GRID,
                    label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Error rates, precision and recall at each threshold (0 on a zero denominator)."""
    c = grid_confusion(scored, thresholds, label, score)
    r = _rates(c)
    return c.select("threshold", r["fp_rate"].alias("fp_rate"), r["fn_rate"].alias("fn_rate"),
                    r["precision"].alias("precision"), r["recall"].alias("recall"))


def operating_table(scored: DataFrame, thresholds: list[float] = OPERATING_GRID,
                    label: str = LABEL, score: str = SCORE, places: int | None = None) -> DataFrame:
    """False-positive rate, recall, precision and predicted positives per
    threshold; the rates rounded half to even when ``places`` is given."""
    c = grid_confusion(scored, thresholds, label, score)
    r = _rates(c)
    table = c.select("threshold", r["fp_rate"].alias("fp_rate"), r["recall"].alias("recall"),
                     r["precision"].alias("precision"), r["positives_pred"].alias("positives_pred"))
    if places is None:
        return table
    return round_metrics(table, places, ["fp_rate", "recall", "precision"])


def threshold_shortlist(scored: DataFrame, thresholds: list[float] = SHORTLIST,
                        label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Precision, recall and predicted positives at a few round thresholds."""
    c = grid_confusion(scored, thresholds, label, score)
    r = _rates(c)
    return c.select("threshold", r["precision"].alias("precision"), r["recall"].alias("recall"),
                    r["positives_pred"].alias("positives_pred"))


def thresholds_under_fpr(table: DataFrame, max_fpr: float = 0.15, top: int = 10) -> DataFrame:
    """The ``top`` rows of an operating table with the best recall among those
    with ``fp_rate <= max_fpr``; ties by lower fp_rate, then lower threshold."""
    order = [F.col("recall").desc(), F.col("fp_rate").asc(), F.col("threshold").asc()]
    ranked = (table.where(F.col("fp_rate") <= F.lit(max_fpr))
              .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")))
    return (ranked.where(F.col("rank") <= top)
            .select("rank", "threshold", "fp_rate", "recall", "precision", "positives_pred"))


def best_fbeta_threshold(scored: DataFrame, beta: float = 2.0, max_fpr: float = 0.15,
                         thresholds: list[float] = SWEEP_GRID, label: str = LABEL,
                         score: str = SCORE) -> DataFrame:
    """The threshold with the best F-beta (F2 by default) among those with
    ``fp_rate <= max_fpr``; ties to the lower threshold; no row if none qualifies."""
    c = grid_confusion(scored, thresholds, label, score)
    r = _rates(c)
    b2 = float(beta) ** 2
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    fbeta = zero_divide((1 + b2) * tp, (1 + b2) * tp + b2 * fn + fp)
    cand = (c.select("threshold", fbeta.alias("f2"), r["fp_rate"].alias("fp_rate"),
                     r["recall"].alias("recall"), r["precision"].alias("precision"))
            .where(F.col("fp_rate") <= F.lit(max_fpr)))
    return cand.orderBy(F.col("f2").desc(), F.col("threshold").asc()).limit(1)


def classification_report(scored: DataFrame, threshold: float = 0.2, label: str = LABEL,
                          score: str = SCORE) -> DataFrame:
    """Precision, recall, F1 and support by class, accuracy and averages."""
    c = confusion_matrix(scored, threshold, label, score)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn

    def f1(p: Column, r: Column) -> Column:
        return zero_divide(2 * p * r, p + r)

    p1, r1 = zero_divide(tp, tp + fp), zero_divide(tp, tp + fn)
    p0, r0 = zero_divide(tn, tn + fn), zero_divide(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    f1_1, f1_0 = f1(p1, r1), f1(p0, r0)

    def row(name: str, p: Column | None, r: Column | None, f: Column, s: Column) -> Column:
        null = F.lit(None).cast("double")
        return F.struct(F.lit(name).alias("label"),
                        (p if p is not None else null).alias("precision"),
                        (r if r is not None else null).alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", None, None, zero_divide(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", zero_divide(p0 * s0 + p1 * s1, n), zero_divide(r0 * s0 + r1 * s1, n),
            zero_divide(f1_0 * s0 + f1_1 * s1, n), n),
    )
    return c.select(F.inline(rows))


def per_score_counts(scored: DataFrame, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """``(_s, _pos, _neg)``: label counts at each distinct score."""
    return (_valid(scored, label, score).groupBy("_s")
            .agg(F.sum("_y").cast("long").alias("_pos"),
                 F.sum(1 - F.col("_y")).cast("long").alias("_neg")))


def _running_from_top(per_score: DataFrame, buckets: int | None = None) -> DataFrame:
    """Add ``_pos_ge`` and ``_neg_ge``: label counts at scores >= each score.

    The distinct scores are cut into ranges of about equal size at their
    approximate quantiles (however the scores crowd together); a window runs
    inside each range, and the (bounded) table of range totals gives each
    range its offset through a broadcast join.
    """
    buckets = buckets or SCORE_BUCKETS
    probs = [k / buckets for k in range(1, buckets)]
    cuts = sorted(set(per_score.approxQuantile("_s", probs, 1.0 / (2 * buckets))))
    inner = [c for c in cuts if math.isfinite(c)] or [0.0]
    splits = [float("-inf")] + inner + [float("inf")]
    with_b = Bucketizer(splits=splits, inputCol="_s", outputCol="_bd").transform(per_score)
    with_b = with_b.withColumn("_b", F.col("_bd").cast("int")).drop("_bd")
    totals = with_b.groupBy("_b").agg(F.sum("_pos").alias("_bp"), F.sum("_neg").alias("_bn"))
    above = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b",
                            F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
                            F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"))
    within = (Window.partitionBy("_b").orderBy(F.col("_s").desc())
              .rowsBetween(Window.unboundedPreceding, 0))
    return (with_b.join(F.broadcast(offsets), "_b")
            .withColumn("_pos_ge", F.sum("_pos").over(within) + F.col("_op"))
            .withColumn("_neg_ge", F.sum("_neg").over(within) + F.col("_on"))
            .drop("_b", "_op", "_on"))


def roc_auc(scored: DataFrame, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Exact area under the ROC curve; tied scores count half.

    With ``neg_ge`` the negatives scored at or above a score,
    ``auc = (P*N - sum pos_s*neg_ge_s + sum pos_s*neg_s / 2) / (P*N)``.
    """
    run = _running_from_top(per_score_counts(scored, label, score))
    acc = run.agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"),
                  F.sum(F.col("_pos").cast("double") * F.col("_neg_ge")).alias("_A"),
                  F.sum(F.col("_pos").cast("double") * F.col("_neg")).alias("_B"))
    pn = F.col("_P").cast("double") * F.col("_N")
    return acc.select(F.coalesce(F.col("_P"), F.lit(0)).cast("long").alias("positives"),
                      F.coalesce(F.col("_N"), F.lit(0)).cast("long").alias("negatives"),
                      F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                             (pn - F.col("_A") + F.col("_B") / 2.0) / pn).alias("auc"))


def approx_roc_auc(scored: DataFrame, bins: int = 100_000, label: str = LABEL,
                   score: str = SCORE) -> DataFrame:
    """ROC AUC on scores rounded into ``bins`` equal bins of [0, 1].

    One scan and a bounded table of bin counts; pairs inside a bin count
    half, so the error is at most the share of pairs sharing a bin.
    """
    data = _valid(scored, label, score)
    b = F.least(F.greatest(F.floor(F.col("_s") * bins), F.lit(0)), F.lit(bins)).cast("int")
    counts = (data.groupBy(b.alias("_s"))
              .agg(F.sum("_y").cast("long").alias("_pos"),
                   F.sum(1 - F.col("_y")).cast("long").alias("_neg")))
    below = Window.orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    acc = (counts.withColumn("_nb", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
           .agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"),
                F.sum(F.col("_pos") * (F.col("_nb") + F.col("_neg") / 2.0)).alias("_w")))
    return acc.select(F.coalesce(F.col("_P"), F.lit(0)).cast("long").alias("positives"),
                      F.coalesce(F.col("_N"), F.lit(0)).cast("long").alias("negatives"),
                      F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                             F.col("_w") / (F.col("_P").cast("double") * F.col("_N")))
                      .alias("auc"))


def roc_curve(scored: DataFrame, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """The origin plus one ROC point per distinct score, every point kept."""
    per_score = per_score_counts(scored, label, score)
    P, N = per_score.agg(F.sum("_pos"), F.sum("_neg")).first()
    P, N = int(P or 0), int(N or 0)
    run = _running_from_top(per_score)
    points = run.select(
        F.col("_s").alias("threshold"),
        zero_divide(F.col("_neg_ge"), F.lit(N)).alias("fpr"),
        zero_divide(F.col("_pos_ge"), F.lit(P)).alias("tpr"))
    origin = _spark(scored).createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return origin.unionByName(points)


def brier_score(scored: DataFrame, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Mean squared error of the probability against the label."""
    data = _valid(scored, label, score)
    return data.agg(F.count(F.lit(1)).alias("n"),
                    F.avg(F.pow(F.col("_s") - F.col("_y"), 2)).alias("brier"))


def compare_scores(scores: dict[str, DataFrame], labels: DataFrame, key: str = "SK_ID_CURR", max_fpr: float = 0.15,
                   label: str = LABEL, score: str = SCORE) -> DataFrame:
    """One row for each model: ROC AUC, Brier score and the best recall with a false-positive rate of ``max_fpr`` at most, on
    the clients that every model scored.

    ``scores`` has a ``(key, score)`` frame for each model, one row a client. The measures are rounded to four decimals, and
    null where they don't exist. ``scored`` counts a model's own clients, ``compared`` those that all have in common.
    """
    known = {name: df.where(F.col(score).isNotNull() & ~F.isnan(F.col(score))).select(key, F.col(score).alias(f"_{i}"))
             for i, (name, df) in enumerate(scores.items())}
    common = labels.select(key, label).where(F.col(key).isNotNull()).dropDuplicates([key])
    for df in known.values():
        common = common.join(df, key)
    common = common.persist()
    rows, n = [], common.count()
    for i, (name, df) in enumerate(known.items()):
        one = common.select(label, F.col(f"_{i}").alias(score))
        recall = threshold_sweep(one, label=label, score=score).where(F.col("fp_rate") <= max_fpr).agg(F.max("recall")).first()[0]
        rows.append((name, df.count(), n, roc_auc(one, label, score).first().auc, brier_score(one, label, score).first().brier, recall))
    common.unpersist()
    table = _spark(labels).createDataFrame(rows, "model string, scored bigint, compared bigint, auc double, brier double, recall double")
    return round_metrics(table, 4)


def calibration_curve(scored: DataFrame, n_bins: int = 10, label: str = LABEL,
                      score: str = SCORE) -> DataFrame:
    """Mean score and observed rate in equal bins of [0, 1].

    A score's bin is the number of inner edges ``k / n_bins`` strictly below
    it, so bins are right-closed; empty bins give no row.
    """
    data = _valid(scored, label, score)
    edges = [k / n_bins for k in range(1, n_bins)]
    b = _count_below("_s", ">", edges)
    return (data.groupBy(b.cast("int").alias("bin"))
            .agg(F.count(F.lit(1)).alias("count"),
                 F.avg("_s").alias("mean_score"),
                 F.avg("_y").alias("observed_rate")))


def class_weights(df: DataFrame, label: str = LABEL, key: str | None = "SK_ID_CURR") -> DataFrame:
    """Negatives, positives and the positive-class weight ``negatives / positives``
    (null without positives). With a ``key``, re-sent copies of a client count
    once: distinct (key, label) pairs are deduplicated map-side before one
    small shuffle."""
    rows = df.where(F.col(key).isNotNull()).select(key, label).distinct() if key else df
    return (rows.agg(F.count(F.when(F.col(label) == 0, 1)).alias("negatives"),
                     F.count(F.when(F.col(label) == 1, 1)).alias("positives"))
            .select("negatives", "positives",
                    F.try_divide(F.col("negatives").cast("double"), F.col("positives")).alias("pos_weight")))
