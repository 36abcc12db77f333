"""Evaluation, calibration and policy operators on small hand-worked tables."""

from __future__ import annotations

import math

import pytest

from loanlens.operators import evaluation, policy


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(
        [(1, 0, 0.1), (2, 0, 0.2), (3, 1, 0.2), (4, 0, 0.3), (5, 1, 0.59), (6, 1, 0.8)],
        "SK_ID_CURR long, TARGET int, score double")


def test_auc_counts_ties_half(scored):
    row = evaluation.roc_auc(scored).first()
    assert (row.positives, row.negatives) == (3, 3)
    assert math.isclose(row.auc, 7.5 / 9)


def test_auc_single_class_is_null(spark):
    one = spark.createDataFrame([(1, 0, 0.3), (2, 0, 0.4)], "SK_ID_CURR long, TARGET int, score double")
    assert evaluation.roc_auc(one).first().auc is None


def test_brier(scored):
    row = evaluation.brier_score(scored).first()
    assert row.n == 6 and math.isclose(row.brier, 0.9881 / 6)


def test_confusion_at_threshold(scored):
    row = evaluation.confusion_matrix(scored, 0.2).first()
    assert (row.tn, row.fp, row.fn, row.tp) == (1, 2, 0, 3)


def test_grid_threshold_is_inclusive(scored):
    rows = {r.threshold: r for r in evaluation.threshold_sweep(scored).collect()}
    assert len(rows) == 90
    # 0.59 is predicted positive at the 0.59 threshold.
    assert rows[0.59].recall == pytest.approx(2 / 3)
    assert rows[0.6].recall == pytest.approx(1 / 3)


def test_recall_never_rises(scored):
    recalls = [r.recall for r in evaluation.operating_table(scored).orderBy("threshold").collect()]
    assert all(a >= b for a, b in zip(recalls, recalls[1:]))


def test_roc_curve_ends_at_one(scored):
    pts = evaluation.roc_curve(scored).collect()
    assert pts[0].threshold is None and pts[0].fpr == 0 and pts[0].tpr == 0
    low = min((p for p in pts if p.threshold is not None), key=lambda p: p.threshold)
    assert (low.fpr, low.tpr) == (1.0, 1.0)
    assert len(pts) == 6


def test_policy_bands(scored):
    got = {r.SK_ID_CURR: r.decision for r in policy.decision_policy(scored).collect()}
    assert [got[k] for k in range(1, 7)] == [policy.ACCEPT] * 3 + [policy.REVIEW] + [policy.REJECT] * 2


def test_null_score_gives_null_decision(spark):
    df = spark.createDataFrame([(1, None)], "SK_ID_CURR long, score double")
    assert policy.decision_policy(df).first().decision is None
    assert policy.binary_decision(df).first().decision is None


def test_first_per_decision(scored):
    got = {r.decision: (r.SK_ID_CURR, r.score) for r in policy.first_per_decision(scored).collect()}
    assert got == {policy.ACCEPTED: (1, 0.1), policy.REJECTED: (5, 0.59)}
    over = {r.decision: r.SK_ID_CURR for r in policy.first_per_decision(scored, rejected_key=6).collect()}
    assert over[policy.REJECTED] == 6


def test_classification_report_rows(scored):
    rows = {r.label: r for r in evaluation.classification_report(scored, 0.2).collect()}
    assert rows["accuracy"].f1 == pytest.approx(4 / 6) and rows["accuracy"].precision is None
    assert rows["1"].precision == pytest.approx(3 / 5) and rows["1"].recall == 1.0
    assert rows["0"].support == 3 and rows["weighted avg"].support == 6


def test_class_weights(spark):
    df = spark.createDataFrame([(1, 0), (1, 0), (2, 0), (3, 1)], "SK_ID_CURR long, TARGET int")
    row = evaluation.class_weights(df).first()
    assert (row.negatives, row.positives, row.pos_weight) == (2, 1, 2.0)


def test_class_weights_without_positives(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (None, 0)], "SK_ID_CURR long, TARGET int")
    row = evaluation.class_weights(df).first()
    assert (row.negatives, row.positives, row.pos_weight) == (2, 0, None)


def _platt_loss(rows, a, b):
    pos = sum(1 for _, y, s in rows if y == 1)
    neg = len(rows) - pos
    total = 0.0
    for _, y, s in rows:
        t = (pos + 1) / (pos + 2) if y == 1 else 1 / (neg + 2)
        f = a * s + b
        total += t * math.log1p(math.exp(f)) + (1 - t) * math.log1p(math.exp(-f))
    return total


def test_auc_and_curve_with_crowded_scores(spark, monkeypatch):
    monkeypatch.setattr(evaluation, "SCORE_BUCKETS", 4)
    # Most scores crowd near 0.05, with ties across labels and a few far out.
    rows = [(i, i % 3 == 0, 0.05 + (i % 7) * 1e-6) for i in range(60)]
    rows += [(100 + i, i % 2 == 0, s) for i, s in enumerate([0.9, 0.9, 0.5, 0.3, 0.05, float("inf")])]
    rows += [(200, True, None), (201, None, 0.4), (202, False, float("nan"))]
    df = spark.createDataFrame([(k, None if y is None else int(y), s) for k, y, s in rows],
                               "SK_ID_CURR long, TARGET int, score double")
    kept = [(int(y), s) for _, y, s in rows if y is not None and s is not None and not math.isnan(s)]
    pos = [s for y, s in kept if y == 1]
    neg = [s for y, s in kept if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert evaluation.roc_auc(df).first().auc == pytest.approx(wins / (len(pos) * len(neg)), rel=1e-12)
    for r in evaluation.roc_curve(df).collect():
        if r.threshold is None:
            continue
        assert r.tpr == pytest.approx(sum(p >= r.threshold for p in pos) / len(pos))
        assert r.fpr == pytest.approx(sum(n >= r.threshold for n in neg) / len(neg))


def test_roc_auc_with_billions_of_rows(spark, monkeypatch):
    """Counts per score as a very large table would give them."""
    counts = spark.createDataFrame([(0.2, 10**9, 9 * 10**10), (0.8, 7 * 10**9, 10**10)], "_s double, _pos long, _neg long")
    monkeypatch.setattr(evaluation, "per_score_counts", lambda *args: counts)
    got = evaluation.roc_auc(counts).first()
    assert got.positives == 8 * 10**9
    assert abs(got.auc - (7 / 8 * 0.9 + 0.5 * (7 / 8 * 0.1 + 1 / 8 * 0.9))) < 1e-12
