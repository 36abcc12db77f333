"""Boosted-tree models: fitting, saved trees, attributions and round trips.

Fits use few rounds so the checks stay quick; the laws do not depend on it.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from loanlens.operators import explain, models
from loanlens.plans import model_jobs
from loanlens.plans.feature_jobs import feature_table
from loanlens.plans.sampling_jobs import split_ids


@pytest.fixture(scope="module")
def small(spark, sf001, monkeypatch_module):
    monkeypatch_module.setattr(models, "UNWEIGHTED", models.with_rounds(models.UNWEIGHTED, 8))
    monkeypatch_module.setattr(models, "WEIGHTED", models.with_rounds(models.WEIGHTED, 8))
    return model_jobs.unweighted(spark, sf001), model_jobs.weighted(spark, sf001)


@pytest.fixture(scope="module")
def monkeypatch_module():
    mp = pytest.MonkeyPatch()
    yield mp
    mp.undo()


def test_validation_rows_are_the_split(spark, sf001, small):
    md, _ = small
    scored = md.val_scores()
    val = split_ids(spark, sf001).where(F.col("split") == "val")
    assert sorted(r[0] for r in scored.select("SK_ID_CURR").collect()) == \
        sorted(r[0] for r in val.select("SK_ID_CURR").collect())
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_training_rows_fill_few_equal_tasks(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 9_000, 1, 200)
    assert models.spread(rows, 9_000).rdd.getNumPartitions() == min(cores, 5)
    assert max(models.spread(rows, 9_000).rdd.glom().map(len).collect()) <= 9_000 / min(cores, 5) + 200
    monkeypatch.setattr(models, "MOST_TASK_ROWS", 9_000 // (3 * cores))
    assert models.spread(rows, 9_000).rdd.getNumPartitions() >= 3 * cores


def test_numpy_trees_match_mllib(small):
    for md in small:
        vec = models.feature_vectors(md.model, md.val, ["SK_ID_CURR"]).collect()
        X = np.array([r.x for r in vec])
        mine = dict(zip([r.SK_ID_CURR for r in vec], md.ensemble.probability(X)))
        for r in md.val_scores().collect():
            assert math.isclose(mine[r.SK_ID_CURR], r.score, rel_tol=1e-9, abs_tol=1e-12)


def test_tree_attributions_add_up(small):
    _, md = small
    att = model_jobs._attributions(md, md.val)
    sums = {r.SK_ID_CURR: (r.total, r.base) for r in att.groupBy("SK_ID_CURR").agg(
        F.sum("attribution").alias("total"), F.first("base_value").alias("base")).collect()}
    for r in md.val_scores().collect():
        total, base = sums[r.SK_ID_CURR]
        log_odds = math.log(r.score / (1 - r.score))
        assert math.isclose(base + total, log_odds, rel_tol=1e-6, abs_tol=1e-9)
    names = models.feature_names(md.model)
    assert att.count() == md.val.count() * len(names)


def test_waterfall_ends_at_log_odds(small):
    _, md = small
    rows = model_jobs.explain_client_decisions(md.spark, md.data_dir).collect()
    by_client = {}
    for r in rows:
        by_client.setdefault(r.SK_ID_CURR, []).append(r)
    assert 1 <= len(by_client) <= 2
    for rs in by_client.values():
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, 11)) and rs[-1].feature == explain.OTHER
        p = rs[0].probability
        assert math.isclose(rs[-1].cumulative, math.log(p / (1 - p)), rel_tol=1e-6, abs_tol=1e-9)


def test_roundtrip_scores_identically(spark, sf001, small):
    rows = model_jobs.model_roundtrip(spark, sf001).collect()
    assert rows and all(r.score_before == r.score_after for r in rows)


def test_kernel_attributions_add_up(spark, sf001, small):
    md, _ = small
    rows = model_jobs.explain_one_client(spark, sf001).collect()
    if rows:
        rows.sort(key=lambda r: r["rank"])
        assert len(rows) == 10
        assert abs(rows[-1].cumulative - rows[0].probability) < 1e-6


def test_weighted_mean_exceeds_default_rate(small):
    _, md = small
    mean = md.val_scores().agg(F.avg("score")).first()[0]
    rate = md.train.agg(F.avg("TARGET")).first()[0]
    assert mean > rate


def test_unseen_categories_score(spark, sf001, small):
    _, md = small
    new = feature_table(spark, sf001, applicants="application_test")
    scored = models.score(PipelineModel.load(md.path), new, ["SK_ID_CURR"])
    assert scored.count() == new.count()
    assert scored.where(F.col("score").isNull()).count() == 0


def test_held_out_accuracy_on_a_known_signal(spark):
    from loanlens.operators import evaluation

    # Made-up applicants: default risk rises with `risk` and in region "C";
    # `noise` carries nothing. Some values are missing or NaN, and validation
    # has a region never seen in training.
    rng = np.random.default_rng(7)

    def rows(n, start, regions):
        out = []
        for i in range(n):
            risk = float(rng.normal())
            region = regions[i % len(regions)]
            logit = 2.0 * risk + (1.5 if region == "C" else 0.0) - 1.0
            y = int(rng.random() < 1 / (1 + math.exp(-logit)))
            shown = None if i % 17 == 0 else (float("nan") if i % 19 == 0 else risk)
            out.append((start + i, y, shown, float(rng.normal()), None if i % 23 == 0 else region))
        return out

    schema = "SK_ID_CURR long, TARGET int, risk double, noise double, region string"
    train = spark.createDataFrame(rows(1500, 0, ["A", "B", "C"]), schema)
    val = spark.createDataFrame(rows(600, 10_000, ["A", "B", "C", "D"]), schema)
    model = models.fit_model(train, models.with_rounds(models.UNWEIGHTED, 15))
    auc = evaluation.roc_auc(models.score(model, val, ["SK_ID_CURR", "TARGET"])).first().auc
    assert auc > 0.8


def test_training_stops_at_the_first_peak():
    from loanlens.operators.rounds import stopping_round
    peaks = [(r, 0.7 if r == 10 else 0.8 if r == 300 else 0.5) for r in range(1, 501)]
    assert stopping_round(peaks, 200) == (10, True)
    assert stopping_round(peaks[:250], 200) == (10, True)
    assert stopping_round(peaks[:100], 200) == (10, False)
    assert stopping_round(peaks, 400) == (300, False)


def test_reports_cover_the_validation_clients(spark, sf001, small):
    n = small[0].val.count()
    r = model_jobs.train_unweighted_report(spark, sf001).first()
    assert r.val_rows == n == r.tn + r.fp + r.fn + r.tp
    assert 0 <= r.auc <= 1 and 0 <= r.brier_isotonic <= r.brier + 1e-9
    table = model_jobs.calibrate_weighted_report(spark, sf001)
    rows = sorted(table.collect(), key=lambda x: x.threshold)
    assert rows and all(a.recall >= b.recall for a, b in zip(rows, rows[1:]))


def test_early_stopping_reports_the_kept_round(spark, sf001, small, monkeypatch):
    monkeypatch.setattr(model_jobs, "PATIENCE", 2)
    monkeypatch.setattr(model_jobs, "MAX_ROUNDS", 8)
    r = model_jobs.train_weighted_early_stop(spark, sf001).first()
    assert 1 <= r.best_round <= 8 and 0 <= r.val_auc <= 1


def test_every_new_applicant_gets_a_decision(spark, sf001, small):
    rows = model_jobs.score_new_applicants(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/application_test.parquet").count()
    assert all(r.decision for r in rows)


def test_attribution_reports_rank_features(spark, sf001, small):
    top = sorted(model_jobs.global_attribution_report(spark, sf001).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in top] == list(range(1, 21))
    assert all(a.mean_abs_attribution >= b.mean_abs_attribution for a, b in zip(top, top[1:]))
    spread = sorted(model_jobs.attribution_summary(spark, sf001).collect(), key=lambda r: r["rank"])
    assert [r.feature for r in spread] == [r.feature for r in top]
    assert all(r.q05 <= r.q50 <= r.q95 for r in spread)
    sample = model_jobs.explain_unweighted_sample(spark, sf001, n=30).collect()
    assert len(sample) == 20 and all(r.value_corr is None or abs(r.value_corr) <= 1 + 1e-9 for r in sample)


def test_sampled_attributions_reach_the_probability(spark, sf001, small):
    rows = model_jobs.kernel_attributions(spark, sf001, n=5).collect()
    scores = {r.SK_ID_CURR: r.score for r in small[0].val_scores().collect()}
    totals = {}
    for r in rows:
        totals[r.SK_ID_CURR] = totals.get(r.SK_ID_CURR, r.base_value) + r.attribution
    assert len(totals) == 5 and all(abs(scores[k] - v) < 1e-6 for k, v in totals.items())


def test_policy_audit_covers_every_client_in_each_variable(spark, sf001, small):
    rows = model_jobs.audit_policy_by_group(spark, sf001).collect()
    _, md = small
    n, defaults = md.val.count(), md.val.where("TARGET = 1").count()
    for variable in {r.variable for r in rows}:
        groups = [r for r in rows if r.variable == variable]
        assert sum(r.clients for r in groups) == n and sum(r.defaults for r in groups) == defaults
        assert all(math.isclose(r.accepted_share + r.review_share + r.rejected_share, 1) for r in groups)
    assert len({r.variable for r in rows}) == 5


def test_refused_applicants_get_reasons(spark, sf001, small):
    from loanlens.operators import policy
    # Few rounds leave most scores near one half, so all three decisions need not occur.
    decided = {r.SK_ID_CURR: r for r in model_jobs.score_new_applicants(spark, sf001).collect()}
    by_client = {}
    for r in model_jobs.justify_new_decisions(spark, sf001).collect():
        by_client.setdefault(r.SK_ID_CURR, []).append(r)
    assert set(by_client) <= {k for k, r in decided.items() if r.decision != policy.ACCEPT}
    assert by_client
    for client, rows in by_client.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 9
        assert all(a.attribution >= b.attribution for a, b in zip(rows, rows[1:])) and rows[-1].attribution > 0
        assert {(r.decision, r.score) for r in rows} == {(decided[client].decision, decided[client].score)}


def test_the_better_model_is_chosen_and_saved(spark, sf001, small):
    from loanlens.session import workspace
    from loanlens.sources import landing
    rows = {r.model: r for r in model_jobs.choose_model_and_threshold(spark, sf001).collect()}
    best = max(rows.values(), key=lambda r: (r.auc, r.model == "unweighted"))
    assert [r.model for r in rows.values() if r.chosen] == [best.model]
    assert {r.val_rows for r in rows.values()} == {small[0].val.count()}
    base = workspace(spark, "chosen")
    run = f"{base}/{landing.list_dirs(spark, base)[-1]}"
    assert [tuple(r) for r in spark.read.parquet(f"{run}/threshold").collect()] == [(best.model, best.threshold)]
    assert PipelineModel.load(f"{run}/model").stages


def test_attributions_carry_the_raw_values(spark, sf001, small):
    _, md = small
    name = models.feature_names(md.model)[0]
    raw = {r[0]: r[1] for r in md.val.select("SK_ID_CURR", F.col(name).cast("double")).collect()}
    rows = model_jobs._attributions(md, md.val).where(F.col("feature") == name).collect()
    assert len(rows) == len(raw) and all(r.num_value == raw[r.SK_ID_CURR] for r in rows)


def test_arriving_applications_are_scored_like_a_batch(spark, sf001, small, tmp_path):
    """The stream stops after the first file and goes on with the others; one application is sent again and one is of a
    client without any history, with a category that no training client had (both made up for the test)."""
    from loanlens.plans.feature_jobs import stored_histories
    from loanlens.streaming import jobs as streams

    _, md = small
    new = spark.read.parquet(f"{sf001}/application_test.parquet")
    odd = new.limit(1).withColumn("SK_ID_CURR", F.lit(-7).cast("long")).withColumn("NAME_INCOME_TYPE", F.lit("Astronaut"))
    table, checkpoint = streams.stream_paths(str(tmp_path / "out"))
    for rows in (new.where("SK_ID_CURR % 2 = 0"), new.where("SK_ID_CURR % 2 = 1").union(new.limit(5)).union(odd)):
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        arriving = spark.readStream.schema(new.schema).parquet(str(tmp_path / "in"))
        streams.start_scoring_stream(arriving, stored_histories(spark, sf001), md.model, table, checkpoint).awaitTermination()
    got = {r.SK_ID_CURR: (r.score, r.decision) for r in spark.read.parquet(table).collect()}
    assert spark.read.parquet(table).count() == len(got) and 0 <= got.pop(-7)[0] <= 1
    want = {r.SK_ID_CURR: (pytest.approx(r.score, abs=1e-9), r.decision) for r in model_jobs.score_new_applicants(spark, sf001).collect()}
    assert got == want
