"""Model jobs: training, scoring, calibration reports and explanations.

Every job reads the stored client feature table (built first when a source table has changed), splits it with the stratified
train / validation split of the applicants, and uses the saved model for
its parameters and input (fitting and saving it first when there is none).
"""

from __future__ import annotations

import hashlib
import inspect
import posixpath
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import trees
from loanlens.operators import calibration, evaluation, explain, models, policy, rounds, sampling
from loanlens.plans.feature_jobs import feature_store, feature_table, stored_feature_table
from loanlens.plans.sampling_jobs import split_ids
from loanlens.session import workspace
from loanlens.sources import landing

CLIENT = "SK_ID_CURR"
LABEL = "TARGET"
REJECT_CUT = 0.59
RISKY_CUT = 0.2
# Early stopping: evaluate up to this many rounds, stop after this many without gain.
MAX_ROUNDS = 5_000
PATIENCE = 200
LOG_EVERY = 100


def split_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored features of training and of validation clients."""
    labelled = stored_feature_table(spark, data_dir).join(split_ids(spark, data_dir), CLIENT)
    return tuple(labelled.where(F.col("split") == part).drop("split") for part in ("train", "val"))


class ModelData:
    """Feature table, split and saved model of one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str, params: models.BoostingParams):
        self.spark, self.data_dir, self.name, self.params = spark, data_dir, name, params
        self.train, self.val = split_features(spark, data_dir)
        self.model, self.path = models.fit_or_load(spark, name, self.train, params,
                                                   feature_store(spark, data_dir))
        self._ensemble = None

    @property
    def ensemble(self):
        if self._ensemble is None:
            self._ensemble = models.load_ensemble(self.spark, self.path, self.model)
        return self._ensemble

    def val_scores(self) -> DataFrame:
        return models.score(self.model, self.val, [CLIENT, LABEL])


def unweighted(spark: SparkSession, data_dir: str) -> ModelData:
    return ModelData(spark, data_dir, "unweighted", models.UNWEIGHTED)


def weighted(spark: SparkSession, data_dir: str) -> ModelData:
    return ModelData(spark, data_dir, "weighted", models.WEIGHTED)


def both_models(spark: SparkSession, data_dir: str) -> list[ModelData]:
    """The unweighted and the class-weighted model, fitted side by side."""
    split_features(spark, data_dir)  # stored once, before both ask for them
    with ThreadPoolExecutor(2) as pool:
        return list(pool.map(inheritable_thread_target(spark)(lambda made: made(spark, data_dir)), (unweighted, weighted)))


def _show(title: str, df: DataFrame) -> None:
    print(f"{title}:")
    for r in df.collect():
        print("  " + ", ".join(f"{k}={v}" for k, v in r.asDict().items()))


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted boosted trees; validation clients with their default probability."""
    return unweighted(spark, data_dir).val_scores()


def train_boosted_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted boosted trees; validation clients with their (inflated) probability."""
    return weighted(spark, data_dir).val_scores()


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the unweighted model, load it back in a new session, and score
    the validation clients with both copies."""
    md = unweighted(spark, data_dir)
    before = md.val_scores().select(CLIENT, F.col("score").alias("score_before"))
    run = landing.new_run(workspace(spark, "roundtrip"))
    md.model.write().save(posixpath.join(run, "model"))
    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(posixpath.join(run, "model"))
    split = split_ids(fresh, data_dir)
    val = feature_table(fresh, data_dir).join(split.where(F.col("split") == "val").select(CLIENT), CLIENT)
    models.score(reloaded, val, [CLIENT], "score_after").write.parquet(posixpath.join(run, "scores_after"))
    after = spark.read.parquet(posixpath.join(run, "scores_after"))
    return before.join(after, CLIENT)


def score_new_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the applicants with unknown outcome with the saved class-weighted
    model and apply the three-way policy; the decisions are written out."""
    md = weighted(spark, data_dir)
    model = PipelineModel.load(md.path)
    new = feature_table(spark, data_dir, applicants="application_test")
    decided = policy.decision_policy(models.score(model, new, [CLIENT]))
    run = landing.new_run(workspace(spark, "decisions"))
    decided.write.parquet(run)
    return spark.read.parquet(run)


def justify_new_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why new applicants are not accepted outright: for each one, the features that raise the
    class-weighted model's risk most. The attributions of all new applicants are stored."""
    md = weighted(spark, data_dir)
    new = stored_feature_table(spark, data_dir, "application_test")
    decided = policy.decision_policy(models.score(md.model, new, [CLIENT]))
    state = posixpath.basename(feature_store(spark, data_dir, "application_test"))
    reasons = explain.strongest_reasons(_stored_attributions(md, new, f"new_applicants-{state}"))
    return (reasons.join(decided.where(F.col("decision") != policy.ACCEPT), CLIENT)
            .select(CLIENT, "decision", "score", "rank", "feature", "value", "attribution"))


def choose_model_and_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the unweighted and the class-weighted model on the validation clients, each with the
    reject threshold that suits its own scores. The one with the higher AUC is saved with its threshold."""
    fitted, rows = both_models(spark, data_dir), []
    for md in fitted:
        scored = md.val_scores().persist()
        best = evaluation.best_fbeta_threshold(scored).first()
        brier = evaluation.brier_score(scored).first()
        rows.append((md.name, brier.n, evaluation.roc_auc(scored).first().auc, brier.brier,
                     *((best.threshold, best.f2, best.fp_rate, best.recall) if best else (None,) * 4)))
        scored.unpersist()
    chosen = int((rows[1][2] or 0) > (rows[0][2] or 0))
    result = spark.createDataFrame(
        [(*r, i == chosen) for i, r in enumerate(rows)],
        "model string, val_rows bigint, auc double, brier double, threshold double, f2 double, "
        "fp_rate double, recall double, chosen boolean")
    run = landing.new_run(workspace(spark, "chosen"))
    fitted[chosen].model.write().save(posixpath.join(run, "model"))
    result.where("chosen").select("model", "threshold").write.parquet(posixpath.join(run, "threshold"))
    return result


def audit_policy_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions and errors of the three-way policy for groups of validation clients, by the class-weighted model."""
    md = weighted(spark, data_dir)
    return policy.audit_by_group(models.score(md.model, md.val, [LABEL, *policy.AUDITED]))


def train_unweighted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC, Brier score before and after isotonic calibration, and
    the confusion counts at 0.2; shortlist and calibration curves printed."""
    md = unweighted(spark, data_dir)
    scored = md.val_scores().persist()
    iso = calibration.fit_isotonic(scored)
    calibrated = calibration.apply_isotonic(iso, scored, "score", "calibrated").select(
        CLIENT, LABEL, F.col("calibrated").alias("score"))
    _show("precision and recall by threshold", evaluation.threshold_shortlist(scored))
    _show("calibration curve", evaluation.calibration_curve(scored))
    _show("calibration curve after isotonic calibration", evaluation.calibration_curve(calibrated))
    auc = evaluation.roc_auc(scored).first()
    brier = evaluation.brier_score(scored).first()
    brier_iso = evaluation.brier_score(calibrated).first()
    cm = evaluation.confusion_matrix(scored, RISKY_CUT).first()
    return spark.createDataFrame(
        [(brier.n, auc.auc, brier.brier, brier_iso.brier, cm.tn, cm.fp, cm.fn, cm.tp)],
        "val_rows bigint, auc double, brier double, brier_isotonic double, "
        "tn bigint, fp bigint, fn bigint, tp bigint")


def calibrate_weighted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating table of sigmoid-calibrated validation scores of the
    class-weighted model; AUC and Brier before and after, and the ten best
    thresholds under a 15% false-positive rate, are printed."""
    md = weighted(spark, data_dir)
    scored = md.val_scores().persist()
    a, b, _ = calibration.fit_sigmoid(scored)
    calibrated = calibration.apply_sigmoid(scored, a, b).select(CLIENT, LABEL, F.col("calibrated").alias("score"))
    for title, df in (("before calibration", scored), ("after calibration", calibrated)):
        auc = evaluation.roc_auc(df).first().auc
        brier = evaluation.brier_score(df).first().brier
        print(f"validation {title}: auc={auc} brier={brier}")
    table = evaluation.operating_table(calibrated).persist()
    _show("best thresholds with false-positive rate at most 0.15", evaluation.thresholds_under_fpr(table))
    return table


def train_weighted_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted boosted trees with early stopping on validation AUC.

    The model is fitted to a round cap and the AUC of every prefix of its
    trees is measured; training stops once the best round is followed by
    ``PATIENCE`` rounds without gain, else the cap is raised (up to
    ``MAX_ROUNDS``). The operating table and best thresholds of the kept
    model are written out.
    """
    cap = models.WEIGHTED.rounds
    while True:
        md = ModelData(spark, data_dir, "weighted", models.with_rounds(models.WEIGHTED, cap))
        vectors = models.feature_vectors(md.model, md.val, [CLIENT, LABEL])
        aucs = rounds.round_aucs(vectors, md.ensemble)
        best_round, stopped = rounds.stopping_round(aucs, PATIENCE)
        for r, a in aucs:
            if r % LOG_EVERY == 0:
                print(f"round {r}: validation auc {a:.6f}")
        if stopped or cap >= MAX_ROUNDS:
            break
        cap = min(MAX_ROUNDS, max(2 * cap, best_round + PATIENCE))
    ensemble = md.ensemble

    def best_scores(batches):
        import pandas as pd
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.vstack(pdf["x"].to_numpy())
            yield pd.DataFrame({CLIENT: pdf[CLIENT], LABEL: pdf[LABEL],
                                "score": ensemble.probability(X, best_round)})

    scored = vectors.mapInPandas(best_scores, f"{CLIENT} long, {LABEL} int, score double").persist()
    exact = evaluation.roc_auc(scored).first().auc
    run = landing.new_run(workspace(spark, "early_stop"))
    table = evaluation.operating_table(scored)
    table.write.parquet(posixpath.join(run, "operating_table"))
    evaluation.thresholds_under_fpr(spark.read.parquet(posixpath.join(run, "operating_table"))).write.parquet(
        posixpath.join(run, "best_thresholds"))
    print(f"early stopping: best round {best_round} of {cap}, validation auc {exact}")
    return spark.createDataFrame([(best_round, exact)], "best_round bigint, val_auc double")


def _attributions(md: ModelData, rows: DataFrame) -> DataFrame:
    names = models.feature_names(md.model)
    shown = F.array(*[F.col(f"`{c}`").cast("string") for c in names])
    vectors = models.feature_vectors(md.model, rows.withColumn("shown", shown), [CLIENT, "shown"])
    return explain.tree_attributions(vectors, md.ensemble, names, models.categorical_features(md.model),
                                     models.MISSING_FILL)


def _stored_attributions(md: ModelData, rows: DataFrame, folder: str) -> DataFrame:
    """Attributions written once to the shared folder and read back, so the
    summaries reuse them instead of recomputing the trees. Other code for them leads to another folder."""
    code = hashlib.sha1("".join(map(inspect.getsource, (explain, trees))).encode()).hexdigest()[:12]
    base = workspace(md.spark, "attributions", folder, posixpath.basename(posixpath.dirname(md.path)), code)
    for run in reversed(landing.list_dirs(md.spark, base)):
        path = posixpath.join(base, run)
        if landing.complete(md.spark, path):
            return md.spark.read.parquet(path)
    path = landing.new_run(base)
    _attributions(md, rows).write.parquet(path)
    return md.spark.read.parquet(path)


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tree Shapley values of the class-weighted model for every
    validation client and feature, in log-odds; stored keyed by client."""
    md = weighted(spark, data_dir)
    return _stored_attributions(md, md.val, "weighted_validation").select(
        CLIENT, "feature", "value", "attribution", "base_value")


def global_attribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty features with the largest mean absolute attribution."""
    md = weighted(spark, data_dir)
    att = _stored_attributions(md, md.val, "weighted_validation")
    return explain.mean_abs_ranking(att, 20).withColumnRenamed("mean_abs", "mean_abs_attribution")


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread and direction of the attributions of the top twenty features."""
    md = weighted(spark, data_dir)
    return explain.attribution_summary(_stored_attributions(md, md.val, "weighted_validation"), 20)


def explain_client_decisions(spark: SparkSession, data_dir: str, accepted_key: int | None = None,
                             rejected_key: int | None = None) -> DataFrame:
    """Ten-line log-odds breakdown for one accepted and one rejected validation client."""
    md = weighted(spark, data_dir)
    scored = md.val_scores()
    picks = policy.first_per_decision(scored, REJECT_CUT, accepted_key, rejected_key).persist()
    chosen = md.val.join(picks.select(CLIENT), CLIENT, "left_semi")
    att = _attributions(md, chosen).select(CLIENT, "feature", "attribution", "base_value")
    return (explain.waterfall(att).join(picks.select(CLIENT, "decision", F.col("score").alias("probability")), CLIENT)
            .select(CLIENT, "decision", "probability", "rank", "feature", "attribution", "base_value",
                    "cumulative"))


def explain_unweighted_sample(spark: SparkSession, data_dir: str, n: int = 5_000) -> DataFrame:
    """Tree Shapley summary of the unweighted model over a seeded sample of
    validation clients; the sample's attributions are stored."""
    md = unweighted(spark, data_dir)
    keys = sampling.sample_keys(md.val.select(CLIENT), n, 42)
    sample = md.val.join(keys, CLIENT, "left_semi")
    att = _stored_attributions(md, sample, f"unweighted_sample_{n}")
    return explain.importance_with_direction(att, 20)


def _kernel_inputs(md: ModelData, explained: DataFrame, background_n: int = 100, seed: int = 42):
    names = models.feature_names(md.model)
    bg_keys = sampling.sample_keys(md.train.select(CLIENT), background_n, seed, salt="background")
    background = np.array([r.x for r in models.feature_vectors(
        md.model, md.train.join(bg_keys, CLIENT, "left_semi"), [CLIENT]).collect()], dtype=np.float64)
    vectors = models.feature_vectors(md.model, explained, [CLIENT])
    return vectors, background, names


def kernel_attributions(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    """Sampled Shapley values in probability units of the unweighted model for
    a seeded sample of validation clients against 100 training clients."""
    md = unweighted(spark, data_dir)
    keys = sampling.sample_keys(md.val.select(CLIENT), n, 42)
    vectors, background, names = _kernel_inputs(md, md.val.join(keys, CLIENT, "left_semi"))
    return explain.kernel_attributions(vectors, md.ensemble, background, names).select(
        CLIENT, "feature", "attribution", "base_value")


def explain_one_client(spark: SparkSession, data_dir: str, key: int | None = None) -> DataFrame:
    """Ten-line probability breakdown for one risky validation client."""
    md = unweighted(spark, data_dir)
    if key is None:
        risky = md.val_scores().where(F.col("score") >= RISKY_CUT).agg(F.min(CLIENT)).first()[0]
        if risky is None:
            return spark.createDataFrame([], "SK_ID_CURR long, probability double, rank int, feature string, "
                                             "attribution double, base_value double, cumulative double")
        key = int(risky)
    one = md.val.where(F.col(CLIENT) == F.lit(key))
    vectors, background, names = _kernel_inputs(md, one)
    att = explain.kernel_attributions(vectors, md.ensemble, background, names)
    prob = att.select(CLIENT, "probability").distinct()
    return (explain.waterfall(att.select(CLIENT, "feature", "attribution", "base_value"))
            .join(prob, CLIENT)
            .select(CLIENT, "probability", "rank", "feature", "attribution", "base_value", "cumulative"))
