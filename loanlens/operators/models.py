"""Boosted-tree default models with MLlib.

A model is a ``PipelineModel``: alphabetical category indexes for the
string columns (one shared index for unseen or missing values), a fill of
missing numbers with a value below every real one (trees can then route
missing values on their own), the feature vector, and MLlib's
gradient-boosted trees. Category mapping and feature order travel inside
the saved pipeline, so a reloaded model scores exactly like the original.
"""

from __future__ import annotations

import hashlib
import posixpath
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from loanlens.functions.trees import Ensemble, ensemble_from_nodes
from loanlens.session import ensure_checkpoint_dir, workspace
from loanlens.sources import landing

CLIENT = "SK_ID_CURR"
LABEL = "TARGET"
# Stands in for a missing number: below every real value, so a split can
# send missing values their own way.
MISSING_FILL = -1.0e300
WEIGHT = "_weight"
#: Training rows that are worth a task of their own, and the most that a task holds. Each round of boosting
#: runs some fifteen short stages, so tasks beyond the cluster's cores only add to its time.
TASK_ROWS, MOST_TASK_ROWS = 2_000, 250_000


@dataclass(frozen=True)
class BoostingParams:
    rounds: int
    step: float
    depth: int
    subsample: float
    feature_fraction: float
    seed: int
    min_rows_per_leaf: int = 1
    weighted: bool = False


# Unweighted trees: 300 rounds, rate 0.05, depth 6, 0.8 of rows and features.
UNWEIGHTED = BoostingParams(rounds=300, step=0.05, depth=6, subsample=0.8, feature_fraction=0.8, seed=42)
# Class-weighted trees: 493 rounds, rate 0.03, at least 50 rows per leaf; 64
# leaves become depth 6 in a depth-wise learner.
WEIGHTED = BoostingParams(rounds=493, step=0.03, depth=6, subsample=0.8, feature_fraction=0.8, seed=42,
                          min_rows_per_leaf=50, weighted=True)


@dataclass
class FeatureSpec:
    numeric: list[str]
    categorical: list[str]

    @property
    def names(self) -> list[str]:
        """Feature names in model-vector order."""
        return self.numeric + self.categorical

    @staticmethod
    def of(df: DataFrame, key: str = CLIENT, label: str = LABEL) -> "FeatureSpec":
        num, cat = [], []
        for f in df.schema.fields:
            if f.name in (key, label, WEIGHT):
                continue
            if isinstance(f.dataType, StringType):
                cat.append(f.name)
            elif isinstance(f.dataType, NumericType):
                num.append(f.name)
        return FeatureSpec(num, cat)


def _num_col(c: str) -> str:
    return f"{c}__num"


def _idx_col(c: str) -> str:
    return f"{c}__idx"


def add_class_weights(train: DataFrame, label: str = LABEL) -> tuple[DataFrame, float]:
    """Weight positives by training negatives / positives (one aggregate)."""
    row = train.agg(F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("neg"),
                    F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos")).first()
    w = float(row["neg"]) / float(row["pos"]) if row["pos"] else 1.0
    return train.withColumn(WEIGHT, F.when(F.col(label) == 1, F.lit(w)).otherwise(F.lit(1.0))), w


def spread(vectors: DataFrame, rows: int) -> DataFrame:
    """The rows in equal parts: one for each core at most, unless a part would then be too large."""
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    return vectors.repartition(max(1, min(cores, -(-rows // TASK_ROWS)), -(-rows // MOST_TASK_ROWS)))


def fit_model(train: DataFrame, params: BoostingParams, label: str = LABEL,
              key: str = CLIENT) -> PipelineModel:
    """Fit the feature pipeline and boosted trees on the training rows."""
    spark = train.sparkSession
    ensure_checkpoint_dir(spark)
    spec = FeatureSpec.of(train, key, label)
    data = train.withColumn(label, F.col(label).cast("double"))
    if params.weighted:
        data, _ = add_class_weights(data, label)
    data = data.persist()
    indexer = StringIndexer(inputCols=spec.categorical, outputCols=[_idx_col(c) for c in spec.categorical],
                            stringOrderType="alphabetAsc", handleInvalid="keep").fit(data)
    fills = ", ".join(
        f"coalesce(nanvl(CAST(`{c}` AS DOUBLE), CAST(NULL AS DOUBLE)), CAST({MISSING_FILL} AS DOUBLE)) "
        f"AS `{_num_col(c)}`" for c in spec.numeric)
    filler = SQLTransformer(statement=f"SELECT *, {fills} FROM __THIS__")
    assembler = VectorAssembler(inputCols=[_num_col(c) for c in spec.numeric]
                                + [_idx_col(c) for c in spec.categorical], outputCol="features")
    prepared = PipelineModel([indexer, filler, assembler])
    kept = [label, WEIGHT] if params.weighted else [label]
    vectors = spread(prepared.transform(data).select(*kept, "features"), data.count()).persist()
    vectors.count()
    data.unpersist()
    arity = max([len(labels) + 1 for labels in indexer.labelsArray] + [2])
    gbt = GBTClassifier(labelCol=label, featuresCol="features", maxIter=params.rounds,
                        stepSize=params.step, maxDepth=params.depth,
                        subsamplingRate=params.subsample,
                        featureSubsetStrategy=str(params.feature_fraction),
                        minInstancesPerNode=params.min_rows_per_leaf,
                        maxBins=max(32, arity), seed=params.seed, lossType="logistic")
    if params.weighted:
        gbt = gbt.setWeightCol(WEIGHT)
    trees = gbt.fit(vectors)
    vectors.unpersist()
    return PipelineModel([indexer, filler, assembler, trees])


def booster(model: PipelineModel) -> GBTClassificationModel:
    return model.stages[-1]


def feature_names(model: PipelineModel) -> list[str]:
    """Original column names in model-vector order."""
    names = []
    for c in model.stages[2].getInputCols():
        names.append(c[: -len("__num")] if c.endswith("__num") else c[: -len("__idx")])
    return names


def categorical_features(model: PipelineModel) -> set[str]:
    return set(model.stages[0].getInputCols())


def feature_vectors(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``x``, the model's input vector as an array."""
    prepared = PipelineModel(model.stages[:-1]).transform(df)
    return prepared.select(*keep, vector_to_array("features").alias("x"))


def score(model: PipelineModel, df: DataFrame, keep: list[str] | None = None,
          output: str = "score") -> DataFrame:
    """The default probability of each row."""
    keep = keep if keep is not None else [c for c in (CLIENT, LABEL) if c in df.columns]
    return model.transform(df).select(*keep, vector_to_array("probability")[1].alias(output))


def model_fingerprint(params: BoostingParams, *parts: str) -> str:
    """Names a saved model by its parameters, its input and this module's code."""
    code = hashlib.sha1(Path(__file__).read_bytes()).hexdigest()[:12]
    text = "|".join([repr(sorted(asdict(params).items())), code, *parts])
    return hashlib.sha1(text.encode()).hexdigest()[:16]


DONE = "_MODEL_COMPLETE"


def save_model(spark: SparkSession, model: PipelineModel, base: str) -> str:
    """Save to a new run folder under ``base`` and mark it complete."""
    run = landing.new_run(base)
    path = posixpath.join(run, "model")
    model.write().save(path)
    landing.touch(spark, posixpath.join(run, DONE))
    return path


def latest_model_path(spark: SparkSession, base: str) -> str | None:
    for run in reversed(landing.list_dirs(spark, base)):
        if landing.exists(spark, posixpath.join(base, run, DONE)):
            return posixpath.join(base, run, "model")
    return None


def fit_or_load(spark: SparkSession, name: str, train: DataFrame, params: BoostingParams,
                source: str) -> tuple[PipelineModel, str]:
    """The saved model for these parameters and input, fitted and saved
    first if there is none. Returns the model and its folder."""
    base = workspace(spark, "models", f"{name}-{model_fingerprint(params, source)}")
    path = latest_model_path(spark, base)
    if path is None:
        path = save_model(spark, fit_model(train, params), base)
    return PipelineModel.load(path), path


def fit_or_load_all(spark: SparkSession, wanted: dict[str, DataFrame], params: BoostingParams, source: str) -> dict[str, PipelineModel]:
    """A saved or new model for each name and its training rows. New ones are fitted side by side: a round of boosting is
    many small steps, which leave most of a cluster idle."""
    fit = inheritable_thread_target(spark)(lambda name: fit_or_load(spark, name, wanted[name], params, source)[0])
    with ThreadPoolExecutor(max(1, len(wanted))) as pool:
        return dict(zip(wanted, pool.map(fit, wanted)))


def load_ensemble(spark: SparkSession, model_path: str, model: PipelineModel) -> Ensemble:
    """The saved trees as NumPy arrays (bounded by the model's size)."""
    stages = posixpath.join(model_path, "stages")
    gbt_dir = next(d for d in landing.list_dirs(spark, stages) if "GBT" in d)
    nodes = spark.read.parquet(posixpath.join(stages, gbt_dir, "data")).select(
        "treeID", "nodeData.id", "nodeData.prediction",
        F.col("nodeData.impurityStats")[0].alias("cover"),
        "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        "nodeData.split.leftCategoriesOrThreshold", "nodeData.split.numCategories").collect()
    gbt = booster(model)
    return ensemble_from_nodes([tuple(r) for r in nodes], list(gbt.treeWeights), gbt.numFeatures)


def with_rounds(params: BoostingParams, rounds: int) -> BoostingParams:
    return replace(params, rounds=rounds)
