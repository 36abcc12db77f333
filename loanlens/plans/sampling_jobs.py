"""Sampling, splitting, subset and landing jobs."""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import sampling
from loanlens.plans.feature_jobs import feature_table
from loanlens.session import workspace
from loanlens.sources import landing
from loanlens.sources.tables import SOURCE_TABLES, load_tables, read_table

CLIENT = "SK_ID_CURR"
SUBSET_SIZES = [1_000, 10_000, 50_000]


def source_key(data_dir: str, *params) -> str:
    """A short stable key naming the outputs derived from one input folder."""
    text = "|".join([posixpath.normpath(data_dir), *map(str, params)])
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def sample_clients(spark: SparkSession, data_dir: str, n: int = 5_000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, clients)`` applicants, a seeded simple random sample."""
    return sampling.sample_keys(read_table(spark, data_dir, "application"), n, seed)


def split_ids(spark: SparkSession, data_dir: str, val_share: float = 0.2, seed: int = 42) -> DataFrame:
    """The stratified train / validation split of distinct applicants."""
    app = read_table(spark, data_dir, "application")
    return sampling.stratified_split(app.select(CLIENT, "TARGET"), "TARGET", CLIENT, val_share, seed)


def _latest_complete_split(spark: SparkSession, base: str) -> str | None:
    for run in reversed(landing.list_dirs(spark, base)):
        path = posixpath.join(base, run)
        if (landing.complete(spark, posixpath.join(path, "train_ids"))
                and landing.complete(spark, posixpath.join(path, "val_ids"))):
            return path
    return None


def make_split_ids(spark: SparkSession, data_dir: str, val_share: float = 0.2,
                   seed: int = 42) -> DataFrame:
    """Train and validation key lists, written once and reused.

    When both lists of an earlier run exist nothing is recomputed; when
    only one exists (an interrupted run) both are written again, to a new
    run folder.
    """
    base = workspace(spark, "splits", source_key(data_dir, val_share, seed))
    done = _latest_complete_split(spark, base)
    if done is None:
        run = landing.new_run(base)
        split = split_ids(spark, data_dir, val_share, seed).cache()
        for name, label in (("train_ids", "train"), ("val_ids", "val")):
            landing.write_csv(split.where(F.col("split") == label).select(CLIENT),
                              posixpath.join(run, name))
        split.unpersist()
        done = run
    schema = f"{CLIENT} long"
    read = spark.read.option("header", True).schema(schema)
    return (read.csv(posixpath.join(done, "train_ids")).withColumn("split", F.lit("train"))
            .unionByName(read.csv(posixpath.join(done, "val_ids")).withColumn("split", F.lit("val"))))


def make_nested_subsets(spark: SparkSession, data_dir: str, sizes: list[int] = SUBSET_SIZES,
                        seed: int = 42) -> DataFrame:
    """Three nested seeded subsets of the feature table, each written as a
    feature table; returns ``(subset_size, SK_ID_CURR)``."""
    features = feature_table(spark, data_dir).persist()
    members = sampling.nested_subsets(features, sizes, seed).persist()
    run = landing.new_run(workspace(spark, "subsets", source_key(data_dir, seed)))
    for size in sorted(sizes):
        keys = members.where(F.col("subset_size") == F.lit(size)).select(CLIENT)
        (features.join(keys, CLIENT, "left_semi")
         .write.parquet(posixpath.join(run, f"features_{size}")))
    return members


def land_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every source table into a new landing run as CSV with a header,
    and report the rows and columns of each."""
    run = landing.new_run(workspace(spark, "landing"))
    report = landing.land_tables(load_tables(spark, data_dir, SOURCE_TABLES), run)
    print(f"land_raw_tables: landed {len(report)} tables under {run}")
    return spark.createDataFrame(report, "table_name string, rows bigint, columns bigint")
