"""Streaming jobs over a folder of source tables."""

from __future__ import annotations

import posixpath

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from loanlens.plans import model_jobs
from loanlens.plans.feature_jobs import stored_histories
from loanlens.plans.sampling_jobs import source_key
from loanlens.session import workspace
from loanlens.sources.tables import read_table, stream_table
from loanlens.streaming import jobs as streams


def stream_installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read instalments as a stream (previous applications fixed), keep the
    per-client state in the checkpoint, and return the current features.

    A rerun resumes from the checkpoint: rows already counted are not read again.
    """
    streams.use_rocksdb_state(spark)
    previous = read_table(spark, data_dir, "previous_application")
    rows = stream_table(spark, data_dir, "installments")
    table, checkpoint = streams.stream_paths(
        workspace(spark, "streams", "installment_features", source_key(data_dir)))
    streams.start_installment_stream(rows, previous, table, checkpoint).awaitTermination()
    return streams.current_installment_features(spark, table, previous)


def stream_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read new applications as a stream, score them with the saved class-weighted model and their clients' stored
    histories, and return the decisions so far. Another model, or another state of the history tables, starts a table
    of its own."""
    streams.use_rocksdb_state(spark)
    path = model_jobs.weighted(spark, data_dir).path
    table, checkpoint = streams.stream_paths(
        workspace(spark, "streams", "model_scores", source_key(data_dir, posixpath.basename(posixpath.dirname(path)))))
    streams.start_scoring_stream(stream_table(spark, data_dir, "application_test"), stored_histories(spark, data_dir),
                                 PipelineModel.load(path), table, checkpoint).awaitTermination()
    return spark.read.parquet(table)
