"""Spark session helpers and the shared workspace folder."""

from __future__ import annotations

import os
import posixpath
import tempfile

from pyspark.sql import SparkSession

WORKDIR_CONF = "spark.loanlens.workdir"


def build_session(app_name: str = "loanlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session tuned for these jobs: adaptive execution with skew-join
    handling, Arrow transfer for the few Python batch steps, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               # Wide reports build hundreds of column expressions on the driver;
               # recording the Python call site of each one costs milliseconds.
               .config("spark.python.sql.dataFrameDebugging.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder for saved models, split lists, landed tables and stream state.

    Uses ``spark.loanlens.workdir`` when set, else a ``loanlens`` folder under
    the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
    """
    base = spark.conf.get(WORKDIR_CONF, None)
    if not base:
        ckpt = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if not ckpt:
            ckpt = spark.sparkContext.getCheckpointDir()
        if not ckpt:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError(
                    "No shared folder configured: set spark.checkpoint.dir "
                    f"or {WORKDIR_CONF}")
            # A single-machine session: its local disk is the shared folder.
            ckpt = os.path.join(tempfile.gettempdir(), "loanlens-local")
        base = posixpath.join(ckpt, "loanlens")
    return posixpath.join(base, *parts) if parts else base


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/DataFrame checkpoints at the shared folder if not yet set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(workspace(spark, "checkpoints"))
