"""Structured Streaming jobs: decisions and instalment features kept current.

Both jobs keep their progress (and aggregate state) in a checkpoint under
the shared folder, so a stopped job resumes where it left off and the
final tables equal those of one uninterrupted run.
"""

from __future__ import annotations

import posixpath

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlens.operators import features as feat
from loanlens.operators import models, policy

CLIENT = "SK_ID_CURR"
BATCH = "_batch"
# Sums carried in the streaming state, per client (decomposable, so rows can
# arrive in any order and batching).
CLIENT_SUMS = feat.INSTALLMENT_SUMS
CLIENT_MAX = ["dpd_max_all", "last_late_day"]
CLIENT_TOTALS = ["paid", "due"]


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large keyed state on local disk (RocksDB) rather than the JVM heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def start_decision_stream(scored: DataFrame, table: str, checkpoint: str,
                          available_now: bool = True, **trigger) -> StreamingQuery:
    """Apply the three-way policy to a stream of ``(SK_ID_CURR, score)`` and
    append one decision per client to ``table``.

    A re-sent application adds no row: client keys already decided are kept
    in the streaming state. The file sink commits each batch once, so a
    restart from the checkpoint neither loses nor repeats a client.
    """
    decided = policy.decision_policy(scored.dropDuplicates([CLIENT]))
    writer = (decided.writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(**trigger)
    return writer.start()


def start_scoring_stream(applications: DataFrame, histories: DataFrame, model: PipelineModel, table: str, checkpoint: str,
                         available_now: bool = True, **trigger) -> StreamingQuery:
    """Score a stream of applications with a saved model and append one decision per client to ``table``.

    Each application gets its client's row of ``histories``, which may be missing. Clients are made distinct before
    they are scored, so a re-sent application costs nothing.
    """
    arrived = applications.where(F.col(CLIENT).isNotNull()).dropDuplicates([CLIENT])
    scored = models.score(model, arrived.join(histories, CLIENT, "left"), [CLIENT])
    writer = (policy.decision_policy(scored).writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(**trigger)
    return writer.start()


def installment_state(installments: DataFrame, previous: DataFrame) -> DataFrame:
    """Streaming per-client sums of instalment rows, bridged to owners
    through the (static) distinct loan keys of ``previous_application``."""
    owners = feat.loan_owners(previous)
    # Ownership comes from previous_application; the stream's own client column is ignored.
    rows = installments.select(feat.LOAN, "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT",
                               "AMT_PAYMENT").join(owners, feat.LOAN)
    dpd = feat.installment_dpd(rows)
    due_day = feat.present("DAYS_INSTALMENT")
    recent = due_day >= feat.INST_RECENT_DAYS
    late = dpd > 0
    flag = feat.flag
    return rows.groupBy(CLIENT).agg(
        F.count(F.lit(1)).alias("rows_all"),
        F.sum(flag(late)).cast("long").alias("late_all"),
        F.sum(dpd).alias("dpd_sum_all"),
        F.count(dpd).alias("dpd_n_all"),
        F.max(dpd).alias("dpd_max_all"),
        F.sum(feat.present("AMT_PAYMENT")).alias("paid"),
        F.sum(feat.present("AMT_INSTALMENT")).alias("due"),
        F.sum(flag(recent)).cast("long").alias("rows_rec"),
        F.sum(flag(recent & late)).cast("long").alias("late_rec"),
        F.sum(F.when(recent, dpd)).alias("dpd_sum_rec"),
        F.count(F.when(recent, dpd)).alias("dpd_n_rec"),
        F.max(F.when(late, due_day)).alias("last_late_day"))


def start_installment_stream(installments: DataFrame, previous: DataFrame, table: str,
                             checkpoint: str, available_now: bool = True, **trigger) -> StreamingQuery:
    """Keep per-client instalment sums current in the streaming state and
    append each batch's changed clients, with their current features and the
    batch id, to ``table``."""

    def append(batch: DataFrame, batch_id: int) -> None:
        (feat.installment_client_features(batch)
         .withColumn(BATCH, F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(table))

    writer = (installment_state(installments, previous).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(append))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(**trigger)
    return writer.start()


def current_installment_features(spark: SparkSession, table: str, previous: DataFrame) -> DataFrame:
    """The instalment features now: each client's row from the latest batch
    that changed it (a replayed batch writes identical rows), and for every
    other client of ``previous_application`` the features of no rows."""
    cols = feat.INSTALLMENT_FEATURES
    latest = (spark.read.parquet(table).groupBy(CLIENT)
              .agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_s"))
              .select(CLIENT, *[F.col(f"_s.{c}").alias(c) for c in cols]))
    clients = feat.loan_owners(previous).select(CLIENT).distinct()
    empty = clients.join(latest, CLIENT, "left_anti").select(
        CLIENT, *[F.lit(0).cast("long").alias(c) for c in CLIENT_SUMS],
        *[F.lit(None).cast("double").alias(c) for c in CLIENT_MAX + CLIENT_TOTALS])
    return latest.unionByName(feat.installment_client_features(empty).select(CLIENT, *cols))


def stream_paths(base: str) -> tuple[str, str]:
    return posixpath.join(base, "table"), posixpath.join(base, "checkpoint")
