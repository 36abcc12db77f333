"""Streaming jobs: the final tables equal the batch jobs, across a stop and restart."""

from __future__ import annotations

import os
import tempfile

from support import assert_rows_match

from loanlens.operators import features as feat
from loanlens.operators import policy
from loanlens.streaming import jobs as streams


def _split_into_files(df, folder, parts):
    """Write a table as several files in arrival order, one folder per part."""
    paths = []
    for i, part in enumerate(df.randomSplit([1.0] * parts, seed=11)):
        p = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stage(spark, src_paths, dest, upto):
    """Expose the first ``upto`` parts in the folder the stream reads."""
    for p in src_paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(dest, f"{os.path.basename(p)}-{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


def test_installment_stream_matches_batch_after_restart(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-inst-")
    inst = spark.read.parquet(f"{odd_dir}/installments.parquet")
    prev = spark.read.parquet(f"{odd_dir}/previous_application.parquet")
    parts = _split_into_files(inst, os.path.join(work, "parts"), 3)
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    table, checkpoint = streams.stream_paths(os.path.join(work, "out"))
    for upto in (1, 3):
        _stage(spark, parts, incoming, upto)
        rows = spark.readStream.schema(inst.schema).option("maxFilesPerTrigger", 1).parquet(incoming)
        streams.start_installment_stream(rows, prev, table, checkpoint).awaitTermination()
    got = streams.current_installment_features(spark, table, prev)
    want = feat.installment_features(inst, prev)
    assert_rows_match(got.collect(), want.select(got.columns).collect(), rel=1e-9, abs_=1e-9)


def test_decision_stream_one_row_per_client_after_restart(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-dec-")
    app = spark.read.parquet(f"{odd_dir}/application.parquet").selectExpr(
        "SK_ID_CURR", "floor(1000 * pow(1 - nanvl(EXT_SOURCE_2, NULL), 3)) / 1000 AS score")
    parts = _split_into_files(app, os.path.join(work, "parts"), 3)
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    table, checkpoint = streams.stream_paths(os.path.join(work, "out"))
    for upto in (2, 3):
        _stage(spark, parts, incoming, upto)
        rows = spark.readStream.schema(app.schema).option("maxFilesPerTrigger", 1).parquet(incoming)
        streams.start_decision_stream(rows, table, checkpoint).awaitTermination()
    got = spark.read.parquet(table)
    want = policy.decision_policy(app.dropDuplicates(["SK_ID_CURR"]))
    assert got.count() == app.select("SK_ID_CURR").distinct().count()
    assert_rows_match(got.collect(), want.select(got.columns).collect())
