"""Every stage keeps what it should, on documents made up for the test."""

from __future__ import annotations

import os
import random
import shutil

import corpus_pipeline


def test_stages(spark, sf0001, tmp_path):
    rng = random.Random(1)
    prose = " ".join(f"word{rng.randrange(500)}" for _ in range(80))
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").orderBy("item_id").first()["text"]
    rows = [(1, prose, "en", "a", 5), (2, prose + " more", "en", "a", 5), (3, f"intro {item} end", "en", "b", 5),
            (4, "my password: abcdefgh12345", None, None, None), (5, None, "en", "b", 0), (6, "", "en", "b", 0)]
    for name in ("labels", "benchmark"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) == {1, 4, 5, 6}
    assert out[5]["ids"] == [] and 0 < len(out[4]["ids"]) < 10
