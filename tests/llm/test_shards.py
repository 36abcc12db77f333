"""The shuffle is a permutation, can be undone, and fills shards evenly."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from loanlens.llm import shards


@pytest.mark.parametrize("n", [1, 2, 3, 5, 16, 17, 1000, 4097])
def test_permutation_and_inverse(n):
    rows = np.arange(n)
    out = shards.permute(rows, n, seed=9)
    assert sorted(out) == list(rows)
    assert (shards.permute(out, n, seed=9, inverse=True) == rows).all()
    if n >= 1000:
        assert (out != shards.permute(rows, n, seed=8)).mean() > 0.9
        assert abs(np.corrcoef(rows, out)[0, 1]) < 0.1


def test_assignment_on_odd_rows(spark, tmp_path):
    rows = [(i, ["", None, "é", "same"][i % 4], i) for i in range(203)] + [(7, "again", 1), (7, "again", 1), (None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long")
    out = shards.assign(docs, 40).collect()
    assert sorted(r.row for r in out) == list(range(len(rows)))
    slots = {}
    for r in out:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert len(slots) == 40 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for r in out:
        if r.doc_id is not None and r.doc_id != 7:
            body = (rows[r.doc_id][1] or "").encode()
            assert (r.size, r.text_crc32) == (len(body) + 16, zlib.crc32(body))
    again = shards.assign(docs.repartition(5), 40).collect()
    assert sorted(map(str, again)) == sorted(map(str, out))
    assert shards.assign(docs.limit(0), 40).count() == 0
    unique = docs.dropDuplicates(["doc_id"]).where("doc_id is not null")
    shards.write(unique, shards.assign(unique, 3), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == unique.count()
