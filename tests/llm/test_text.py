"""Hashes of words and lines in columns of text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from loanlens.llm import text
from loanlens.llm.text import Texts

#: Two texts that differ everywhere, but whose sums of powers are equal modulo 2^64 for any base.
TWINS = ["".join("ab"[k.bit_count() % 2 ^ flip] for k in range(2048)) for flip in (0, 1)]


def hashed(lines: list[str]) -> np.ndarray:
    texts = Texts(pa.array(lines))
    starts, ends, _ = texts.words()
    return texts.hashes(starts, ends)


def test_equal_words_alone_have_equal_hashes(monkeypatch):
    words = ["a", "b", "ab", "ba", "aa", "aaa", *TWINS, "x" * 9000, "x" * 9001, "x" * 4999 + "y" + "x" * 4000, "y" + "x" * 8999]
    want = hashed(words)
    assert len(set(want.tolist())) == len(words)
    monkeypatch.setattr(text, "HASHED_BYTES", 1000)
    assert (hashed([" ".join(words[::-1])])[::-1] == want).all()


def test_crafted_texts_are_told_apart(spark):
    from loanlens.llm import ngram_join, quality_rules

    docs = spark.createDataFrame([(k, x) for k, x in enumerate([*TWINS, "\n".join(TWINS)])], "doc_id long, text string")
    assert [r.n_dup_lines for r in quality_rules.measure(docs).orderBy("doc_id").collect()] == [0, 0, 0]
    assert {r.component_id for r in ngram_join.link_near_copies(docs).collect()} == {0, 1, 2}
