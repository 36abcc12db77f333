"""Token ids against the tokenizers library, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from loanlens.llm import bpe

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="no vocabulary file")


def odd_texts() -> list[str]:
    rng = random.Random(5)
    parts = ["a", "the", " ", "  ", "\n", "\t", "'s", "'ll", "é", "ß", "漢字", "😀", "123", "½", "²", " ", " ", "\x85", "\x1c", "\x00",
             "​", "﻿", "...", "!!", "<|endoftext|>", "<|endof", "ing", "tion", "Th", "zz", "́", "٣", "Ⅷ", "_", "-", "\r\n"]
    return ["", " ", "\n", "a" * 3000, "ab" * 2000, " " * 500, "hello  world ", "<|endoftext|>"] \
        + ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(3000)] \
        + ["".join(rng.choice("abcdeinorst") for _ in range(60)) for _ in range(2000)]


def test_ids_equal_library(sf001):
    with open(FILE, "rb") as f:
        codec = bpe.Codec(f.read())
    library = Tokenizer.from_file(FILE)
    texts = odd_texts() + pq.read_table(os.path.join(sf001, "documents.parquet"))["text"].to_pylist()
    for text, want in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        ids = np.frombuffer(codec.encode(text), "<u4")
        assert ids.tolist() == want.ids, repr(text)[:200]
        assert codec.decode(ids).decode() == text


def test_queries_on_odd_rows(spark):
    texts = [None, "", "x", "x", "tail  \n", "é" * 1000]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    encoded = bpe.encode(docs, FILE)
    assert encoded.columns == ["doc_id", "text", "ids"]
    back = {r.doc_id: r.text for r in bpe.decode(encoded, FILE).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}
    for r in bpe.round_trip(docs, FILE).collect():
        assert r.decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
    assert bpe.round_trip(docs.limit(0), FILE).count() == 0


def test_tables_stay_small_and_end_with_the_task(monkeypatch):
    monkeypatch.setattr(bpe, "KEPT_BYTES", 50_000)
    with open(FILE, "rb") as f:
        file = f.read()
    codec, choose, texts = bpe._codec(file), random.Random(6), []
    for _ in range(3):
        texts = ["".join(choose.choices("abcdeinorst ", k=3000)) for _ in range(20)]
        for text in texts:
            codec.encode(text)
        for table in (codec.pieces, codec.words, codec.pairs, codec.starts):
            assert table.size <= 51_000 and len(table) + len(table.older) < 700
    bpe._forget(file)
    assert not any((*t, *t.older) for t in (codec.pieces, codec.words, codec.pairs, codec.starts))
