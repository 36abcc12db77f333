"""Packing: every piece once, no gaps, few sequences, and the library's own token ids."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanlens.llm import packing

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def sequences(runs, counts):
    """What a plan puts where, written out: pieces by sequence as (offset, length)."""
    out = defaultdict(list)
    keys = [(length, first) for length, first, *_ in runs.tolist()]
    for length in np.flatnonzero(counts):
        for number in range(counts[length]):
            at = max(k for k, key in enumerate(keys) if key <= (length, number))
            _, first, sequence, each, offset = runs[at]
            out[sequence + (number - first) // each].append((offset + (number - first) % each * length, length))
    return out


@pytest.mark.parametrize("lengths", [[], [100], [1] * 250, [100] * 7, [34] * 50, [51] * 9 + [50] * 9, "mixed", "halves"])
def test_plans_place_every_piece_without_gaps(lengths):
    rng = np.random.default_rng(4)
    lengths = {"mixed": rng.integers(1, 101, 600), "halves": rng.integers(30, 55, 600)}.get(str(lengths), lengths)
    counts = np.bincount(np.array(lengths, int), minlength=101)
    packed = sequences(packing.plan(counts), counts)
    assert sorted(n for s in packed.values() for _, n in s) == sorted(lengths)
    for pieces in packed.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 100
    # Best fit alone never needs fewer.
    plain = packing.best_fit(counts, np.zeros(101, np.int64), [])
    assert len(packed) <= sum(b.count for b in plain)


def test_configurations_reach_the_optimum_of_a_known_case():
    # Pieces of 60 and 40 fill sequences of 100 in pairs; what is left of 40 goes in twos.
    found = packing.configurations([60, 40], np.array([10.0, 30.0]), 100)
    assert abs(sum(amount for _, amount in found) - 20) < 1e-9


def test_ids_are_the_librarys(monkeypatch):
    monkeypatch.setattr(packing, "CACHE_BYTES", 20_000)
    with open(FILE) as f:
        encoder, library = packing.Encoder(f.read()), Tokenizer.from_file(FILE)
    signs = [*map(chr, range(0x180)), *"“”—…‐‑", "<|endoftext|>", "'s", "'LL", "中", "é", " ", " ", "word", "Ünder"]
    choose = random.Random(3)
    for _ in range(3000):
        texts = ["".join(choose.choices(signs, k=9)) for _ in range(3)]
        want = [library.encode(x, add_special_tokens=False).ids for x in texts]
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == want, texts


def test_documents_are_packed_whole(spark):
    texts = [None, "", "one", "two words here", *(f"number {k} " * k for k in range(60)), "again"] * 3
    docs = spark.createDataFrame([(k % 150, t, "old") for k, t in enumerate(texts)], "doc_id bigint, text string, piece string").repartition(5)
    rows = packing.pack(docs, FILE, capacity=64).collect()
    library, pieces = Tokenizer.from_file(FILE), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length and r.start == 64 * r.piece and r.ids_crc32 == zlib.crc32(r.ids)
        pieces[r.sequence_id].append((r.offset, r.length))
    for s in pieces.values():
        assert [a for a, _ in sorted(s)] == [0, *np.cumsum([n for _, n in sorted(s)])[:-1]]
        assert sum(n for _, n in s) <= 64
    want = sorted(i for t in texts for i in [*library.encode(t or "", add_special_tokens=False).ids, 0])
    assert sorted(np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist()) == want
    assert packing.pack(docs.limit(0), FILE).collect() == []
