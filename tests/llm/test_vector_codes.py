"""Vector codes against a plain implementation of the same rounds."""

from __future__ import annotations

import math

import numpy as np

from loanlens.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def plain_codes(rows, parts, entries, rounds):
    """Every part compared with every entry in every round, in Python integers."""
    x = {}
    for key, vector, *_ in rows:
        if vector and all(v is not None and math.isfinite(v) for v in vector):
            x[key] = [math.floor(256 * float(np.float32(v))) for v in vector]
    width = len(next(iter(x.values()))) // parts
    cut = {k: [v[p * width:(p + 1) * width] for p in range(parts)] for k, v in x.items()}
    books = [[cut[k][p] for k in sorted(cut)[:entries]] for p in range(parts)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        found = {k: [near(part, books[p])[1] for p, part in enumerate(v)] for k, v in cut.items()}
        for p in range(parts):
            for entry in range(len(books[p])):
                own = [cut[k][p] for k in cut if found[k][p] == entry]
                if own:
                    books[p][entry] = [sum(c) // len(own) for c in zip(*own)]
    out = {k: [near(part, books[p]) for p, part in enumerate(v)] for k, v in cut.items()}
    return {k: ([b for _, b in v], sum(a for a, _ in v)) for k, v in out.items()}, books


def odd_vectors(n=300, width=8, seed=1):
    """Made-up vectors with ties, copies, and unusable ones among them."""
    rng = np.random.default_rng(seed)
    rows = [(int(k), [float(v) for v in rng.integers(-3, 4, width) / 64], int(k % 3) if k % 7 else None, "old") for k in rng.permutation(n)]
    return rows + [(-1, None, 1, "old"), (-2, [], 1, "old"), (-3, [math.nan] * width, 1, "old"), (-4, [math.inf] * width, 1, "old"),
                   (-5, [None] + [0.0] * (width - 1), 1, "old"), *((n + k, rows[0][1], 9, "old") for k in range(50))]


def test_codes_equal_the_plain_ones(spark):
    rows = odd_vectors()
    want, books = plain_codes(rows, 4, 16, 3)
    got = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(5), 4, 16, 3)
    assert got.codebooks.tolist() == books
    assert {r.vec_id: (r.code, r.error) for r in got.rows.collect()} == want
    assert got.rows.columns == ["vec_id", "label", "code", "error"]


def test_fewer_vectors_than_entries_and_none(spark):
    rows = odd_vectors(3)[:3]
    got = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), 4, 16)
    assert got.codebooks.shape == (4, 3, 2) and {r.error for r in got.rows.collect()} == {0}
    assert vector_codes.compress(spark.createDataFrame([(1, None, 1, "old")], SCHEMA), 4).rows.collect() == []


def test_moved_entries_alone_decide_for_parts_whose_own_stayed():
    rng = np.random.default_rng(3)
    parts, old = rng.integers(-4, 5, (2000, 3)), rng.integers(-4, 5, (12, 3))
    new = old.copy()
    new[[2, 7, 8]] += rng.integers(-2, 3, (3, 3))
    code, distance = vector_codes.reassign(parts, *vector_codes.nearest(parts, old), new, (old != new).any(1))
    want = vector_codes.nearest(parts, new)
    assert (code == want[0]).all() and (distance == want[1]).all()


def test_group_totals_are_the_same_by_broadcast_and_by_shuffle(spark, monkeypatch):
    rows = spark.createDataFrame([(k, k % 3 if k % 5 else None) for k in range(100)], "error bigint, label int")
    want = {label: sum(k for k in range(100) if (k % 3 if k % 5 else None) == label) for label in (0, 1, 2, None)}
    for most in (100, 0):
        monkeypatch.setattr(vector_codes, "BROADCAST_GROUPS", most)
        got = vector_codes.with_group_total(rows, "label", "error", "total")
        assert got.columns == ["error", "label", "total"]
        assert sorted((r.error, r.total) for r in got.collect()) == [(k, want[k % 3 if k % 5 else None]) for k in range(100)]
