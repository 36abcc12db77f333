"""The join against a comparison of all pairs."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow.parquet as pq

from loanlens.llm import ngram_join


def plain_components(rows: list[tuple]) -> dict:
    """Component and set size by comparing every pair."""
    sets = []
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    where: dict = {}
    for i, s in enumerate(sets):
        for x in s:
            where.setdefault(x, []).append(i)
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in enumerate(sets):
        for j in {j for x in s for j in where[x] if j < i}:
            same = len(s & sets[j])
            if 100 * same >= 80 * (len(s) + len(sets[j]) - same):
                root[find(i)] = find(j)
    least: dict = {}
    for i, (key, _) in enumerate(rows):
        least[find(i)] = min(key, least.get(find(i), key))
    return {key: (len(sets[i]), least[find(i)]) for i, (key, _) in enumerate(rows)}


def edited(words: list[str], rng: random.Random, share: float) -> str:
    return " ".join(f"w{rng.randrange(10**6)}" if rng.random() < share else w for w in words)


def check(spark, rows):
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, n_shingles string")
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link_near_copies(docs).collect()}
    assert out == plain_components(rows)


def test_families_and_odd_rows(spark):
    rng = random.Random(6)
    texts = [None, "", "  \n", "one", "One", "one two", "a b c d", "a b c d e", "A B c d e", "a b c d e f", "é É", "x " * 3000]
    for _ in range(12):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([8, 30, 100, 400]))]
        texts += [edited(words, rng, rng.choice([0, 0.005, 0.01, 0.02, 0.04, 0.08])) for _ in range(25)]
    shared = " ".join(f"p{i}" for i in range(60))
    texts += [shared + " " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(1, 80))) for _ in range(60)]
    rng.shuffle(texts)
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts)]
    check(spark, rows)
    assert ngram_join.link_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in ngram_join.keep_one(docs).collect()} == {k for k, (_, c) in plain_components(rows).items() if k == c}


def test_given_documents(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "documents.parquet"))
    check(spark, list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())))


def test_tiles_of_two_blocks_find_pairs_across():
    rng = np.random.default_rng(1)
    base = np.unique(rng.integers(0, 1 << 60, 300, dtype=np.uint64))
    sets = [np.unique(np.concatenate([rng.choice(base, 290, replace=False), rng.integers(0, 1 << 60, k, dtype=np.uint64)])) for k in (1, 3, 40, 200)]
    similar = {(i, j) for i in range(4) for j in range(i) if len(np.intersect1d(sets[i], sets[j])) >= 0.8 * len(np.union1d(sets[i], sets[j]))}
    links = ngram_join.tile_links(sets, np.array([0, 1, 0, 1]))
    assert links and all((max(x), min(x)) in similar and (x[0] - x[1]) % 2 for x in links)


def test_long_chain_of_links(spark):
    n = 200
    links = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(1000, 999), (5000, 5000)], "a long, b long")
    roots = {r.node: r.root for r in ngram_join.components(links).collect()}
    assert roots == {i: 0 for i in range(n + 1)} | {999: 999, 1000: 999}


def test_bitmaps_rule_out_no_similar_pair():
    rng = np.random.default_rng(2)
    sets = []
    for n in (1, 4, 5, 16, 17, 60, 64, 70, 300):
        base = rng.integers(0, 1 << 60, n, dtype=np.uint64)
        for _ in range(6):
            kept = base[rng.random(n) > rng.choice([0, 0.05, 0.1, 0.3])]
            sets.append(np.unique(np.concatenate([kept, rng.integers(0, 1 << 60, 1 + n // 20, dtype=np.uint64)])))
    maps = [np.frombuffer(x, np.uint64) for x in ngram_join.bitmaps(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))]
    hit = ngram_join.possible_partners(np.array([len(x) for x in sets]), maps, np.zeros(len(sets), int))
    similar = [any(i != j and len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b)) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    assert all(hit[np.array(similar)]) and not all(hit)


def test_shingles_of_a_text_are_sent_once(spark, monkeypatch):
    """Near copies share many shingles, and so many groups, but each is compared in one place."""
    rng = random.Random(8)
    rows = []
    for _ in range(6):
        words = [f"w{rng.randrange(10**6)}" for _ in range(300)]
        rows += [(len(rows) + i, edited(words, rng, 0.01)) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tiled, tiles = [], ngram_join.tiles
    monkeypatch.setattr(ngram_join, "tiles", lambda members, size: tiled.append(members) or tiles(members, size))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link_near_copies(docs).collect()}
    assert found == plain_components(rows)
    screened, compared = tiled
    assert screened.count() > screened.select("set").distinct().count()
    assert compared.count() == compared.select("set").distinct().count()
