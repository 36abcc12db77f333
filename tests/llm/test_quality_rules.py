"""Text measures against a word-by-word version, and the certified cutoffs' guarantee."""

from __future__ import annotations

import math
import random
import re

import pytest

from loanlens.llm import quality_rules as rules

SPACE = "\t\n\x0b\x0c\r "


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i:i + 8]), []).append(i)
    marked = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(marked), len(words) < 20 or 100 * len(marked) > 30 * len(words))


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    phrase = "one two three four five six seven eight nine ten"
    texts = [None, "", " ", "\n\n", "a", "é", phrase, f"{phrase} {phrase}", f"{phrase}\n{phrase}\n\n{phrase}\n",
             "   x", "|*| <b> 50% #1 & $2", "x" * 5000, "a b " * 3000, "line \r\nline \r\nline \nline"]
    texts += ["".join(rng.choice("ab é\n\t#") for _ in range(rng.randrange(400))) for _ in range(200)]
    return texts + [phrase, phrase]


def test_measures_match_plain_version(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    rows = {r.doc_id: r for r in rules.measure(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) \
            == plain_measures(text), repr(text)[:80]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    measured = rules.measure(docs)
    cut = rules.certify_cutoffs(measured, spark.createDataFrame([], "doc_id long, quality int"), "lang")
    assert cut.count() == 0
    assert rules.apply_cutoffs(measured, cut, "lang").count() == 0


@pytest.mark.parametrize(("k", "n", "p"), [(0, 10, 0.1), (3, 50, 0.02), (50, 60, 0.5), (60, 60, 0.5), (7, 1000, 0.02)])
def test_binomial_tail_exact(k, n, p):
    exact = sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1))
    assert rules.binomial_tail(k, n, p) == pytest.approx(exact, rel=1e-9)


def test_cutoffs_lose_few_good_documents(spark):
    """Made-up badness: good texts below 0.9 in one stratum, spread wide in the other."""
    rng = random.Random(1)
    rows = [(i, s, rng.random() * (0.9 if s == "a" else 1.8), False) for i, s in enumerate(["a", "b"] * 2000)]
    rows += [(-1, None, 0.1, False), (-2, "few", 0.1, False)]
    measured = spark.createDataFrame(rows, "doc_id long, lang string, badness double, base_failed boolean")
    labels = spark.createDataFrame([(r[0], 1) for r in rows], "doc_id long, quality int")
    cut = {r.lang: r.cutoff for r in rules.certify_cutoffs(measured, labels, "lang").collect()}
    assert set(cut) == {"a", "b"}
    assert cut["a"] <= 0.95 < 1.7 < cut["b"]
    kept = rules.apply_cutoffs(measured, spark.createDataFrame(list(cut.items()), "lang string, cutoff double"), "lang")
    lost = {r.lang: r.n for r in kept.where("not kept").groupBy("lang").agg({"*": "count"}).toDF("lang", "n").collect()}
    assert kept.count() == len(rows)
    assert all(n <= 0.02 * 2000 for n in lost.values())
