"""Held-out accuracy of the fitted operators, their parts against plain versions, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanlens.llm import byte_cnn, decontaminate, jobs, labelled, language, toxicity

ODD = [None, "", " ", "a", "é", "\n\n", "x" * 200_000, "one two", "one two"]


def held_out(spark, folder, scored, label):
    return scored.where("held_out").join(jobs.table(spark, folder, "labels"), "doc_id").select("predicted", label).toPandas()


def test_grammar():
    read = toxicity.read_clause
    assert read("oio") == "oio"
    assert read("yooi")[-1] == "a" and read("iooy")[-1] == "a"
    assert read("noi")[-1] == "d" and read("nooooi")[-1] == "i"
    assert read("ri")[-1] == "q" and read("rnoti")[-2:] == "dd"


def test_toxicity_held_out(spark, sf001):
    rows = held_out(spark, sf001, jobs.score_toxicity(spark, sf001), "toxic")
    assert (rows["predicted"] == rows["toxic"]).mean() > 0.9


def test_quality_held_out(spark, sf001):
    rows = held_out(spark, sf001, jobs.score_quality(spark, sf001), "quality")
    assert (rows["predicted"] == rows["quality"]).mean() > 0.9


@pytest.mark.parametrize("label", [None, 1])
def test_models_without_examples_and_on_odd_rows(spark, label):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(ODD)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(3, label), (None, 1)], "doc_id long, kind int")
    examples = labelled.sample(docs, labels, "kind", 10)
    for module in (toxicity, byte_cnn):
        model = module.fit(examples)
        out = module.score(docs, model).toPandas()
        assert list(out.columns) == ["doc_id", "text", "score"] and out["score"].between(0, 1).all() and len(out) == len(ODD)
        assert module.score(docs.limit(0), model).count() == 0


def test_network_gradient():
    rng = np.random.default_rng(3)
    texts = pa.array(["".join(rng.choice(list("ab !|A1\n"), n)) for n in (0, 3, 100, 700, 1500)])
    net = byte_cnn.Network(rng.normal(0, 0.3, (3, 256, 16)), rng.normal(0, 0.1, 16), rng.normal(0, 0.5, 17))
    label, cut = np.array([0, 1, 0, 1, 1.0]), byte_cnn.blocks(texts)

    def loss():
        p = net.score(texts)
        return -np.mean(np.where(label == 1, np.log(p), np.log(1 - p)))

    for values, slope in zip((net.tables, net.offsets, net.weights), net.gradients(cut, label)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before, values[at] = loss(), values[at] + 1e-3
        assert (loss() - before) / 1e-3 == pytest.approx(slope[at], rel=0.05, abs=1e-4)


def plain_common(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
    return table[-1, -1]


def test_common_words():
    rng = np.random.default_rng(4)
    for _ in range(200):
        a, b = rng.integers(0, 6, rng.integers(1, 30)), rng.integers(0, 6, rng.integers(0, 40))
        assert decontaminate.common_words(a, b) == plain_common(a, b)


def test_words_ignore_case_in_any_alphabet():
    lower, _ = decontaminate.words(pa.array(["l'été où éàç", None, ""]))
    upper, first = decontaminate.words(pa.array(["L'ÉTÉ OÙ ÉÀÇ!!", None, ""]))
    assert lower.tolist() == upper.tolist() and first.tolist() == [0, 4, 4, 4]


def test_words_of_any_script():
    def split(text):
        texts = decontaminate.Texts(pa.array(["é", text, "中"]))
        starts, ends, first = decontaminate.word_spans(texts)
        assert first[1] == 1 and first[3] - first[2] == 1
        return [bytes(texts.data[a:b]).decode() for a, b in zip(starts[first[1]:first[2]], ends[first[1]:first[2]])]

    assert split("12 + x3=15,5") == ["12", "x3", "15", "5"]
    assert split("l’été — «où»… naïve") == ["l", "été", "où", "naïve"]
    assert split("水の色，abc中。𠀀𠀁") == ["水の", "の色", "abc", "中", "𠀀𠀁"]
    assert split("हिन्दी भाषा।") == ["हिन्दी", "भाषा"]
    assert split("กขค") == ["กข", "ขค"]
    assert split("") == [] and split("…") == []


def test_leaks_of_numbers_and_unspaced_scripts(spark):
    items = ["17 25 42 67 109 176", "Tom buys 12 pears and 35 plums at the market. How many fruits does he have now? He has 47 fruits.",
             "水在标准大气压下的沸点是多少？一百摄氏度。", "น้ำเดือดที่อุณหภูมิเท่าไร หนึ่งร้อยองศา"]
    docs = [f"So {items[0]} goes on", f"An exercise: {items[1]} Good.", f"老师在课堂上问学生{items[2]}然后大家继续讨论", f"ครูถามนักเรียนว่า{items[3]}แล้วทุกคนก็ตอบ",
            "Tom buys 14 pears and 31 plums at the market. How many fruits does he have now? He has 45 fruits.", "18 26 44 70 114 184",
            "老师在课堂上和大家继续讨论明天的天气。", "แล้วทุกคนก็กลับบ้าน"]
    found = decontaminate.find_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                     spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(4)]


def test_leaks_exact_and_paraphrased(spark):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choice("bdfglmnprst") + rng.choice("aeiou") for _ in range(3)) for _ in range(3000)]

    def prose(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    items = [" ".join(prose(15)) + ". " + " ".join(prose(5)) + "." for _ in range(40)]
    docs, leaks = [], set()
    for i in range(200):
        words = prose(rng.randrange(30, 300))
        if i % 4 == 0:
            item = items[i % 40].split()
            item = [w for w in item if rng.random() > 0.1] if i % 8 else item
            at = rng.randrange(len(words))
            words[at:at] = item
            leaks.add((i, i % 40))
        docs.append((i, " ".join(words)))
    docs += [(1000 + i, t) for i, t in enumerate(ODD)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (None, "x")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table, benchmark).collect()}
    assert found <= leaks and len(found) >= 0.95 * len(leaks)
    assert decontaminate.drop_leaks(table, benchmark).count() == len(docs) - len(found)
    assert decontaminate.find_leaks(table, benchmark.limit(0)).count() == 0
    assert decontaminate.find_leaks(table.limit(0), benchmark).count() == 0


def made_up_words(rng, n):
    return ["".join(rng.choice("bdfglmnprst") + rng.choice("aeiou") for _ in range(4)) for _ in range(n)]


def test_exact_copies_of_a_large_benchmark(spark):
    rng = random.Random(10)
    vocabulary = made_up_words(rng, 5000)
    items = [" ".join(rng.choices(vocabulary, k=rng.randrange(15, 30))) for _ in range(3000)]
    docs = [(i, " ".join([*rng.choices(vocabulary, k=i % 40), items[i * 7], *rng.choices(vocabulary, k=20)])) for i in range(400)]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i * 7) for i in range(400)]


def test_exact_copies_of_long_items(spark):
    rng = random.Random(11)
    vocabulary = made_up_words(rng, 5000)
    items = [" ".join(rng.choices(vocabulary, k=n)) for n in (60, 200, 400, 600, 1000, 3000)]
    docs = [(i, " ".join([*rng.choices(vocabulary, k=37 * i), item, *rng.choices(vocabulary, k=50)])) for i, item in enumerate(items)]
    docs += [(10 + i, " ".join(item.split()[:len(item.split()) // 3])) for i, item in enumerate(items)]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.common) for r in found.collect()) == [(i, i, 1.0) for i in range(len(items))]


def test_short_items_among_rare_words(spark):
    rng = random.Random(12)
    common = made_up_words(rng, 200)
    items = [" ".join(rng.sample(common, 6)) for _ in range(50)] + [" ".join([common[0]] * 32)]
    docs = [(i, " ".join([*(f"only{i}x{k}" for k in range(40)), items[i], *(f"only{i}y{k}" for k in range(40))])) for i in range(len(items))]
    docs += [(100 + i, " ".join(rng.choices(common, k=30))) for i in range(2000)]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(i, i) for i in range(len(items))} <= {(r.doc_id, r.item_id) for r in found.where("common = 1").collect()}


def test_leaks_in_other_words(spark):
    """Made-up subjects have two names each and companions of their own. Leaks swap every name, so half of the words differ."""
    rng = random.Random(13)
    made = made_up_words(rng, 240)
    subjects = [(made[6 * k:6 * k + 2], made[6 * k + 2:6 * k + 6]) for k in range(40)]

    def prose(n):
        return [(k, rng.randrange(2), rng.randrange(4)) for k in rng.choices(range(40), k=n)]

    def text(parts, swapped=0):
        return " ".join(f"{subjects[k][0][name ^ swapped]} {subjects[k][1][companion]}" for k, name, companion in parts)

    items = [prose(12) for _ in range(40)]
    docs = [(i, " ".join([text(prose(i % 30)), text(items[i], swapped=1), text(prose(20))])) for i in range(40)]
    docs += [(100 + i, text(prose(60))) for i in range(1500)]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame([(i, text(x)) for i, x in enumerate(items)], "item_id long, text string"))
    pairs = {(r.doc_id, r.item_id) for r in found.collect()}
    right = {(i, i) for i in range(40)}
    assert len(pairs & right) >= 36 and len(pairs - right) <= 4


def test_languages(spark, sf001):
    out = jobs.identify_languages(spark, sf001).persist()
    truth = jobs.table(spark, sf001, "documents").where(F.length("text") > 50).select("doc_id", "lang")
    assert out.count() == jobs.table(spark, sf001, "documents").count() + jobs.table(spark, sf001, "pages").count()
    assert out.join(truth, "doc_id").agg(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0] > 0.98
    assert out.where("page_id is not null").agg(F.avg((F.col("language") == F.col("declared")).cast("int"))).first()[0] > 0.95


def test_language_evidence_and_odd_rows(spark):
    docs = spark.createDataFrame([("xx", "aba bab aba"), ("yy", "coc oco coc"), (None, "zzz"), ("xx", None)], "lang string, text string")
    names, shares = language.learn(docs)
    assert names == ["xx", "yy"]
    rows = [(i, t, None, None) for i, t in enumerate(ODD)] + [(100, "abab aba ab", "a.b.org", "xx"), (101, "ococ oco coc", "c.d.net", "yy"), (102, "", "a.b.org", "xx")]
    table = spark.createDataFrame(rows, "id long, text string, host string, declared string")
    out = {r.id: r for r in language.identify(table, names, shares).collect()}
    assert len(out) == len(rows) and (out[100].language, out[101].language, out[102].language) == ("xx", "yy", "xx")
    assert language.identify(table.limit(0), names, shares).count() == 0
    assert language.identify(table, [], shares).count() == len(rows)


def test_languages_of_texts_not_learned_from(spark, sf001):
    docs = jobs.table(spark, sf001, "documents").where(F.length("text") > 50)
    names, shares = language.learn(docs.where("doc_id % 2 = 0"))
    rest = docs.where("doc_id % 2 = 1").select("doc_id", "text", "lang", F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("declared"))
    assert language.identify(rest, names, shares).agg(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0] > 0.98


def test_a_text_is_no_evidence_for_its_own_host(spark):
    """A page alone on its host gets the same result as one without a host. The columns beside it have names used inside."""
    names, shares = language.learn(spark.createDataFrame([("xx", "aba bab aba"), ("yy", "coc oco coc")], "lang string, text string"))
    schema = "id long, text string, host string, declared string, own int, everything int, suffix int, joint string, row int"
    rows = [(i, t, h, d, i, 1, 2, "j", 3) for i, (t, h, d) in enumerate([("aba coc", "lone", None), ("aba coc", None, None), ("aba coc", None, "zz"), ("oco", "b.c", "yy"), ("", "b.c", "yy")])]
    out = {r.id: r for r in language.identify(spark.createDataFrame(rows, schema), names, shares).collect()}
    assert len({round(out[i].probability, 12) for i in (0, 1, 2)}) == 1 and out[4].language == "yy"
    assert all((out[i].own, out[i].everything, out[i].suffix, out[i].joint, out[i].row, out[i].host) == (i, 1, 2, "j", 3, r[2]) for i, r in enumerate(rows))


def test_words_of_documents_and_items_are_counted_together(spark, monkeypatch):
    """One pass weighs all words and one finds the latent space, before the search itself."""
    passes, add_up = [], decontaminate.add_up
    monkeypatch.setattr(decontaminate, "add_up", lambda docs, work, size: passes.append(size) or add_up(docs, work, size))
    item = "which river runs through the old town and under nine stone bridges before it meets the sea"
    docs = spark.createDataFrame([(1, f"they asked {item} again"), (2, "nothing of the kind was said here"), (3, None)], "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 7)]
    assert len(passes) == 2
