"""Toxicity from a weighted grammar of clauses.

Words get a tag: insult, threat, target (whom it may be aimed at), negation or reported speech. Insults
are learned: beginnings of words that labelled toxic texts have far more often than others. Three small transducers
are composed into one and read the tags of each clause. They rewrite an insult or threat after a negation as
denied, one after a verb of speech as quoted, and one beside a target as aimed. Counts of what comes out are weighted by
a logistic regression, so a quoted or denied insult counts for what it has meant in the labelled texts.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.text import Texts, map_texts, slices

#: Lengths in bytes of the word beginnings that can be learned as insults.
STEMS = range(4, 9)
#: Least log-likelihood ratio of a learned beginning: chance gives it to one such word in 60,000.
EVIDENCE = 11.0
THREATS = "kill hurt destroy burn shoot stab strangle töten umbringen verletzen matar matarte herir tuer frapper détruire"
TARGETS = "you your yourself he she they him her them du dich dir ihr euch sie tu toi vous ils elle elles tú te ti usted ustedes ellos"
NEGATIONS = "not no never isn aren don nicht kein keine nie pas jamais non nunca jamás tampoco"
REPORTS = "said says say wrote called calls quoted claimed sagte sagt schrieb nannte dit écrit appelé dijo dice escribió llamó"
#: Tags: o other, i insult, t threat, y target, n negation, r report; made by the transducers: d denied, q quoted, a aimed.
TAGS = "oitynrdqa"
COUNTED = "itadq"

LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
BREAK = np.zeros(256, bool)
BREAK[list(b".!?;:\n")] = True

Machine = dict[tuple[int, str], tuple[int, str]]


def negation(reach: int = 3) -> Machine:
    """Denies insults and threats up to ``reach`` words after a negation."""
    out = {}
    for left in range(reach + 1):
        for c in TAGS:
            out[left, c] = (reach, "o") if c == "n" else (max(0, left - 1), "d" if left and c in "it" else c)
    return out


def reported() -> Machine:
    """Quotes what follows a verb of speech in the clause."""
    return {(seen, c): (1, "o") if c == "r" else (seen, "q" if seen and c in "it" else c) for seen in (0, 1) for c in TAGS}


def aimed() -> Machine:
    """Aims insults and threats at a target in the same clause, before or after them."""
    out = {}
    for state in range(3):  # 0: nothing yet, 1: a target, 2: an insult without target
        for c in TAGS:
            out[state, c] = ((1, "a" if state == 2 else "o") if c == "y" else
                             (1, "a") if state == 1 and c in "it" else (2, c) if c in "it" else (state, c))
    return out


def compose(*machines: Machine) -> Machine:
    """One machine that does what the given ones do in a row."""
    out, number, todo = {}, {(0,) * len(machines): 0}, [(0,) * len(machines)]
    while todo:
        states = todo.pop()
        for c in TAGS:
            after, tag = [], c
            for machine, state in zip(machines, states):
                state, tag = machine[state, tag]
                after.append(state)
            if tuple(after) not in number:
                number[tuple(after)] = len(number)
                todo.append(tuple(after))
            out[number[states], c] = (number[tuple(after)], tag)
    return out


GRAMMAR = compose(negation(), reported(), aimed())


def read_clause(tags: str) -> str:
    state, out = 0, []
    for c in tags:
        state, tag = GRAMMAR[state, c]
        out.append(tag)
    return "".join(out)


def word_hashes(words: str) -> np.ndarray:
    texts = Texts(pa.array([words]))
    starts, ends, _ = texts.spans(LETTER[texts.data])
    return np.sort(texts.hashes(starts, ends))


FIXED = [(code, word_hashes(words)) for code, words in ((2, THREATS), (3, TARGETS), (4, NEGATIONS), (5, REPORTS))]


def stems(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: the words that are as long, and the hashes of their beginnings."""
    for size in STEMS:
        long = np.flatnonzero(ends - starts >= size)
        yield long, texts.hashes(starts[long], starts[long] + size)


def features(array: pa.Array, insults: np.ndarray) -> np.ndarray:
    """A row for each text: logarithms of the counts of each tag in ``COUNTED``, and their share of the words."""
    texts = Texts(array).lower()
    starts, ends, first = texts.spans(LETTER[texts.data])
    tags = np.zeros(len(starts), np.uint8)
    hashes = texts.hashes(starts, ends)
    for code, words in FIXED:
        tags[np.isin(hashes, words)] = code
    known = np.zeros(1 << 16, bool)
    known[insults & np.uint64(0xFFFF)] = True
    for long, keys in stems(texts, starts, ends):
        maybe = known[keys & np.uint64(0xFFFF)]
        tags[long[maybe][np.isin(keys[maybe], insults)]] = 1
    owner = np.repeat(np.arange(texts.n), np.diff(first))
    clause = np.searchsorted(np.flatnonzero(BREAK[texts.data]), starts)
    cut = np.concatenate([[0], np.flatnonzero((clause[1:] != clause[:-1]) | (owner[1:] != owner[:-1])) + 1, [len(tags)]])
    counts = np.zeros((texts.n, len(COUNTED)))
    names = np.frombuffer(TAGS.encode(), np.uint8)[tags].tobytes().decode()
    hits = np.flatnonzero((tags == 1) | (tags == 2))
    for k in np.unique(np.searchsorted(cut, hits, "right") - 1):
        out = read_clause(names[cut[k]:cut[k + 1]])
        counts[owner[cut[k]]] += [out.count(c) for c in COUNTED]
    share = counts.sum(axis=1) / np.maximum(np.diff(first), 1)
    return np.column_stack([np.log1p(counts), np.sqrt(share)])


@dataclasses.dataclass
class Model:
    """Hashes of the learned word beginnings, and the weights of the counts with the constant last."""
    insults: np.ndarray
    weights: np.ndarray

    def score(self, array: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features(array, self.insults) @ self.weights[:-1] + self.weights[-1], -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression by Newton steps, the constant last. One example of
    each label is always added, at no counts and at counts of one, so that few labels give sane weights."""
    x = np.vstack([x, np.zeros(x.shape[1]), np.ones(x.shape[1])])
    x, y = np.column_stack([x, np.ones(len(x))]), np.concatenate([y, [0, 1]])
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    penalty[-1, -1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w), -3, 3)
    return w


def learn_insults(examples: DataFrame) -> np.ndarray:
    """Word beginnings that mark toxic texts. Counts are summed up by Spark; only those with enough evidence come back."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts(part.column("text")).lower()
                starts, ends, first = texts.spans(LETTER[texts.data])
                owner = np.repeat(np.arange(texts.n), np.diff(first))
                label = part.column("label").to_numpy()
                for long, keys in stems(texts, starts, ends):
                    pairs = np.unique(np.stack([keys, owner[long].astype(np.uint64)]), axis=1)
                    found, at = np.unique(pairs[0], return_inverse=True)
                    toxic = np.bincount(at, label[pairs[1].astype(np.int64)], len(found)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(toxic), pa.array(np.bincount(at, minlength=len(found)))],
                                                     names=["stem", "toxic", "n"])

    totals = examples.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    if not 0 < totals["toxic"] < totals["n"]:
        return np.zeros(0, np.uint64)
    q = totals["toxic"] / totals["n"]
    counts = examples.mapInArrow(count, "stem long, toxic long, n long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    clean = F.col("n") - F.col("toxic")
    evidence = F.col("toxic") * F.log(F.col("toxic") / (F.col("n") * q)) + F.when(clean > 0, clean * F.log(clean / (F.col("n") * (1 - q)))).otherwise(0)
    best = (counts.where("toxic >= 0.8 * n and toxic > 0").withColumn("evidence", evidence).where(F.col("evidence") >= EVIDENCE)
            .select("stem"))
    return np.sort(np.array([r["stem"] for r in best.collect()], np.int64).view(np.uint64))


def fit(examples: DataFrame) -> Model:
    """Learn from a bounded sample of ``(text, label)``; label 1 is toxic."""
    examples = examples.select("text", F.col("label").cast("int").alias("label")).persist()
    insults = learn_insults(examples)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([pa.array(list(features(part.column("text"), insults)), pa.list_(pa.float64())), part.column("label")],
                                                 names=["x", "label"])

    found = examples.mapInArrow(rows, "x array<double>, label int").toPandas()
    examples.unpersist()
    x = np.array(found["x"].tolist(), float).reshape(len(found), len(COUNTED) + 1)
    return Model(insults, logistic(x, found["label"].to_numpy(float)))


def score(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a text is toxic. Null and empty texts get that of a text without any insult."""
    return map_texts(docs, lambda part: [model.score(part.column(text))], "score double", keep, text)
