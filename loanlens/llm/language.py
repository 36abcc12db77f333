"""Language of documents and web pages, from all evidence there is.

Four kinds of evidence are multiplied by Bayes' rule: the likelihood of the text's letter triples, the language that the
markup declares, the suffix of the address, and a prior for the host. How far a declared language or a suffix can be trusted is
learned from the texts they come with. A host's prior leans on its domain's, that on its suffix's, and that on
the whole corpus, the more so the fewer pages it has. All of these are grouped sums of the texts' probabilities, from which a
text's own are taken out again: it is evidence once, not also as a part of its host.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.text import LOWER, Texts, map_texts, mix, slices
from loanlens.llm.toxicity import LETTER
from loanlens.session import ensure_checkpoint_dir

BUCKETS = 4096
#: A text counts as this many independent letter triples at most.
TRIPLES = 60
#: Pages' worth of trust in the next wider group, and in a declaration never seen before.
PRIOR_PAGES = 5.0


def triples(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for every three bytes in a row with at most two blanks, and where each text's begin."""
    data = np.where(LETTER[texts.data], LOWER[texts.data], 32).astype(np.uint64)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(texts.n + 1, np.int64)
    keys = data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]
    inside = np.ones(len(keys), bool)
    for k in (1, 2):
        cut = texts.ends[1:-1] - k
        inside[cut[(cut >= 0) & (cut < len(keys))]] = False
    at = np.flatnonzero(inside & (keys != 0x202020))
    return (mix(keys[at]) % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(at, texts.ends)


def learn(docs: DataFrame, lang: str = "lang", text: str = "text") -> tuple[list[str], np.ndarray]:
    """The languages, and the logarithm of each triple's share in each, counted over all documents with a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, text):
                found, first = triples(Texts(part.column(text)))
                names = part.column(lang).to_pylist()
                kinds = sorted(set(names))
                code = np.repeat([kinds.index(x) for x in names], np.diff(first))
                table = np.bincount(code * BUCKETS + found[first[0]:first[-1]], minlength=len(kinds) * BUCKETS).reshape(-1, BUCKETS)
                for name, row in zip(kinds, table):
                    sums[name] = sums.get(name, 0) + row
        for name, row in sums.items():
            some = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(some), pa.string()), pa.array(some), pa.array(row[some])], names=["lang", "bucket", "n"])

    rows = (docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias(lang), text).mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(set(rows["lang"]))
    counts = np.full((BUCKETS, len(names)), 0.5)
    counts[rows["bucket"].to_numpy(int), [names.index(x) for x in rows["lang"]]] += rows["n"]
    return names, np.log(counts / counts.sum(axis=0))


def visible(html: Column) -> Column:
    """A page's text without markup, scripts, styles and menus."""
    return F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style|nav|head)\b.*?</\1\s*>|<!--.*?-->", " "), "<[^>]*>", " ")


def declared(html: Column) -> Column:
    """The language that a page's markup declares, without its region; null if none."""
    return F.lower(F.nullif(F.regexp_extract(html, r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1), F.lit("")))


def identify(rows: DataFrame, names: list[str], shares: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``language`` and its ``probability`` to rows with ``host`` and ``declared``, which may be null.

    A row without any letters is judged by its other evidence. Ties go to the first name. Without any known language
    the result is null. Other columns stay, whatever their names; the text and earlier columns named like the results go.
    """
    others = [c for c in rows.columns if c not in (text, "language", "probability")]
    if not names:
        return rows.select(*others, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))
    ensure_checkpoint_dir(rows.sparkSession)

    def likelihood(part: pa.RecordBatch) -> list:
        found, first = triples(Texts(part.column("text")))
        n = np.diff(first)
        sums = np.vstack([np.zeros(len(names)), np.cumsum(shares[found], axis=0)])
        fit = (sums[first[1:]] - sums[first[:-1]]) * (np.minimum(n, TRIPLES) / np.maximum(n, 1))[:, None]
        odds = np.exp(fit - fit.max(axis=1, keepdims=True))
        return [pa.array(list(odds / odds.sum(axis=1, keepdims=True)), pa.list_(pa.float64()))]

    k = range(len(names))
    inner = rows.select(F.struct(*others).alias("row"), "host", "declared", F.col(text).alias("text"))
    known = (map_texts(inner, likelihood, "own array<double>", ["row", "host", "declared"], "text")
             .withColumn("suffix", F.substring_index("host", ".", -1)).withColumn("domain", F.substring_index("host", ".", -2)).checkpoint())

    def summed(by: list[str], name: str) -> DataFrame:
        return known.groupBy(*by).agg(F.array(*[F.sum(F.col("own")[i]) for i in k]).alias(name))

    def total(sums: Column) -> Column:
        return F.aggregate(sums, F.lit(0.0), lambda a, b: a + b)

    def without_own(sums: Column) -> Column:
        return F.zip_with(sums, "own", lambda x, own: F.greatest(x - own, F.lit(0.0)))

    out = known.crossJoin(F.broadcast(summed([], "everything")))  # one row
    out = out.withColumn("everything", without_own(F.col("everything")))
    out = out.withColumn("everything", F.transform("everything", lambda x: (x + 1) / (total(F.col("everything")) + len(names))))

    def shrunk(by: str, wider: Column) -> Column:
        sums = F.when(F.col(by).isNull(), F.array(*[F.lit(0.0)] * len(names))).otherwise(without_own(F.col(f"n_{by}")))
        return F.zip_with(sums, wider, lambda x, p: (x + PRIOR_PAGES * p) / (total(sums) + PRIOR_PAGES))

    for by in ("declared", "suffix", "domain", "host"):
        out = out.join(summed([by], f"n_{by}").where(F.col(by).isNotNull()), by, "left")
    prior = F.col("everything")
    for by in ("suffix", "domain", "host"):
        out = out.withColumn(f"p_{by}", shrunk(by, prior))
        prior = F.col(f"p_{by}")
    # P(declared | language) is in proportion to P(language | declared) / P(language); the same holds for the suffix, which the prior contains.
    out = out.withColumn("said", F.zip_with(shrunk("declared", F.col("everything")), F.col("everything"), lambda x, p: x / p))
    joint = F.zip_with(F.zip_with(F.col("own"), F.col("said"), lambda x, y: x * y), prior, lambda x, y: x * y)
    out = out.withColumn("joint", joint).withColumn("best", F.array_max("joint"))
    language = F.element_at(F.array(*map(F.lit, names)), F.array_position("joint", F.col("best")).cast("int"))
    return out.select("row.*", language.alias("language"), (F.col("best") / total(F.col("joint"))).alias("probability"))
