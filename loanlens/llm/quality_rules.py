"""Quality rules whose cutoffs are certified on labelled documents.

Every text gets a badness: the largest of a few shares (symbols, shouted words,
table bars, repeated words, repeated lines), each divided by the share at which a text
is plainly junk. A stratum rejects texts whose badness reaches its cutoff.

The cutoff is chosen with a guarantee. For each step of a fixed grid, from lenient
to strict, the labelled good documents that the step would reject are counted. An exact
binomial test asks whether the true share of good documents lost could be above
``max_loss``. The tests of one stratum stop at the first that fails, so they need no
correction among themselves; the level is divided by the number of strata (Bonferroni).
With probability ``1 - error`` no stratum loses more than ``max_loss`` of its good documents.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.text import Texts, map_texts, mix, per_group, windows

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
#: Badness levels tried as cutoffs, the most lenient first.
GRID = [round(2.0 - 0.05 * k, 2) for k in range(37)]
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "badness double, base_failed boolean")


def _marks(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_SYMBOL, _UPPER, _LOWER = _marks(SYMBOLS), _marks(bytes(range(65, 91))), _marks(bytes(range(97, 123)))
_LOUD = _marks(SYMBOLS + b"!")


def _distinct(keys: np.ndarray, group: np.ndarray, n: int) -> np.ndarray:
    """How many different keys each group has; keys of different groups differ."""
    return np.bincount(group[np.unique(keys, return_index=True)[1]], minlength=n)


def _measure(part: pa.RecordBatch, text: str) -> list:
    texts = Texts(part.column(text))
    data, n = texts.data, texts.n
    starts, ends, first = texts.words()
    n_words = np.diff(first)
    owner = np.repeat(np.arange(n), n_words)
    seed = mix(np.arange(1, n + 1, dtype=np.uint64))
    hashes = texts.hashes(starts, ends)

    # Words inside windows that occur twice or more: mark from each such window's first word to its last.
    at, keys = windows(hashes, first, REPEAT_WINDOW)
    keys = keys ^ seed[owner[at]]
    ordered = np.sort(keys)
    again = at[np.isin(keys, np.unique(ordered[1:][ordered[1:] == ordered[:-1]]))]
    cover = np.zeros(len(starts) + 1, np.int32)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + REPEAT_WINDOW, -1)
    n_repeat = per_group(np.cumsum(cover[:-1]) > 0, first)

    # Lines with a word: the words' lines, each once.
    breaks = np.flatnonzero(data == 10)
    line = np.searchsorted(breaks, starts)
    new = np.ones(len(starts), bool)
    new[1:] = (line[1:] != line[:-1]) | (owner[1:] != owner[:-1])
    lines, who = line[new], owner[new]
    left = np.maximum(np.concatenate([[0], breaks + 1])[lines], texts.ends[:-1][who])
    right = np.minimum(np.concatenate([breaks, [len(data)]])[lines], texts.ends[1:][who])
    n_lines = np.bincount(who, minlength=n)
    n_dup_lines = n_lines - _distinct(texts.hashes(left, right) ^ seed[who], who, n)

    points = (data & 0xC0) != 0x80
    blank = np.isin(data, [9, 10, 11, 12, 13, 32])
    n_chars, n_symbols = texts.count(points & ~blank), texts.count(_SYMBOL[data])
    same = np.zeros(len(starts), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    last = data[ends - 1]
    upper, lower = texts.count(_UPPER[data]), texts.count(_LOWER[data])
    words = np.maximum(n_words, 1)
    shares = [(per_group(_LOUD[last], first) / words, 0.25),
              (n_symbols / np.maximum(n_chars, 1), 0.08),
              (np.where(upper + lower >= 20, upper / np.maximum(upper + lower, 1), 0), 0.5),
              (per_group(same, first) / words, 0.2),
              (n_repeat / words, 0.3),
              (n_dup_lines / np.maximum(n_lines, 1), 0.5)]
    badness = np.max([share / junk for share, junk in shares], axis=0) if n else np.zeros(0)
    failed = (n_words < 20) | (100 * n_repeat > 30 * n_words)
    return [n_words, n_chars, n_symbols, n_dup_lines, n_repeat, badness, failed]


def measure(docs: DataFrame, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add counts of words, characters, symbols, repeated lines and repeated words,
    the badness, and whether the text fails outright (under 20 words, or over 30% of
    them inside repeated eight-word windows). A null or empty text has zero counts and fails."""
    return map_texts(docs, lambda part: _measure(part, text), MEASURES, keep, text)


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(at most ``k`` of ``n`` events of probability ``p``), exactly."""
    if k >= n:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(p) + (n - k) * math.log1p(-p))
    if k > n * p:  # the upper tail has the falling terms
        total, i = 0.0, k
        while i < n:
            term *= (n - i) / (i + 1) * p / (1 - p)
            total, i = total + term, i + 1
            if term < 1e-17 * (total or 1.0):
                break
        return 1.0 - total
    total, i = 0.0, k
    while i >= 0:
        total += term
        if term < 1e-17 * total:
            break
        term *= i / (n - i + 1) * (1 - p) / p
        i -= 1
    return total


def certify_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str, max_loss: float = 0.02,
                    error: float = 0.05, key: str = "doc_id") -> DataFrame:
    """The strictest certified cutoff of each stratum: ``(stratum, cutoff)``.

    ``labels`` has ``key`` and ``quality`` (1: good). Good documents that fail outright
    don't count, as no cutoff decides them. Strata whose labels are too few to certify
    anything have no row; missing strata count as one, named by null.
    """
    good = labels.where("quality = 1").select(key).distinct()
    held = measured.where("not base_failed").join(good, key, "left_semi")
    step = F.lit(0)
    for level in GRID:  # how many steps, from the strictest, a text's badness reaches
        step = step + (F.col("badness") >= F.lit(level)).cast("int")
    counts = (held.select(F.col(stratum).alias("_s"), (F.lit(len(GRID)) - step).alias("_first"))
              .groupBy("_s", "_first").agg(F.count("*").alias("_n")))
    steps = [F.sum(F.when(F.col("_first") <= k, F.col("_n")).otherwise(0)).alias(f"_k{k}") for k in range(len(GRID))]
    lost = counts.groupBy("_s").agg(F.sum("_n").alias("_n"), F.array(*steps).alias("_lost"))
    lost = lost.crossJoin(F.broadcast(lost.agg(F.greatest(F.count("*"), F.lit(1)).alias("_strata"))))

    @F.pandas_udf("double")
    def strictest(n: pd.Series, lost: pd.Series, strata: pd.Series) -> pd.Series:
        def pick(n: int, lost: list[int], strata: int) -> float | None:
            best = None
            for level, k in zip(GRID, lost):
                if binomial_tail(int(k), int(n), max_loss) > error / strata:
                    break
                best = level
            return best
        return pd.Series([pick(*row) for row in zip(n, lost, strata)], dtype="float64")

    return (lost.select(F.col("_s").alias(stratum), strictest("_n", "_lost", "_strata").alias("cutoff"))
            .where("cutoff is not null and not isnan(cutoff)"))


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add ``kept``: false for texts that fail outright or reach their stratum's cutoff.
    Without a certified cutoff only the outright failures go."""
    c = cutoffs.select(F.col(stratum).alias("_s"), F.col("cutoff").alias("_cutoff"))
    joined = measured.join(c, measured[stratum].eqNullSafe(c["_s"]), "left")
    beyond = F.coalesce(F.col("badness") >= F.col("_cutoff"), F.lit(False))
    return joined.withColumn("kept", ~F.col("base_failed") & ~beyond).drop("_s", "_cutoff")
