"""The boosting round at which training should have stopped, by exact validation AUC.

Measuring the exact AUC of every round would shuffle each client's score once for each round. Instead, every task counts its
scores in bins, and a round's counts bound its AUC from both sides: pairs in different bins are settled, pairs within one
may be won or lost. Only rounds that might be the best so far and can't be told apart by their bounds are then measured exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.trees import Ensemble

BINS = 1 << 20
#: Scores, rows times rounds, that a task holds at once.
SCORES_HELD = 4_000_000
#: Rounds whose exact scores are shuffled in one go.
TOGETHER = 50


def _counts(vectors: DataFrame, ensemble: Ensemble, rounds: list[int], label: str, bins: int | None) -> DataFrame:
    """``(round, at, pos, neg)``: clients by score after each of the rounds, or by its bin."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step, chosen = max(1, SCORES_HELD // max(rounds)), np.array(rounds) - 1
        for rows in (whole[k:k + step] for whole in batches for k in range(0, len(whole), step)):
            at = 1.0 / (1.0 + np.exp(-2.0 * ensemble.round_margins(np.vstack(rows["x"].to_numpy()))[:, chosen]))
            if bins:
                at = np.floor(at * bins)
            one = pd.DataFrame({"round": np.tile(rounds, len(rows)), "at": at.ravel(), "pos": np.repeat(rows[label].to_numpy(np.int64), len(rounds))})
            found = one.groupby(["round", "at"])["pos"].agg(["sum", "count"]).reset_index()
            yield pd.DataFrame({"round": found["round"], "at": found["at"], "pos": found["sum"], "neg": found["count"] - found["sum"]})

    return (vectors.where(F.col(label).isNotNull()).mapInPandas(count, "round int, at double, pos long, neg long")
            .groupBy("round", "at").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))


def _won(counts: DataFrame, *within: str) -> DataFrame:
    """For each round, the (defaulter, payer) pairs in the same group whose defaulter has the higher score or bin, and those tied."""
    below = Window.partitionBy("round", *within).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    pos = F.col("pos").cast("double")
    return (counts.withColumn("below", F.coalesce(F.sum("neg").over(below), F.lit(0))).groupBy("round")
            .agg(F.sum(pos * F.col("below")).alias("won"), F.sum(pos * F.col("neg")).alias("tied"),
                 F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))


def contested(bounds: dict[int, tuple[float, float]]) -> list[int]:
    """The rounds that may beat all before them and whose bounds overlap those of another such round."""
    best, able = -math.inf, []
    for round_, (low, high) in sorted(bounds.items()):
        if high > best:
            able.append((low, high, round_))
        best = max(best, low)
    able.sort()
    out, reach = set(), (-math.inf, 0)
    for low, high, round_ in able:
        if low <= reach[0]:
            out |= {round_, reach[1]}
        reach = max(reach, (high, round_))
    return sorted(out)


def round_aucs(vectors: DataFrame, ensemble: Ensemble, label: str = "TARGET", bins: int = BINS) -> list[tuple[int, float]]:
    """``(round, AUC)`` after every boosting round, good for telling which rounds beat all before them.

    The AUC is exact wherever that decides; elsewhere it is the lower bound. ``vectors`` has the model's input as ``x``. Without
    clients of both classes the AUC is NaN, and no round beats another.
    """
    everything = list(range(1, len(ensemble.trees) + 1))
    rows = _won(_counts(vectors, ensemble, everything, label, bins)).collect()
    pairs = {r["round"]: float(r["pos"]) * r["neg"] for r in rows}
    if not rows or not all(pairs.values()):
        return [(r, math.nan) for r in everything]
    won = {r["round"]: r["won"] for r in rows}
    close = contested({r["round"]: (r["won"], r["won"] + r["tied"]) for r in rows})
    for k in range(0, len(close), TOGETHER):
        scores = _counts(vectors, ensemble, close[k:k + TOGETHER], label, None).withColumn("bin", F.floor(F.col("at") * bins))
        for r in _won(scores, "bin").collect():
            won[r["round"]] += r["won"] + r["tied"] / 2
    return [(r, won[r] / pairs[r]) for r in everything]


def stopping_round(aucs: list[tuple[int, float]], patience: int) -> tuple[int, bool]:
    """The best round so far when ``patience`` rounds have brought no gain, and whether that happened.
    Later rounds play no part, so the answer doesn't depend on how many were fitted."""
    best_round, best_auc = 0, -math.inf
    for round_, auc in aucs:
        if auc > best_auc:
            best_round, best_auc = round_, auc
        elif round_ - best_round >= patience:
            return best_round, True
    return best_round, False
