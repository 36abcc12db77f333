"""Exact order statistics without sorting or shuffling the values.

A mergeable sketch of each group (``percentile_approx``) tells between which two values a wanted rank
lies. The next scan counts what is below that bracket and keeps only the values inside it, before
anything is shuffled. If a bracket still holds many, it is sketched and narrowed again; every scan leaves
a few hundredths. What the sketch suggests is checked against exact counts, so its error costs a scan at most.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Evenly spaced quantiles that a sketch is asked for, and its accuracy (its ranks are off by 1 / ACCURACY at most).
PROBES = 200
ACCURACY = 2_000
# About as many values of one bracket reach the driver at most.
COLLECTED = 20_000
# Shares of a count that miss a whole number only by floating-point error count as whole.
ROUNDING = 1e-6


@dataclass
class Bracket:
    """Where two neighbouring ranks of a group lie: ``before`` values are below ``low``, ``inside`` from there up to
    ``high``."""

    key: tuple
    fraction: float
    ranks: tuple[int, int]
    weight: float
    low: float = -math.inf
    high: float = math.inf
    before: int = 0
    inside: int = 0

    def narrow(self, probes: list[float]) -> int:
        """Move the borders to the probes around the ranks; returns how many values lie between them, about."""
        places = [(r - self.before) / self.inside for r in self.ranks]
        first = math.floor((places[0] - 2 / ACCURACY) * PROBES) - 1
        last = math.ceil((places[1] + 2 / ACCURACY) * PROBES) + 1
        self.low = probes[first] if first > 0 else self.low
        self.high = probes[last] if last < PROBES else self.high
        return (min(last, PROBES) - max(first, 0)) * self.inside // PROBES


def _rank_positions(n: int, fraction: float) -> tuple[int, int, float]:
    """1-based ranks bracketing position ``f * (n - 1)`` and the weight of the upper one."""
    pos = fraction * (n - 1)
    lo = math.floor(pos)
    frac = pos - lo
    return lo + 1, min(lo + 2, n), frac


def place_values(data: DataFrame, groups: list[str], brackets: list[Bracket]) -> DataFrame:
    """``(_id, _v)`` for every value and each bracket of its group that it isn't above; ``_v`` is null if it is below.

    The brackets are a few rows for each group, so they are sent to the values.
    """
    schema = ", ".join([f"_g{i} {data.schema[g].dataType.simpleString()}" for i, g in enumerate(groups)]
                       + ["_id int", "_low double", "_high double"])
    table = data.sparkSession.createDataFrame([(*b.key, i, b.low, b.high) for i, b in enumerate(brackets)], schema)
    same = F.col("_v") <= F.col("_high")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return data.join(F.broadcast(table), same).select("_id", F.when(F.col("_v") >= F.col("_low"), F.col("_v")).alias("_v"))


def exact_quantiles(long: DataFrame, groups: list[str], value: str,
                    fractions: list[float], interpolate: bool = True) -> dict[tuple, dict[float, float | None]]:
    """Linear-interpolation quantiles at ``f * (count - 1)`` of the sorted
    non-missing values, per group. Returns ``{group key: {fraction: value}}``.

    Infinite values have ranks like any other; between two equal values,
    infinite or not, nothing is interpolated. Without ``interpolate`` a quantile is the
    smallest value that at least that share of the values doesn't exceed.
    """
    data = (long.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
            .select(*groups, F.col(value).cast("double").alias("_v")))
    sketch = F.percentile_approx("_v", [k / PROBES for k in range(PROBES + 1)], ACCURACY).alias("probes")
    todo: list[Bracket] = []
    large: list[Bracket] = []
    for row in data.groupBy(*groups).agg(F.count("_v").alias("n"), sketch).collect():
        for f in fractions if row["n"] else []:
            share = max(1, math.ceil(f * row["n"] - ROUNDING))
            low, high, weight = _rank_positions(row["n"], f) if interpolate else (share, share, 0.0)
            b = Bracket(tuple(row[g] for g in groups), f, (low, high), weight, inside=row["n"])
            (large if b.narrow(row["probes"]) > COLLECTED else todo).append(b)
    while large:
        found = {r["_id"]: r for r in place_values(data, groups, large).groupBy("_id").agg(
            F.count("_v").alias("inside"), F.count(F.lit(1)).alias("n"), F.approx_count_distinct("_v").alias("distinct"),
            sketch).collect()}
        again = []
        for i, b in enumerate(large):
            row = found.get(i)
            if _widened(b, row["n"] - row["inside"] if row else 0, row["inside"] if row else 0):
                again.append(b)
            elif row["distinct"] <= COLLECTED:
                # Few values, though maybe in very many rows: they can be counted as they are.
                todo.append(b)
            else:
                (again if b.narrow(row["probes"]) > COLLECTED else todo).append(b)
        large = again
    out: dict[tuple, dict[float, float | None]] = {b.key: {} for b in todo}
    while todo:
        counts: list[list[tuple[float | None, int]]] = [[] for _ in todo]
        for r in place_values(data, groups, todo).groupBy("_id", "_v").count().collect():
            counts[r["_id"]].append((r["_v"], r["count"]))
        again = []
        for b, rows in zip(todo, counts):
            before = sum(n for v, n in rows if v is None)
            inside = sorted((v, n) for v, n in rows if v is not None)
            if _widened(b, before, sum(n for _, n in inside)):
                again.append(b)
                continue
            ends = list(accumulate((n for _, n in inside), initial=before))[1:]
            low, high = (inside[bisect_left(ends, rank)][0] for rank in b.ranks)
            out[b.key][b.fraction] = low if low == high or b.weight == 0 else low + (high - low) * b.weight
        todo = again
    return {key: {f: found[f] for f in fractions} for key, found in out.items()}


def _widened(b: Bracket, before: int, inside: int) -> bool:
    """Note a bracket's exact counts. If they show that a rank lies outside, open the bracket on that side."""
    b.before, b.inside = before, inside
    below, above = b.ranks[0] <= before, b.ranks[1] > before + inside
    b.low, b.high = -math.inf if below else b.low, math.inf if above else b.high
    return below or above
