"""Shapley values of any scoring function, from DataFrame to DataFrame.

The worth of a set of features is the mean score when these have the client's values and the others those of
background clients. Features join one after the other, in several orders, and a feature's value is the mean gain when
it joins. With few features all orders are taken, which is exact for the background used; with many, random ones, each
also in reverse.
"""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import quoted
from loanlens.operators.sampling import sample_keys

CLIENT = "SK_ID_CURR"
# Background clients at most: a mean score over them is off by about a hundredth of the scores' range, rarely by two.
BACKGROUND = 3_000
# Orders of the features at most.
ORDERS = 120


def set_weights(n: int, most: int = ORDERS, seed: int = 0) -> dict[str, list[float]]:
    """How much the worth of each set counts for each of ``n`` features. A set is written as a string of 0 and 1."""
    if math.factorial(n) <= most:
        orders = list(itertools.permutations(range(n)))
    else:
        shuffled = [random.Random(seed * most + k).sample(range(n), n) for k in range(max(1, most // 2))]
        orders = [order for some in shuffled for order in (some, some[::-1])]
    out: dict[str, list[float]] = defaultdict(lambda: [0.0] * n)
    for order in orders:
        members = ["0"] * n
        for feature in order:
            out["".join(members)][feature] -= 1 / len(orders)
            members[feature] = "1"
            out["".join(members)][feature] += 1 / len(orders)
    return dict(out)


def explain(clients: DataFrame, background: DataFrame, features: list[str], scorer: Callable[[DataFrame], DataFrame],
            key: str = CLIENT, most: int = BACKGROUND, orders: int = ORDERS, seed: int = 42) -> DataFrame:
    """``(key, feature, score, attribution, base_value)`` for every client and feature.

    ``scorer`` adds a column ``score`` to rows with the features and leaves other columns alone. The background is all
    clients of ``background``, or ``most`` of them drawn by ``seed``, so its size doesn't grow with the data and it
    can be sent to every task. Attributions and ``base_value``, the mean score of the background, add up to the
    client's score. A key counts once in both tables.
    """
    rows = clients.where(F.col(key).isNotNull()).dropDuplicates([key]).select(key, *features)
    drawn = (background.join(F.broadcast(sample_keys(background, most, seed, key)), key).dropDuplicates([key])
             .select(*[F.col(quoted(f)).alias(f"_other{i}") for i, f in enumerate(features)]))
    base = scorer(drawn.toDF(*features)).agg(F.avg("score")).first()[0]
    weights = set_weights(len(features), orders, seed)
    nobody, everybody = (weights.pop(x * len(features)) for x in "01")
    sets = rows.withColumn("_set", F.explode(F.array(*map(F.lit, weights)) if weights else F.array().cast("array<string>")))
    mixed = sets.crossJoin(F.broadcast(drawn)).select(key, "_set", *[
        F.when(F.substring("_set", i + 1, 1) == "1", F.col(quoted(f))).otherwise(F.col(f"_other{i}")).alias(f)
        for i, f in enumerate(features)])
    worth = scorer(mixed).groupBy(key, "_set").agg(F.avg("score").alias("_worth"))
    spark = clients.sparkSession
    table = spark.createDataFrame([(s, f, w) for s, ws in weights.items() for f, w in zip(features, ws) if w],
                                  "_set string, feature string, _weight double")
    inner = (worth.join(F.broadcast(table), "_set").groupBy(key, "feature")
             .agg(F.sum(F.col("_weight") * F.col("_worth")).alias("_inner")))
    ends = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(full).alias("full"), F.lit(empty).alias("empty"))
                               for f, full, empty in zip(features, everybody, nobody)]))
    scored = scorer(rows).select(key, "score", ends.alias("_end")).select(key, "score", "_end.*")
    value = F.coalesce("_inner", F.lit(0.0)) + F.col("full") * F.col("score") + F.col("empty") * F.lit(base)
    return (scored.join(inner, [key, "feature"], "left")
            .select(key, "feature", "score", value.alias("attribution"), F.lit(base).alias("base_value")))
