"""Seeded, partitioning-independent sampling and splitting.

Random order comes from a seeded 64-bit hash of the key (``xxhash64``), with
the key itself breaking ties, so the same input and seed give the same
members however the data is partitioned. Each use salts the seed
differently, so small samples do not all fall inside the validation set.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLIENT = "SK_ID_CURR"
# Rank buckets: the top bits of the hash, which keep the hash order.
RANK_BUCKET_BITS = 12


def hash_order(key: str | Column, seed: int, salt: str) -> Column:
    """A seeded pseudo-random order of keys."""
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(f"{salt}:{seed}"), k)


def first_by_hash(keys: DataFrame, n: int, hashed: Column, key: str) -> DataFrame:
    """At least the ``min(n, all)`` distinct keys with the smallest hashes, with their hash ``_h``, and few others.

    The row count says below which hash about n keys lie, and a margin makes fewer unlikely. Rows above are dropped in
    the scan, before repeated keys are looked for. If too few are left after all (keys repeat often), the limit rises.
    """
    rows = keys.select(key).where(F.col(key).isNotNull()).withColumn("_h", hashed)
    total, wanted = rows.count(), n + 5 * math.sqrt(n) + 10
    while True:
        share = min(1.0, wanted / max(total, 1))
        limit = min(-(1 << 63) + int(share * (1 << 64)), (1 << 63) - 1)
        found = rows.where(F.col("_h") <= F.lit(limit)).distinct()
        if share == 1 or (got := found.count()) >= n:
            return found
        wanted *= max(2.0, 1.5 * n / max(got, 1))


def sample_keys(keys: DataFrame, n: int, seed: int = 42, key: str = CLIENT,
                salt: str = "sample") -> DataFrame:
    """Exactly ``min(n, distinct keys)`` keys, each subset equally likely.

    The n smallest by hash, from little more than n candidates.
    """
    return first_by_hash(keys, n, hash_order(key, seed, salt), key).orderBy("_h", key).limit(n).select(key)


def hash_rank(df: DataFrame, key: str, seed: int, salt: str,
              group: str | None = None) -> DataFrame:
    """Add ``_rank``: the 1-based position of each row in the seeded hash
    order, within ``group`` if given.

    Rows are ranked inside hash-range buckets (a window per bucket), and a
    small table of bucket sizes gives each bucket its offset, so no window
    ever holds a whole group.
    """
    h = hash_order(key, seed, salt)
    bucket = F.shiftright(h, 64 - RANK_BUCKET_BITS)
    parts = [group] if group else []
    ranked = df.withColumn("_h", h).withColumn("_b", bucket)
    sizes = ranked.groupBy(*parts, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    offsets = sizes.withColumn(
        "_off",
        F.coalesce(F.sum("_bn").over(
            Window.partitionBy(*parts).orderBy("_b")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy(*parts, "_b").orderBy("_h", key)
    return (ranked
            .withColumn("_r", F.row_number().over(within))
            .join(F.broadcast(offsets.select(*parts, "_b", "_off")), [*parts, "_b"])
            .withColumn("_rank", F.col("_r") + F.col("_off"))
            .drop("_h", "_b", "_r", "_off"))


def class_quotas(counts: dict[object, int], share: float) -> dict[object, int]:
    """Validation rows per class: ``v = ceil(share * n)`` shared out in
    proportion to class size, leftovers to the largest fractional parts."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    v = math.ceil(share * n - 1e-9)
    exact = {c: v * k / n for c, k in counts.items()}
    quota = {c: math.floor(x) for c, x in exact.items()}
    left = v - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), str(c)))
    for c in order[:left]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, label: str = "TARGET", key: str = CLIENT,
                     val_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Stratified train / validation split of distinct keys.

    Returns ``(key, split)`` with split ``'train'`` or ``'val'``. Class
    sizes (one tiny aggregate) fix each class's validation quota; keys then
    go to validation by seeded hash rank within their class.
    """
    keys = df.select(key, label).where(F.col(key).isNotNull()).dropDuplicates([key])
    counts = {r[0]: r[1] for r in keys.groupBy(label).count().collect()}
    quota = class_quotas(counts, val_share)
    ranked = hash_rank(keys, key, seed, "split", group=label)
    limit = F.lit(None).cast("long")
    for c, q in quota.items():
        cond = F.col(label).isNull() if c is None else (F.col(label) == F.lit(c))
        limit = F.when(cond, F.lit(q)).otherwise(limit)
    return ranked.select(
        key,
        F.when(F.col("_rank") <= limit, F.lit("val")).otherwise(F.lit("train")).alias("split"))


def stratified_folds(df: DataFrame, folds: int = 5, label: str = "TARGET", key: str = CLIENT, seed: int = 42) -> DataFrame:
    """``(key, fold)``: distinct keys dealt to folds 0 to ``folds - 1``. Any two folds' counts of a
    class differ by one at most; keys without a label are a class too."""
    keys = df.where(F.col(key).isNotNull()).select(key, F.coalesce(F.col(label).cast("int"), F.lit(-1)).alias("_class")).dropDuplicates([key])
    return hash_rank(keys, key, seed, "fold", group="_class").select(key, ((F.col("_rank") - 1) % folds).cast("int").alias("fold"))


def nested_subsets(df: DataFrame, sizes: list[int], seed: int = 42,
                   key: str = CLIENT) -> DataFrame:
    """``(subset_size, key)`` for nested seeded subsets: one random order of
    all keys, each subset its first ``min(size, n)`` keys."""
    largest = max(sizes)
    top = first_by_hash(df, largest, hash_order(key, seed, "subset"), key).orderBy("_h", key).limit(largest)
    ranked = top.withColumn("_rank", F.row_number().over(Window.orderBy("_h", key)))
    size_col = F.explode(F.array(*[F.lit(int(s)).cast("long") for s in sorted(sizes)]))
    return (ranked.select(key, "_rank", size_col.alias("subset_size"))
            .where(F.col("_rank") <= F.col("subset_size"))
            .select("subset_size", key))
