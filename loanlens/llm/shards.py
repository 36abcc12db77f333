"""A reproducible global shuffle into shards of equal row counts.

Rows are numbered in key order, and a keyed Feistel network permutes the numbers. The network works on a
power of four just above the row count; a number that leaves the range is permuted again until it is back
("cycle walking"), which keeps the mapping one to one. Place ``p`` of the shuffle is slot ``p // shards`` of shard
``p % shards``, so where a row went, and which row a slot holds, can be computed without a lookup.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.text import mix
from loanlens.session import ensure_checkpoint_dir

ROUNDS = 4


def permute(numbers: np.ndarray, n: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """The image of ``numbers`` under a permutation of ``0 .. n - 1`` that ``seed`` chooses, or its inverse."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(ROUNDS, dtype=np.uint64) + np.uint64(seed * ROUNDS + 1))
    out = np.array(numbers, np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for key in keys[::-1] if inverse else keys:
            if inverse:
                left, right = right ^ (mix(left ^ key) & low), left
            else:
                left, right = right, left ^ (mix(right ^ key) & low)
        out[todo] = left << half | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def number_rows(rows: DataFrame, *order: str | Column) -> DataFrame:
    """Add ``row``, each row's number from 0 in the given order. The rows are sorted by ranges
    and saved once, so numbers survive lost executors; only one count for each range is sent on."""
    ensure_checkpoint_dir(rows.sparkSession)
    ordered = (rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
               .withColumn("_part", F.spark_partition_id())
               .withColumn("row", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    counts = sorted(ordered.groupBy("_part").count().collect())
    starts = np.cumsum([0, *(r["count"] for r in counts)])
    table = F.lit([int(x) for x in starts[:-1]]) if counts else F.lit([0])
    place = {r["_part"]: i for i, r in enumerate(counts)}
    index = F.lit([place.get(p, 0) for p in range(max(place, default=0) + 1)])
    return ordered.withColumn("row", F.col("row") + table[index[F.col("_part")]]).drop("_part")


def assign(docs: DataFrame, shards: int, seed: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, size, text_crc32, row, shard, slot)`` for every row.

    Size is the text's UTF-8 bytes plus 16 for the key and framing; a null text has none. Shards differ by one
    row at most. The result depends on the rows alone, not on their order or partitions:
    rows with equal keys are told apart by size and checksum.
    """
    body = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    rows = docs.select(F.col(key), (F.octet_length(body) + 16).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    numbered = number_rows(rows, key, "size", "text_crc32")
    n = numbered.count()

    @F.pandas_udf("long")
    def place(row: pd.Series) -> pd.Series:
        return pd.Series(permute(row.to_numpy(), n, seed))

    return (numbered.withColumn("_place", place("row"))
            .withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards).cast("long")).drop("_place"))


def write(docs: DataFrame, assigned: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write the documents as one folder for each shard, in slot order. Keys must be unique and not null."""
    placed = docs.drop("shard", "slot").join(assigned.select(key, "shard", "slot"), key)
    placed.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
