"""Bounded samples of labelled documents, on which models are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample(docs: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(text, label)`` of about ``most`` labelled documents at most, all if there are fewer.

    The choice depends on the key's hash alone. Only the chosen keys are sent to the texts,
    so the documents aren't shuffled. Equal texts count once; null texts and labels are left out.
    """
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("int").alias("label"))
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(F.lit("fit"), key), F.lit(1_000_000)) < int(share * 1_000_000))
    return (docs.select(key, F.col(text).alias("text")).where("text is not null")
            .join(F.broadcast(chosen), key).select("text", "label").dropDuplicates(["text"]))
