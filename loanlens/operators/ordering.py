"""Ordered reports: top-k, repeatable previews and rounded metrics.

Top-k and previews are ``orderBy(...).limit(k)``, which Spark runs as a
per-partition top-k merged once (no global sort of the table); the key is
always the last sort column, so ties and repeated runs give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, column: str, k: int | None = None, ascending: bool = False,
          key: str | None = "SK_ID_CURR") -> DataFrame:
    """Rows sorted by ``column`` (missing last), ties by ``key``; the first
    ``k`` rows when ``k`` is given."""
    c = F.col(column)
    order = [c.asc_nulls_last() if ascending else c.desc_nulls_last()]
    if key and key in df.columns and key != column:
        order.append(F.col(key).asc_nulls_last())
    out = df.orderBy(*order)
    return out.limit(k) if k is not None else out


def preview(df: DataFrame, n: int = 5, key: str | None = "SK_ID_CURR") -> DataFrame:
    """The first ``n`` rows; by ``key`` when the table has it, so a rerun shows
    the same rows."""
    if key and key in df.columns:
        return df.orderBy(F.col(key).asc_nulls_last()).limit(n)
    return df.limit(n)


def round_metrics(df: DataFrame, places: int, columns: list[str] | None = None) -> DataFrame:
    """Round floating-point columns (all of them by default) to ``places``
    decimals, half to even."""
    wanted = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    return df.select(*[F.bround(F.col(f"`{c}`"), places).alias(c) if c in wanted else F.col(f"`{c}`")
                       for c in df.columns])
