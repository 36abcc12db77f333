"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """The value with NaN turned into NULL (NaN means missing)."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_missing(c: str | Column, data_type: DataType | None = None) -> Column:
    """NULL, or NaN for floating-point columns."""
    c = col(c)
    if data_type is None or isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def flag(cond: Column) -> Column:
    """A comparison as 0/1 where a missing operand counts as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def equals_exactly(c: str | Column, value: str) -> Column:
    """Exact string equality; NULL matches nothing (gives false)."""
    return F.coalesce(col(c) == F.lit(value), F.lit(False))


def clip_at_zero(c: Column) -> Column:
    """Negative values become 0; a missing value stays missing."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def ratio_or(num: Column, den: Column, fallback: float | None) -> Column:
    """``num / den`` when ``den`` is positive, else ``fallback``."""
    return F.when(den > 0, num / den).otherwise(
        F.lit(fallback) if fallback is not None else F.lit(None).cast("double"))


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den``; NULL when ``den`` is 0 or missing."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def zero_divide(num: Column, den: Column) -> Column:
    """``num / den``, with 0 for a zero denominator (metric convention)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def days_to_months(c: Column) -> Column:
    """A signed day offset as whole months ago: ``floor(|days| / 30)``."""
    return F.floor(F.abs(c) / F.lit(30)).cast("long")


def sql_string(text: str) -> str:
    """A SQL string literal of ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def unpivot_columns(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """``(*keep, column_name, value)``: one row per column of each input row
    (values as stored, nulls included), built from one SQL expression."""
    pairs = ", ".join(f"named_struct('column_name', {sql_string(c)}, 'value', {quoted(c)})" for c in columns)
    return df.selectExpr(*[quoted(k) for k in keep or []], f"inline(array({pairs}))")
