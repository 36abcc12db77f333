"""Column selection, cleaning, de-duplication and category coding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loanlens.functions.columns import present, unpivot_columns
from loanlens.session import ensure_checkpoint_dir

CLIENT = "SK_ID_CURR"
# Building-statistic suffixes dropped from the applicant table, and two sparse columns.
DROP_KEYWORDS = ("AVG", "MEDI", "MODE")
DROP_COLUMNS = ("EXT_SOURCE_1", "OWN_CAR_AGE")


def drop_by_keyword(df: DataFrame, keywords: tuple[str, ...] = DROP_KEYWORDS,
                    columns: tuple[str, ...] = DROP_COLUMNS) -> DataFrame:
    """Drop columns whose name contains a keyword (case-sensitive) and the named ones."""
    keep = [c for c in df.columns if not any(k in c for k in keywords) and c not in columns]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def floor_and_fill(df: DataFrame, column: str = "AMT_CREDIT_SUM_DEBT") -> DataFrame:
    """Set a missing (null or NaN) or negative amount to 0; other columns pass through."""
    v = present(column)
    cleaned = F.when(v.isNull() | (v < 0), F.lit(0.0)).otherwise(F.col(column)).cast(df.schema[column].dataType)
    return df.withColumn(column, cleaned)


def dedupe_by_key(df: DataFrame, key: str = CLIENT) -> DataFrame:
    """One row per key. Rows sharing a key are copies, so any one will do;
    map-side partial aggregation collapses a heavily repeated key early."""
    return df.dropDuplicates([key])


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def rank_distinct_values(values: DataFrame) -> DataFrame:
    """``(column_name, value, code)``: 0-based rank of each distinct non-null
    value within its column, in code-point order.

    Values are sorted into ranges of about equal size and ranked within them, and each
    range is offset by the sizes of the ranges before it, so no window holds a whole
    column, however alike its values begin. The ranges are saved once, since sorting
    again could cut them elsewhere.
    """
    ensure_checkpoint_dir(values.sparkSession)
    distinct = values.where(F.col("value").isNotNull()).select("column_name", "value").distinct()
    with_p = distinct.repartitionByRange("column_name", "value").withColumn("_p", F.spark_partition_id()).checkpoint()
    sizes = with_p.groupBy("column_name", "_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.partitionBy("column_name").orderBy("_p")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy("column_name", "_p").orderBy("value")
    return (with_p.join(offsets.select("column_name", "_p", "_off"), ["column_name", "_p"])
            .select("column_name", "value",
                    (F.col("_off") + F.row_number().over(within) - 1).cast("int").alias("code")))


def category_codes(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Ordered category codes of every string column; NULL gets code -1 (a
    row only when the column has nulls)."""
    columns = columns if columns is not None else string_columns(df)
    long = unpivot_columns(df, columns, [])
    codes = rank_distinct_values(long)
    nulls = (long.where(F.col("value").isNull()).select("column_name").distinct()
             .select("column_name", F.lit(None).cast("string").alias("value"), F.lit(-1).alias("code")))
    return codes.unionByName(nulls)


def index_categories(train: DataFrame, apply_to: DataFrame, key: str = CLIENT,
                     columns: list[str] | None = None) -> DataFrame:
    """Alphabetical category indexes learnt on ``train``,
    applied to ``apply_to``: one row per (key, column) with the stored value
    and its index; an unseen or missing value gets the shared index k."""
    columns = columns if columns is not None else string_columns(train)
    codes = rank_distinct_values(unpivot_columns(train, columns, []))
    k = codes.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("_k"))
    names = train.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    all_k = F.broadcast(names.join(k, "column_name", "left")
                        .select("column_name", F.coalesce("_k", F.lit(0)).alias("_k")))
    long = unpivot_columns(apply_to, columns, [key])
    return (long.join(codes, ["column_name", "value"], "left")
            .join(all_k, "column_name")
            .select(key, "column_name", "value",
                    F.coalesce(F.col("code"), F.col("_k")).cast("int").alias("index")))
