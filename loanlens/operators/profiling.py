"""Profiling and statistics of the source tables.

Each profile is one aggregate over the table with one expression per
column (so a table is scanned once however many columns it has),
followed by an unpivot of the single result row. Per-value profiles
unpivot the string columns first and aggregate with map-side combine, so
a value held by a large share of rows collapses before the shuffle.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, FloatType, IntegerType, LongType, NumericType, StringType,
                               StructField)

from loanlens.functions.columns import present, quoted, sql_string, unpivot_columns
from loanlens.functions.quantiles import exact_quantiles
from loanlens.functions.stats import student_t_two_sided_p

LABEL = "TARGET"
CLIENT = "SK_ID_CURR"

# Applicant amounts and ages studied by label.
KEY_VARIABLES = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "DAYS_BIRTH", "DAYS_EMPLOYED"]
# Applicant categories whose default rates are compared.
KEY_CATEGORIES = ["CODE_GENDER", "NAME_EDUCATION_TYPE", "NAME_INCOME_TYPE", "NAME_FAMILY_STATUS",
                  "OCCUPATION_TYPE"]
# The twelve applicant columns of the correlation study.
CORRELATION_COLUMNS = ["TARGET", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE",
                       "DAYS_BIRTH", "DAYS_EMPLOYED", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3",
                       "DAYS_ID_PUBLISH", "DAYS_REGISTRATION"]
# Main numeric bureau columns.
BUREAU_NUMERIC = ["DAYS_CREDIT", "CREDIT_DAY_OVERDUE", "DAYS_CREDIT_ENDDATE", "AMT_CREDIT_SUM",
                  "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_LIMIT", "AMT_CREDIT_SUM_OVERDUE"]
# Pensioners carry this value in DAYS_EMPLOYED.
EMPLOYED_SENTINEL = 365243
DENSITY = "point int, x double, density double, count_scaled double"
# Boxes in a bandwidth, powers kept of each, and bandwidths after which a kernel is 0 in double precision.
KERNEL_BOXES = 4
KERNEL_POWERS = 24
KERNEL_REACH = 39.0


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _missing_sql(f: StructField) -> str:
    """SQL condition: the field is NULL, or NaN for floating-point fields."""
    c = quoted(f.name)
    nan = f" OR isnan({c})" if isinstance(f.dataType, (DoubleType, FloatType)) else ""
    return f"({c} IS NULL{nan})"


def _missing_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and the null-or-NaN count of every column, from one aggregate.

    The wide aggregate is written as SQL text: one expression string per
    column instead of many small column objects built on the driver.
    """
    exprs = [f"sum(CASE WHEN {_missing_sql(f)} THEN 1 ELSE 0 END) AS m{i}" for i, f in enumerate(df.schema.fields)]
    row = df.selectExpr("count(1) AS _rows", *exprs).first()
    return int(row["_rows"]), {f.name: int(row[f"m{i}"] or 0) for i, f in enumerate(df.schema.fields)}


def _rows(df: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame(rows, schema)


def table_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns, the first ten column names and missing cells per table."""
    parts = []
    for name, df in tables.items():
        flags = " + ".join(f"CASE WHEN {_missing_sql(f)} THEN 1 ELSE 0 END" for f in df.schema.fields) or "0"
        parts.append(df.selectExpr("count(1) AS rows", f"CAST(coalesce(sum({flags}), 0) AS BIGINT) AS missing_cells")
                     .select(F.lit(name).alias("table_name"), "rows",
                             F.lit(len(df.columns)).cast("long").alias("columns"),
                             F.lit(", ".join(df.columns[:10])).alias("first_columns"),
                             "missing_cells"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_info(df: DataFrame) -> DataFrame:
    """Type and count of present (neither null nor NaN) values per column,
    from one aggregate written as SQL text."""
    fields = df.schema.fields
    counts = df.selectExpr(*[f"count(CASE WHEN NOT {_missing_sql(f)} THEN 1 END) AS c{i}"
                             for i, f in enumerate(fields)])
    rows = ", ".join(
        f"named_struct('column_name', {sql_string(f.name)}, 'position', {i + 1}, "
        f"'data_type', {sql_string(f.dataType.simpleString())}, 'non_missing', CAST(c{i} AS BIGINT))"
        for i, f in enumerate(fields))
    return counts.selectExpr(f"inline(array({rows}))")


def columns_by_type(df: DataFrame) -> DataFrame:
    """Each column as 'categorical' (string) or 'numeric', with the count of its kind."""
    kinds = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            kinds.append((f.name, "categorical"))
        elif isinstance(f.dataType, NumericType):
            kinds.append((f.name, "numeric"))
    totals = {k: sum(1 for _, kk in kinds if kk == k) for _, k in kinds}
    return _rows(df, [(c, k, totals[k]) for c, k in kinds],
                 "column_name string, kind string, kind_count bigint")


def key_cardinality(df: DataFrame, client: str = CLIENT, credit: str = "SK_ID_BUREAU",
                    approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Rows, distinct clients, distinct credits and rows per client."""
    if approximate:
        dc = F.approx_count_distinct(client, rsd)
        dk = F.approx_count_distinct(credit, rsd)
    else:
        dc = F.count_distinct(client)
        dk = F.count_distinct(credit)
    agg = df.agg(F.count(F.lit(1)).alias("rows"), dc.cast("long").alias("distinct_clients"),
                 dk.cast("long").alias("distinct_credits"))
    return agg.select("rows", "distinct_clients", "distinct_credits",
                      F.try_divide(F.col("rows").cast("double"), F.col("distinct_clients"))
                      .alias("rows_per_client"))


def missing_report(df: DataFrame, top_k: int | None = None, min_count: int | None = None) -> DataFrame:
    """Missing count and percent of each column with missing values, most first."""
    rows, counts = _missing_counts(df)
    items = [(c, n) for c, n in counts.items() if n > 0 and (min_count is None or n > min_count)]
    items.sort(key=lambda t: (-t[1], t[0]))
    if top_k is not None:
        items = items[:top_k]
    return _rows(df, [(i + 1, c, n, 100.0 * n / rows if rows else None) for i, (c, n) in enumerate(items)],
                 "rank int, column_name string, missing_count bigint, missing_pct double")


def missing_bands(df: DataFrame) -> DataFrame:
    """Columns whose missing percent lies in (0,10], (10,50] and (50,100]."""
    rows, counts = _missing_counts(df)
    pct = [100.0 * n / rows for n in counts.values()] if rows else []
    bands = [("(0,10]", 0, 10), ("(10,50]", 10, 50), ("(50,100]", 50, 100)]
    return _rows(df, [(name, sum(1 for p in pct if lo < p <= hi)) for name, lo, hi in bands],
                 "band string, columns bigint")


def value_counts(df: DataFrame, columns: list[str] | None = None, top: int | None = None) -> DataFrame:
    """Count and share of every non-null value of each string column; with
    ``top``, only each column's ``top`` most frequent values (ties by value)."""
    columns = columns if columns is not None else string_columns(df)
    counts = (unpivot_columns(df, columns).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("_total"))
    shares = (counts.join(F.broadcast(totals), "column_name")
              .select("column_name", "value", "count",
                      (F.col("count") / F.col("_total")).alias("share")))
    if top is None or not columns:
        return shares
    # A row-number limit per column: Spark keeps each column's top values
    # within every partition before the shuffle (a partial group limit), so
    # no task ever holds all of a column's values.
    order = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return (shares.withColumn("_r", F.row_number().over(order))
            .where(F.col("_r") <= top).drop("_r"))


def distinct_values(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct values (null included) of each string column with the distinct
    count excluding null."""
    columns = columns if columns is not None else string_columns(df)
    values = unpivot_columns(df, columns).distinct()
    n = values.groupBy("column_name").agg(F.count("value").alias("n_distinct"))
    return values.join(F.broadcast(n), "column_name").select("column_name", "value", "n_distinct")


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Count and percent per class and the negative-to-positive ratio."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("count")).collect()
    total = sum(r["count"] for r in per)
    neg = sum(r["count"] for r in per if r[label] == 0)
    pos = sum(r["count"] for r in per if r[label] == 1)
    ratio = neg / pos if pos else None
    return _rows(df, [(r[label], r["count"], 100.0 * r["count"] / total, ratio) for r in per],
                 f"{label} int, count bigint, pct double, neg_pos_ratio double")


def _long_values(df: DataFrame, variables: list[str], keep: list[str]) -> DataFrame:
    """``(*keep, variable, value)``: one row per present (neither null nor
    NaN) value of each variable, as a double."""
    pairs = ", ".join(
        f"named_struct('variable', {sql_string(v)}, "
        f"'value', nanvl(CAST({quoted(v)} AS DOUBLE), CAST(NULL AS DOUBLE)))" for v in variables)
    return (df.selectExpr(*[quoted(k) for k in keep], f"inline(array({pairs}))")
            .where(F.col("value").isNotNull()))


def describe_by_label(df: DataFrame, variables: list[str] = KEY_VARIABLES, label: str = LABEL,
                      approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each variable,
    overall (``label`` NULL) and per label value. Quartiles interpolate at
    ``f * (count - 1)``; the approximate form uses ``percentile_approx``."""
    long = _long_values(df, variables, [label])
    # Each value also counts in the all-rows group, whose label is NULL.
    both = long.select("variable", F.explode(F.array(F.col(label).cast("int"),
                                                     F.lit(None).cast("int"))).alias(label), "value")
    aggs = [F.count("value").alias("count"), F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
            F.max("value").alias("max")]
    if approximate:
        aggs.append(F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
        stats = both.groupBy("variable", label).agg(*aggs)
        return stats.select("variable", label, "count", "mean", "std", "min",
                            F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                            F.col("_q")[2].alias("q75"), "max")
    stats = both.groupBy("variable", label).agg(*aggs).collect()
    qs = exact_quantiles(both, ["variable", label], "value", [0.25, 0.5, 0.75])
    rows = []
    for r in stats:
        q = qs.get((r["variable"], r[label]), {})
        rows.append((r["variable"], r[label], r["count"], r["mean"], r["std"], r["min"],
                     q.get(0.25), q.get(0.5), q.get(0.75), r["max"]))
    return _rows(df, rows, f"variable string, {label} int, count bigint, mean double, std double, "
                           "min double, q25 double, q50 double, q75 double, max double")


def numeric_summary(df: DataFrame, columns: list[str] = BUREAU_NUMERIC) -> DataFrame:
    """Min, max, mean, exact median and missing figures per column."""
    rows_total = df.count()
    long = _long_values(df, columns, [])
    stats = {r["variable"]: r for r in long.groupBy("variable").agg(
        F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("mean"),
        F.count("value").alias("n")).collect()}
    med = exact_quantiles(long, ["variable"], "value", [0.5])
    out = []
    for c in columns:
        s = stats.get(c)
        n = int(s["n"]) if s else 0
        missing = rows_total - n
        out.append((c, s["min"] if s else None, s["max"] if s else None, s["mean"] if s else None,
                    med.get((c,), {}).get(0.5), missing,
                    100.0 * missing / rows_total if rows_total else None))
    return _rows(df, out, "column_name string, min double, max double, mean double, median double, "
                          "missing_count bigint, missing_pct double")


def target_rate_by_category(df: DataFrame, variables: list[str] = KEY_CATEGORIES,
                            label: str = LABEL) -> DataFrame:
    """Default rate, count and defaults per category value, with the overall rate."""
    overall = df.agg(F.avg(label)).first()[0]
    long = unpivot_columns(df, variables, [label]).where(F.col("value").isNotNull())
    return (long.groupBy(F.col("column_name").alias("variable"), "value")
            .agg(F.count(F.lit(1)).alias("count"), F.sum(label).cast("long").alias("defaults"))
            .select("variable", "value", "count", "defaults",
                    (F.col("defaults") / F.col("count")).alias("rate"),
                    F.lit(overall).cast("double").alias("overall_rate")))


def t_test_by_label(df: DataFrame, variables: list[str] = KEY_VARIABLES, label: str = LABEL,
                    alpha: float = 0.001) -> DataFrame:
    """Two-sided pooled-variance t-test of each variable between label 0 and 1."""
    long = _long_values(df, variables, [label])
    stats = (long.groupBy("variable").agg(
        F.count(F.when(F.col(label) == 0, F.col("value"))).alias("n0"),
        F.count(F.when(F.col(label) == 1, F.col("value"))).alias("n1"),
        F.avg(F.when(F.col(label) == 0, F.col("value"))).alias("mean0"),
        F.avg(F.when(F.col(label) == 1, F.col("value"))).alias("mean1"),
        F.var_samp(F.when(F.col(label) == 0, F.col("value"))).alias("v0"),
        F.var_samp(F.when(F.col(label) == 1, F.col("value"))).alias("v1"))).collect()
    by_var = {r["variable"]: r for r in stats}
    out = []
    for v in variables:
        r = by_var.get(v)
        if r is None:
            out.append((v, 0, 0, None, None, None, None, None))
            continue
        n0, n1 = int(r["n0"]), int(r["n1"])
        t = p = None
        if n0 >= 2 and n1 >= 2:
            sp2 = ((n0 - 1) * r["v0"] + (n1 - 1) * r["v1"]) / (n0 + n1 - 2)
            if sp2 > 0:
                t = (r["mean0"] - r["mean1"]) / math.sqrt(sp2 * (1.0 / n0 + 1.0 / n1))
                p = student_t_two_sided_p(t, n0 + n1 - 2)
        out.append((v, n0, n1, r["mean0"], r["mean1"], t, p, (p < alpha) if p is not None else None))
    return _rows(df, out, "variable string, n0 bigint, n1 bigint, mean0 double, mean1 double, "
                          "t double, p_value double, significant boolean")


def _pairwise_correlations(df: DataFrame, first: list[str],
                           second: list[str]) -> dict[tuple[str, str], tuple[int, float | None]]:
    """``(n, corr)`` of every pair of a ``first`` and a ``second`` column, each over the rows where both are present.

    Missing values count as 0 in matrix products, and products with the 0/1 table of present values give each pair's
    own counts, sums and squares. A task adds its batches up, relative to the means of its first one, so that large
    values don't cancel out; one row for each pair leaves it. The tasks' means and spreads are then merged around the
    means of all. A pair with no complete row gets ``(0, None)``.
    """
    names = list(dict.fromkeys([*first, *second]))
    # Written as SQL text: one expression per call instead of hundreds of
    # small column objects built one by one on the driver.
    values = df.selectExpr(*[f"nanvl(CAST({quoted(c)} AS DOUBLE), CAST(NULL AS DOUBLE)) AS v{i}"
                             for i, c in enumerate(names)])
    rows, columns = ([names.index(c) for c in some] for some in (first, second))
    fields = ["place", "n", "mean_a", "mean_b", "both", "spread_a", "spread_b"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, centre = np.zeros((6, len(rows), len(columns))), None
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
            there = ~np.isnan(x)
            if centre is None:
                centre = np.where(there, x, 0).sum(0) / np.maximum(there.sum(0), 1)
            x = np.where(there, x - centre, 0)
            a, b, in_a, in_b = x[:, rows].T, x[:, columns], there[:, rows].T.astype(float), there[:, columns].astype(float)
            total += [in_a @ in_b, a @ in_b, in_a @ b, a @ b, a**2 @ in_b, in_a @ b**2]
        found = np.flatnonzero(total[0])
        if len(found):
            n, sum_a, sum_b, both, square_a, square_b = total.reshape(6, -1)[:, found]
            i, j = np.array(rows)[found // len(columns)], np.array(columns)[found % len(columns)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                found, n, centre[i] + sum_a / n, centre[j] + sum_b / n, both - sum_a * sum_b / n,
                square_a - sum_a**2 / n, square_b - sum_b**2 / n)], names=fields)

    parts = values.mapInArrow(add, "place bigint, " + ", ".join(f"{x} double" for x in fields[1:])).persist()
    means = parts.groupBy("place").agg(F.expr("sum(n)").alias("all"), F.expr("sum(n * mean_a) / sum(n)").alias("all_a"),
                                       F.expr("sum(n * mean_b) / sum(n)").alias("all_b"))
    merged = parts.join(F.broadcast(means), "place").groupBy("place", "all", "all_a", "all_b").agg(
        F.expr("sum(both + n * (mean_a - all_a) * (mean_b - all_b))").alias("both"),
        F.expr("sum(spread_a + n * pow(mean_a - all_a, 2))").alias("spread_a"),
        F.expr("sum(spread_b + n * pow(mean_b - all_b, 2))").alias("spread_b")).collect()
    parts.unpersist()
    out: dict[tuple[str, str], tuple[int, float | None]] = dict.fromkeys(itertools.product(first, second), (0, None))
    for r in merged:
        # What rounding leaves of a constant column is no spread.
        flat = any(r[f"spread_{x}"] <= r["all"] * (1e-13 * r[f"all_{x}"]) ** 2 for x in "ab")
        corr = None if flat else r["both"] / math.sqrt(r["spread_a"]) / math.sqrt(r["spread_b"])
        out[first[r["place"] // len(second)], second[r["place"] % len(second)]] = int(r["all"]), corr
    return out


def correlation_matrix(df: DataFrame, columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair, each over its complete rows."""
    got = _pairwise_correlations(df, columns, columns)
    # The two orders of a pair are added up apart and may differ in the last digit.
    out = [(a, b, *got[min(a, b), max(a, b)]) for a in columns for b in columns]
    return _rows(df, out, "col_a string, col_b string, n bigint, corr double")


def label_correlations(df: DataFrame, label: str = LABEL, exclude: tuple[str, ...] = (CLIENT,),
                       with_n: bool = False) -> DataFrame:
    """Each numeric column's correlation with the label, ranked by value
    descending (nulls last, ties by name)."""
    columns = [c for c in numeric_columns(df) if c != label and c not in exclude]
    stats = _pairwise_correlations(df, columns, [label]) if columns else {}
    items = [(c, *stats[c, label]) for c in columns]
    items.sort(key=lambda t: (t[2] is None, -(t[2] or 0.0), t[0]))
    if with_n:
        return _rows(df, [(i + 1, c, n, r) for i, (c, n, r) in enumerate(items)],
                     "rank int, column_name string, n bigint, corr double")
    return _rows(df, [(i + 1, c, r) for i, (c, _, r) in enumerate(items)],
                 "rank int, column_name string, corr double")


def sentinel_report(df: DataFrame, column: str = "DAYS_EMPLOYED",
                    sentinel: int = EMPLOYED_SENTINEL) -> DataFrame:
    """How often the sentinel occurs, and the statistics of the other values."""
    v = F.col(column).cast("double")
    real = F.when(v != F.lit(float(sentinel)), v)
    r = df.agg(F.count(F.lit(1)).alias("rows"),
               F.sum(F.when(v == F.lit(float(sentinel)), 1).otherwise(0)).alias("sc"),
               F.count(real).alias("count"), F.avg(real).alias("mean"),
               F.stddev_samp(real).alias("std"), F.min(real).alias("min"),
               F.max(real).alias("max")).first()
    long = df.select(F.lit(column).alias("variable"), real.alias("value"))
    q = exact_quantiles(long, ["variable"], "value", [0.25, 0.5, 0.75]).get((column,), {})
    rows = int(r["rows"])
    sc = int(r["sc"] or 0)
    return _rows(df, [(sc, 100.0 * sc / rows if rows else None, int(r["count"]), r["mean"], r["std"],
                       r["min"], q.get(0.25), q.get(0.5), q.get(0.75), r["max"])],
                 "sentinel_count bigint, sentinel_pct double, count bigint, mean double, std double, "
                 "min double, q25 double, q50 double, q75 double, max double")


def exceedance_report(df: DataFrame, limit: int = 730, column: str = "CREDIT_DAY_OVERDUE",
                      amount: str = "AMT_CREDIT_SUM_OVERDUE") -> DataFrame:
    """Rows overdue beyond ``limit`` days, and rows with an overdue amount, with shares."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.when(F.col(column) > F.lit(limit), 1).otherwise(0)).cast("long").alias("over_limit"),
                 F.sum(F.when(present(amount) > 0, 1).otherwise(0)).cast("long").alias("with_overdue_amount"))
    return agg.select("rows", F.coalesce("over_limit", F.lit(0)).alias("over_limit"),
                      F.try_divide(F.col("over_limit").cast("double"), F.col("rows")).alias("share"),
                      F.coalesce("with_overdue_amount", F.lit(0)).alias("with_overdue_amount"),
                      F.try_divide(F.col("with_overdue_amount").cast("double"), F.col("rows"))
                      .alias("overdue_amount_share"))


def histogram(df: DataFrame, column: str = "DAYS_BIRTH", by: str = LABEL, bins: int = 50) -> DataFrame:
    """Equal-width bins over each group's own range, left-closed, last bin
    closed, empty bins kept. Integer columns are binned in exact integer
    arithmetic; a constant group spans ``value -+ 0.5``."""
    dtype = df.schema[column].dataType
    integral = isinstance(dtype, (LongType, IntegerType))
    x = F.col(column) if integral else present(F.col(column).cast("double"))
    data = df.select(F.col(by).cast("int").alias(by), x.alias("_x")).where(F.col("_x").isNotNull())
    # One range per group: a handful of rows.
    ranges = data.groupBy(by).agg(F.min("_x").alias("_m"), F.max("_x").alias("_M")).collect()
    xc = F.col("_x")
    bin_expr = F.lit(None).cast("int")
    spine = []
    for r in ranges:
        g, m, M = r[by], r["_m"], r["_M"]
        if M == m:
            b = F.lit(bins // 2)
            lo, w = float(m) - 0.5, 1.0 / bins
        else:
            if integral:
                # Exact for integers: (x - m) * bins div (M - m), both non-negative.
                scaled = (xc - F.lit(int(m))) * F.lit(bins)
                raw = (scaled - scaled % F.lit(int(M - m))) / F.lit(int(M - m))
            else:
                raw = F.floor((xc - F.lit(m)) / F.lit(M - m) * F.lit(bins))
            b = F.when(xc == F.lit(M), F.lit(bins - 1)).otherwise(F.least(raw.cast("int"), F.lit(bins - 1)))
            lo, w = float(m), (float(M) - float(m)) / bins
        cond = F.col(by).isNull() if g is None else (F.col(by) == F.lit(g))
        bin_expr = F.when(cond, b).otherwise(bin_expr)
        spine += [(g, k, lo + k * w, lo + (k + 1) * w) for k in range(bins)]
    counts = data.groupBy(by, bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.createDataFrame(spine, f"{by} int, bin int, lower double, upper double")
    return (grid.join(counts, [grid[by].eqNullSafe(counts[by]), grid["bin"] == counts["bin"]], "left")
            .select(grid[by], grid["bin"], "lower", "upper",
                    F.coalesce(counts["count"], F.lit(0)).cast("long").alias("count")))


def box_stats(df: DataFrame, variables: list[str] = KEY_VARIABLES, by: str = LABEL) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and outlier counts."""
    long = _long_values(df, variables, [by]).withColumn(by, F.col(by).cast("int"))
    qs = exact_quantiles(long, ["variable", by], "value", [0.25, 0.5, 0.75])
    fences = [(v, g, q[0.25], q[0.5], q[0.75]) for (v, g), q in qs.items()]
    fdf = df.sparkSession.createDataFrame(fences, f"variable string, {by} int, q1 double, median double, q3 double")
    fdf = (fdf.withColumn("iqr", F.col("q3") - F.col("q1"))
           .withColumn("_lf", F.col("q1") - 1.5 * F.col("iqr"))
           .withColumn("_uf", F.col("q3") + 1.5 * F.col("iqr")))
    v = F.col("value")
    inside = (v >= F.col("_lf")) & (v <= F.col("_uf"))
    agg = (long.join(F.broadcast(fdf), ["variable", by]).groupBy("variable", by)
           .agg(F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
                F.first("iqr").alias("iqr"),
                F.min(F.when(inside, v)).alias("lower_whisker"),
                F.max(F.when(inside, v)).alias("upper_whisker"),
                F.sum(F.when(inside, 0).otherwise(1)).cast("long").alias("outliers")))
    return agg.select("variable", by, "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                      "outliers")


def density_curve(df: DataFrame, column: str = "AMT_INCOME_TOTAL", points: int = 200,
                  hist_bins: int = 100) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, Scott's
    bandwidth ``s * n^(-1/5)``, also scaled to a histogram's counts.

    A fast Gauss transform: values are grouped into boxes a quarter bandwidth wide, and each box keeps only the sums
    of the first powers of its values' distances from its middle. Hermite polynomials turn these into the kernels' sum
    at any point, so one scan serves every grid. The powers left out are worth less than 1e-12 of a kernel's own value
    up to twenty bandwidths away from its middle. There are as many boxes as the values span quarter bandwidths,
    whatever their number.
    """
    v = present(F.col(column).cast("double"))
    s = df.agg(F.count(v).alias("n"), F.stddev_samp(v).alias("sd"), F.min(v).alias("lo"),
               F.max(v).alias("hi")).first()
    n, sd, lo, hi = int(s["n"]), s["sd"], s["lo"], s["hi"]
    xs = [lo + (hi - lo) * k / (points - 1) for k in range(points)] if n else [None] * points
    if n < 2 or not sd:
        return _rows(df, [(k, x, None, None) for k, x in enumerate(xs)], DENSITY)
    h = sd * n ** (-0.2)
    place = (v - F.lit(lo)) / F.lit(h / KERNEL_BOXES)
    distance = (F.col("_p") - F.col("_b") - 0.5) / KERNEL_BOXES
    boxes = (df.select(place.alias("_p")).where(F.col("_p").isNotNull()).withColumn("_b", F.floor("_p"))
             .groupBy("_b").agg(*[F.sum(F.pow(distance, F.lit(k))).alias(f"m{k}") for k in range(KERNEL_POWERS)])
             .orderBy("_b").toPandas())
    middles, moments = (boxes["_b"].to_numpy(float) + 0.5) / KERNEL_BOXES, boxes.drop(columns="_b").to_numpy(float)
    norm, scale, rows = 1.0 / (n * h * math.sqrt(2 * math.pi)), n * (hi - lo) / hist_bins, []
    for k, x in enumerate(xs):
        at = (x - lo) / h
        near = slice(*np.searchsorted(middles, [at - KERNEL_REACH, at + KERNEL_REACH]))
        away = at - middles[near]
        # He_0 = 1, He_1 = t, He_k = t He_(k-1) - (k - 1) He_(k-2); a kernel is the sum of He_k(t) d^k / k! times its
        # middle's.
        before, hermite, total = np.zeros_like(away), np.ones_like(away), np.zeros_like(away)
        for power in range(KERNEL_POWERS):
            total += hermite * moments[near, power] / math.factorial(power)
            before, hermite = hermite, away * hermite - power * before
        density = float((total * np.exp(-0.5 * away**2)).sum()) * norm
        rows.append((k, x, density, density * scale))
    return _rows(df, rows, DENSITY)


def feature_missing_report(features: DataFrame) -> DataFrame:
    """Missing count and percent per feature-table column, ranked."""
    return missing_report(features)


def _long_report(df: DataFrame, section: str, item: str, metrics: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"`{m}`").cast("double").alias("value"))
                      for m in metrics])
    return df.select(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"),
                     F.inline(pairs))


def eda_report(application: DataFrame, application_test: DataFrame | None = None,
               label: str = LABEL) -> DataFrame:
    """The exploratory study of applicants as one long table
    ``(section, item, metric, value)``: table overview, missing data, label
    balance, default rate by category, numeric variables by label, the
    employment sentinel and correlations with the label."""
    tables = {"application": application}
    if application_test is not None:
        tables["application_test"] = application_test
    parts = [
        _long_report(table_overview(tables), "overview", "table_name", ["rows", "columns", "missing_cells"]),
        _long_report(missing_report(application), "missing", "column_name", ["missing_count", "missing_pct"]),
        _long_report(class_balance(application, label), "label_balance", label, ["count", "pct", "neg_pos_ratio"]),
        _long_report(target_rate_by_category(application, label=label)
                     .withColumn("item", F.concat_ws("=", "variable", "value")),
                     "category_rate", "item", ["count", "defaults", "rate"]),
        _long_report(describe_by_label(application, label=label)
                     .withColumn("item", F.concat_ws(":", "variable", F.coalesce(F.col(label).cast("string"),
                                                                                 F.lit("all")))),
                     "numeric", "item", ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        _long_report(t_test_by_label(application, label=label), "t_test", "variable", ["t", "p_value"]),
        _long_report(sentinel_report(application).withColumn("item", F.lit("DAYS_EMPLOYED")),
                     "sentinel", "item", ["sentinel_count", "sentinel_pct", "count", "mean", "q50"]),
        _long_report(label_correlations(application, label), "label_correlation", "column_name", ["rank", "corr"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
