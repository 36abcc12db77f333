"""Checks of the data before features and scores are trusted: integrity of the source tables and drift of new applicants."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from loanlens.functions.columns import unpivot_columns
from loanlens.functions.quantiles import exact_quantiles

CLIENT, LOAN, CREDIT = "SK_ID_CURR", "SK_ID_PREV", "SK_ID_BUREAU"
LEAST_SHARE = 0.0001


def count_distinct_rows(rows: DataFrame) -> int:
    """How many different rows a table has. Only a digest of 128 bits is shuffled for each row, so two different rows are taken
    for one with a chance of about 1 in 10^14 even among 10^12 rows."""
    columns = [f"`{c}`" for c in rows.columns]
    whole = ", ".join([*columns, *[f"isnull({c})" for c in columns]])  # the hash itself passes over nulls
    return rows.selectExpr(f"xxhash64({whole}) AS a", f"xxhash64('second half', {whole}) AS b").distinct().count()


def check_tables(tables: dict[str, DataFrame], quarantine: str) -> DataFrame:
    """``(table_name, rows, repeated_rows, orphan_rows, owner_conflicts)`` of every source table.

    An orphan's parent is missing: the applicant of an earlier loan or bureau credit, the credit of a
    monthly status, the loan of a balance or instalment. Orphans are written with all their columns to
    ``quarantine/<table>``. A conflict is a row whose loan belongs to another client than the row says.
    """
    spark = next(iter(tables.values())).sparkSession
    applicants = tables["application"].select(CLIENT).union(tables["application_test"].select(CLIENT))
    loans = tables["previous_application"].groupBy(LOAN).agg(F.min(CLIENT).alias("_owner"))
    credits = tables["bureau"].select(CREDIT)
    parents = {"previous_application": (CLIENT, applicants), "bureau": (CLIENT, applicants),
               "bureau_balance": (CREDIT, credits), "pos_cash": (LOAN, loans), "installments": (LOAN, loans)}
    out = []
    for name, rows in tables.items():
        distinct = count_distinct_rows(rows)
        if name not in parents:
            out.append((name, rows.count(), distinct, 0, 0))
            continue
        key, known = parents[name]
        known = known.where(F.col(key).isNotNull()).distinct().withColumnRenamed(key, "_parent")
        joined = rows.join(known, F.col(key) == F.col("_parent"), "left")
        orphan = F.col("_parent").isNull()
        conflict = ~orphan & ~F.col(CLIENT).eqNullSafe(F.col("_owner")) if key == LOAN else F.lit(False)
        seen = Observation(f"check_{name}")  # the counts are taken while the orphans are written
        (joined.observe(seen, F.count(F.lit(1)).alias("rows"), F.count(F.when(orphan, 1)).alias("orphans"),
                        F.count(F.when(conflict, 1)).alias("conflicts"))
         .where(orphan).select(*[rows[c] for c in rows.columns]).write.parquet(posixpath.join(quarantine, name)))
        out.append((name, seen.get["rows"], distinct, seen.get["orphans"], seen.get["conflicts"]))
    return spark.createDataFrame([(n, a, a - d, o, c) for n, a, d, o, c in out],
                                 "table_name string, rows long, repeated_rows long, orphan_rows long, owner_conflicts long")


def population_stability(train: DataFrame, new: DataFrame, key: str = CLIENT) -> DataFrame:
    """``(column_name, classes, psi)``: how far each shared column's values in ``new`` differ from those in ``train``.

    A text column has a class for each value, a numeric one for each tenth of the training values; missing
    values form one more. The index is the sum of ``(q - p) * ln(q / p)`` over the classes' shares
    ``p`` before and ``q`` now, and null if a table is empty. Repeated training rows count once.
    """
    fields = [f for f in train.schema.fields if f.name != key and f.name in new.columns]
    text = [f.name for f in fields if isinstance(f.dataType, StringType)]
    numbers = [f.name for f in fields if isinstance(f.dataType, NumericType)]

    spark, known = train.sparkSession, train.distinct()
    cuts = {}
    if numbers:
        training = unpivot_columns(known.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in numbers]), numbers)
        found = exact_quantiles(training, ["column_name"], "value", [k / 10 for k in range(1, 10)], interpolate=False)
        cuts = {c: sorted(set(found.get((c,), {}).values())) for c in numbers}

    def class_of(column: str) -> str:
        """The class of a column's value as SQL text; for numbers, how many cuts lie below."""
        if column not in cuts:
            return f"`{column}`"
        value = f"CAST(`{column}` AS DOUBLE)"
        below = " + ".join(f"CASE WHEN {value} > CAST('{cut!r}' AS DOUBLE) THEN 1 ELSE 0 END" for cut in cuts[column]) or "0"
        return f"CASE WHEN {value} IS NOT NULL AND NOT isnan({value}) THEN CAST({below} AS STRING) END AS `{column}`"

    def classed(rows: DataFrame, p: int) -> DataFrame:
        return unpivot_columns(rows.selectExpr(*map(class_of, text + numbers)), text + numbers).withColumns({"p": F.lit(p), "q": F.lit(1 - p)})

    # Values become classes during the scan, so each task sends one count for each class.
    classes = (classed(known, 1).union(classed(new, 0)).groupBy("column_name", F.col("value").alias("class"))
               .agg(F.sum("p").alias("p"), F.sum("q").alias("q")))
    totals = classes.groupBy("column_name").agg(F.sum("p").alias("_all_p"), F.sum("q").alias("_all_q"))
    p, q = (F.greatest(F.try_divide(F.col(c), F.col(f"_all_{c}")), F.lit(LEAST_SHARE)) for c in "pq")
    index = (classes.join(totals, "column_name").groupBy("column_name")
             .agg(F.count(F.lit(1)).alias("classes"), F.sum((q - p) * F.log(q / p)).alias("psi"),
                  F.min(F.least("_all_p", "_all_q")).alias("_least")))
    names = spark.createDataFrame([(c,) for c in text + numbers], "column_name string")
    return names.join(index, "column_name", "left").select(
        "column_name", F.coalesce("classes", F.lit(0)).alias("classes"), F.when(F.col("_least") > 0, F.col("psi")).alias("psi"))
