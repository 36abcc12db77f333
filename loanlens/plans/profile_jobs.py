"""Profiling jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import cleaning, evaluation, profiling
from loanlens.plans.feature_jobs import feature_table
from loanlens.sources.tables import SOURCE_TABLES, load_tables, read_table


def _app(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application")


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and missing-cell overview of every source table."""
    return profiling.table_overview(load_tables(spark, data_dir, SOURCE_TABLES))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_info(_app(spark, data_dir))


def columns_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.columns_by_type(_app(spark, data_dir))


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.key_cardinality(read_table(spark, data_dir, "bureau"))


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.key_cardinality(read_table(spark, data_dir, "bureau"), approximate=True)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_report(_app(spark, data_dir))


def missing_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_bands(_app(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_counts(_app(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_values(_app(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.class_balance(_app(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight for positive labels in class-weighted training: negatives / positives."""
    return evaluation.class_weights(_app(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_summary(read_table(spark, data_dir, "bureau"))


def describe_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_by_label(_app(spark, data_dir))


def approx_describe_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_by_label(_app(spark, data_dir), approximate=True)


def target_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.target_rate_by_category(_app(spark, data_dir))


def t_test_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.t_test_by_label(_app(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_matrix(_app(spark, data_dir))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.label_correlations(_app(spark, data_dir))


def sentinel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.sentinel_report(_app(spark, data_dir))


def exceedance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.exceedance_report(read_table(spark, data_dir, "bureau"))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.histogram(_app(spark, data_dir), "DAYS_BIRTH", "TARGET", 50)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.box_stats(_app(spark, data_dir))


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.density_curve(_app(spark, data_dir))


def feature_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing figures of the built client feature table."""
    return profiling.missing_report(feature_table(spark, data_dir))


def feature_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each numeric feature-table column with the label."""
    return profiling.label_correlations(feature_table(spark, data_dir), with_n=True)


def bureau_eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau summaries before and after cleaning debt; key cardinality and
    long-overdue counts are printed alongside."""
    bureau = read_table(spark, data_dir, "bureau").cache()
    card = profiling.key_cardinality(bureau).first()
    over = profiling.exceedance_report(bureau).first()
    print(f"bureau_eda_report: rows={card['rows']} clients={card['distinct_clients']} "
          f"credits={card['distinct_credits']} rows_per_client={card['rows_per_client']}")
    print(f"bureau_eda_report: overdue>730d={over['over_limit']} share={over['share']} "
          f"with_overdue_amount={over['with_overdue_amount']}")
    cleaned = cleaning.floor_and_fill(bureau, "AMT_CREDIT_SUM_DEBT").select(
        F.col("AMT_CREDIT_SUM_DEBT").alias("AMT_CREDIT_SUM_DEBT_CLEANED"))
    return profiling.numeric_summary(bureau).unionByName(
        profiling.numeric_summary(cleaned, ["AMT_CREDIT_SUM_DEBT_CLEANED"]))


def application_eda(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploratory study of applicants as one long report table:
    ``(section, item, metric, value)``."""
    app = _app(spark, data_dir).cache()
    test = read_table(spark, data_dir, "application_test")
    return profiling.eda_report(app, test)
