"""Cleaning and category-coding jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import cleaning
from loanlens.sources.tables import read_table


def bureau_debt_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau credits with missing or negative outstanding debt set to 0."""
    return cleaning.floor_and_fill(read_table(spark, data_dir, "bureau"), "AMT_CREDIT_SUM_DEBT")


def application_drop_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant table without building statistics and two sparse columns."""
    return cleaning.drop_by_keyword(read_table(spark, data_dir, "application"))


def dedupe_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant table with one row per client key."""
    return cleaning.dedupe_by_key(read_table(spark, data_dir, "application"))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered integer codes of every applicant string value."""
    return cleaning.category_codes(read_table(spark, data_dir, "application"))


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category indexes learnt on the applicants, applied to new applicants."""
    return cleaning.index_categories(read_table(spark, data_dir, "application"),
                                     read_table(spark, data_dir, "application_test"))
