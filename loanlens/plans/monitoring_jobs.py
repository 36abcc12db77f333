"""Data checks over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import monitoring
from loanlens.session import workspace
from loanlens.sources import landing
from loanlens.sources.tables import load_tables, read_table


def check_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated, orphaned and wrongly owned rows of every source table; the orphans are written to a new quarantine folder."""
    return monitoring.check_tables(load_tables(spark, data_dir), landing.new_run(workspace(spark, "quarantine")))


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far new applicants differ from the training applicants, column by column."""
    return monitoring.population_stability(read_table(spark, data_dir, "application"),
                                           read_table(spark, data_dir, "application_test"))
