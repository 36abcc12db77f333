"""Jobs that bring a user's own files in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanlens.operators.evaluation import compare_scores
from loanlens.operators.ordering import preview
from loanlens.session import workspace
from loanlens.sources.imports import import_files, read_columns


def import_csv_files(spark: SparkSession, files: dict[str, str], schemas: dict[str, StructType]) -> DataFrame:
    """Import text files by table name, show the first rows of each table, and count records read, imported and rejected."""
    done = import_files(spark, files, schemas, workspace(spark, "imports"))
    for table in done:
        print(f"{table.table}: rows in {table.rows}, rejected records in {table.rejected}")
        preview(spark.read.parquet(table.rows)).show(truncate=40)
    return spark.createDataFrame([(t.table, t.n_rows + t.n_rejected, t.n_rows, t.n_rejected) for t in done],
                                 "table_name string, records_read bigint, rows_imported bigint, records_rejected bigint")


def benchmark_outside_scores(spark: SparkSession, files: dict[str, str], labels: DataFrame) -> DataFrame:
    """Compare rival models by the scores that each delivered as a text file, on the clients that all of them scored. The
    files may be wide: only the client key and ``score`` are taken from them."""
    schema = StructType().add("SK_ID_CURR", "long").add("score", "double")
    return compare_scores({model: read_columns(spark, path, schema) for model, path in files.items()}, labels)
