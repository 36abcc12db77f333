"""Reading the consumer-credit source tables.

Tables are lazy DataFrames; nothing is read until an action runs, so column
pruning and filter pushdown reach the Parquet or CSV scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

# The source tables of the credit domain, in landing order.
SOURCE_TABLES = (
    "application",
    "application_test",
    "previous_application",
    "bureau",
    "bureau_balance",
    "pos_cash",
    "installments",
)


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet source table, headers trimmed."""
    return trim_headers(spark.read.parquet(table_path(data_dir, name)))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table written by Spark) on its file system."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One source table read as a stream of its Parquet files, all that
    have arrived in one micro-batch, or ``max_files_per_trigger`` of them.

    File streams watch folders: a table stored as a folder streams that
    folder, a table stored as one file streams the data folder restricted to
    that file name, so files added later under the same name pattern arrive
    as new batches.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return trim_headers(reader.parquet(path))
    return trim_headers(reader.option("pathGlobFilter", posixpath.basename(path)).parquet(data_dir))


def load_tables(spark: SparkSession, data_dir: str,
                names: tuple[str, ...] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """A catalog of lazy frames by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip surrounding whitespace from column names."""
    names = [c.strip() for c in df.columns]
    if names == df.columns:
        return df
    return df.toDF(*names)
