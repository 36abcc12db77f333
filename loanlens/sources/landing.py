"""Writing tables to the shared folder: landed CSV copies and key lists.

Every write goes to a new run folder, so earlier results are never
removed; readers pick the newest complete run.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def complete(spark: SparkSession, path: str) -> bool:
    """A table folder whose write finished (it holds the success marker)."""
    return exists(spark, posixpath.join(path, SUCCESS))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def table_state(spark: SparkSession, path: str) -> str:
    """A table's size, number of files and time of change, which differ after it is written anew."""
    fs, p = _fs(spark, path)
    total = fs.getContentSummary(p)
    return f"{total.getLength()} {total.getFileCount()} {fs.getFileStatus(p).getModificationTime()}"


def new_run(base: str) -> str:
    """A fresh run folder name under ``base``, ordered by time."""
    return posixpath.join(base, f"run-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}")


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row; values keep their surrounding spaces."""
    (df.write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_landed(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a landed CSV table back, with the source schema when given."""
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def land_tables(tables: dict[str, DataFrame], landing: str) -> list[tuple[str, int, int]]:
    """Copy each table unchanged to ``landing/<name>`` as CSV with a header.

    Row counts are observed during the write itself, so no table is read twice.
    """
    out = []
    for name, df in tables.items():
        obs = Observation(f"land_{name}")
        write_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), posixpath.join(landing, name))
        out.append((name, int(obs.get["rows"]), len(df.columns)))
    return out


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()
