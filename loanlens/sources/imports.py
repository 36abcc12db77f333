"""Importing tables from a user's own delimited text files.

Every field is read as text first and then converted to its declared type. A record with a value that doesn't convert,
or with too many or too few fields, is set apart whole and unchanged, so that it can be mended and imported later.
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from loanlens.functions.columns import quoted
from loanlens.sources.landing import new_run

BROKEN = "_broken_record"


@dataclass
class Imported:
    """Where a table's accepted rows and rejected records were written, and how many there are."""

    table: str
    rows: str
    rejected: str
    n_rows: int
    n_rejected: int


def spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether any record of a file goes over several lines: a line then has an odd number of quotes.

    Files without such records can be cut anywhere and read by many tasks.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of a comma-delimited file with a header, as text, columns named by the trimmed header. Records with
    a wrong number of fields are in the column ``_broken_record``, which is null for others."""
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", spans_lines(spark, path))
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    header = reader.csv(path).columns
    schema = StructType()
    for name in [*header, BROKEN]:
        schema = schema.add(name, StringType())
    return reader.schema(schema).option("columnNameOfCorruptRecord", BROKEN).csv(path).toDF(*[c.strip() for c in header], BROKEN)


def read_columns(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Only the schema's columns of a comma-delimited file with a header, however wide the file is; the others aren't parsed
    into values. Empty fields and values that don't convert are null."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", spans_lines(spark, path))
    names = [c.strip() for c in reader.csv(path).columns]
    missing = [c for c in schema.names if c not in names]
    if missing:
        raise ValueError(f"Columns missing from the file: {', '.join(missing)}")
    whole = StructType()
    for name in names:
        whole = whole.add(name, schema[name].dataType if name in schema.names else StringType())
    return reader.schema(whole).csv(path).select(*[quoted(c) for c in schema.names])


def typed(records: DataFrame, schema: StructType) -> DataFrame:
    """The records with the schema's columns converted in one struct ``row``, and ``fits``: whether every value
    converts.

    An empty field is missing. The file's columns may be in any order; one that the schema names and the file lacks is
    an error.
    """
    missing = [f.name for f in schema if f.name not in records.columns]
    if missing:
        raise ValueError(f"Columns missing from the file: {', '.join(missing)}")
    made, fits = [], F.col(BROKEN).isNull()
    for f in schema:
        text = F.col(quoted(f.name))
        value = text if isinstance(f.dataType, StringType) else F.nullif(text, F.lit("")).try_cast(f.dataType)
        made.append(value.alias(f.name))
        if not isinstance(f.dataType, StringType):
            fits = fits & (value.isNotNull() | text.isNull() | (text == ""))
    return records.select("*", F.struct(*made).alias("row"), fits.alias("fits"))


def import_files(spark: SparkSession, files: dict[str, str], schemas: dict[str, StructType], base: str) -> list[Imported]:
    """Import each file as the table of its name into a new folder below ``base``.

    Accepted rows go to ``tables/<name>.parquet``, where the other jobs can read them as source tables, and rejected
    records as text to ``quarantine/<name>``. What was parsed stays in ``parsed/<name>``.
    """
    run = new_run(base)

    def import_file(name: str) -> Imported:
        records = typed(read_records(spark, files[name]), schemas[name])
        parsed, rows, rejected = (posixpath.join(run, *to) for to in (("parsed", name), ("tables", f"{name}.parquet"), ("quarantine", name)))
        # Text is parsed once, and both parts are then copied from the result.
        text = F.struct(*[quoted(c) for c in records.columns if c not in ("row", "fits")]).alias("record")
        schema = StructType().add("row", schemas[name]).add(records.select(text).schema["record"]).add("part", StringType())
        (records.select(F.when(F.col("fits"), F.col("row")).alias("row"), F.when(~F.col("fits"), text).alias("record"),
                        F.when(F.col("fits"), "rows").otherwise("rejected").alias("part"))
         .write.partitionBy("part").parquet(parsed))
        both = spark.read.schema(schema).parquet(parsed)
        both.where("part = 'rows'").select("row.*").write.parquet(rows)
        both.where("part = 'rejected'").select("record.*").write.parquet(rejected)
        return Imported(name, rows, rejected, spark.read.parquet(rows).count(), spark.read.parquet(rejected).count())

    # Side by side, since the small files alone leave most of a cluster idle.
    with ThreadPoolExecutor(4) as pool:
        return list(pool.map(inheritable_thread_target(spark)(import_file), files))
