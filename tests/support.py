"""Test support: a local Spark session, the test-data folders and SQL comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from loanlens.sources.tables import SOURCE_TABLES, table_path


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="loanlens-test-")
    session = (SparkSession.builder.master("local[*]")
               .appName("loanlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.python.sql.dataFrameDebugging.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
               .config("spark.loanlens.workdir", os.path.join(work, "work"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in map(_norm, row))


def assert_rows_match(spark_rows, duck_rows, rel=1e-9, abs_=1e-9):
    """Compare two row lists as bags, floats within a tolerance."""
    left = sorted([tuple(r) for r in spark_rows], key=_sort_key)
    right = sorted([tuple(r) for r in duck_rows], key=_sort_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b), f"column counts differ: {a} vs {b}"
        for x, y in zip(a, b):
            assert _close(x, y, rel, abs_), f"rows differ:\n spark {a}\n sql   {b}"


def compare_with_sql(df, data_dir: str, sql: str, rel=1e-9, abs_=1e-9):
    con = duck(data_dir)
    rel_ = con.sql(sql)
    assert df.columns == list(rel_.columns), f"columns differ: {df.columns} vs {rel_.columns}"
    assert_rows_match(df.collect(), rel_.fetchall(), rel, abs_)
