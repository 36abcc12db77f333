"""Integrity of the source tables and drift of new applicants, against SQL and a plain computation."""

from __future__ import annotations

import math

import pytest

from support import compare_with_sql
from loanlens.operators import cleaning, monitoring
from loanlens.plans import monitoring_jobs
from loanlens.reference_sql import sql_text
from loanlens.sources.tables import load_tables


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_table_checks_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    compare_with_sql(monitoring_jobs.check_source_tables(spark, data_dir), data_dir, sql_text("check_source_tables"))


def test_distinct_rows_are_told_apart(spark):
    rows = [(None, 5, 0.0), (5, None, 0.0), (5, None, -0.0), (None, None, float("nan")), (None, None, None), (None, None, float("nan"))]
    df = spark.createDataFrame(rows, "a int, b int, `c d` double")
    assert monitoring.count_distinct_rows(df) == df.distinct().count() == 4
    assert monitoring.count_distinct_rows(df.limit(0)) == 0


def test_orphans_are_set_apart(spark, odd_dir, tmp_path):
    tables = load_tables(spark, odd_dir)
    for r in monitoring.check_tables(tables, str(tmp_path / "q")).collect():
        if not r.table_name.startswith("application"):
            kept = spark.read.parquet(str(tmp_path / "q" / r.table_name))
            assert kept.count() == r.orphan_rows and kept.columns == tables[r.table_name].columns


def drift(train: list, new: list, number: bool) -> tuple[int, float]:
    """Classes and stability index of one column."""
    def missing(x):
        return x is None or x != x

    if number:
        known = sorted(x for x in train if not missing(x))
        cuts = sorted({known[max(1, -(-k * len(known) // 10)) - 1] for k in range(1, 10)}) if known else []
        train, new = ([None if missing(x) else sum(c < x for c in cuts) for x in side] for side in (train, new))
    total = 0.0
    classes = set(train) | set(new)
    for c in classes:
        p, q = max(train.count(c) / len(train), 1e-4), max(new.count(c) / len(new), 1e-4)
        total += (q - p) * math.log(q / p)
    return len(classes), total


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_drift_matches_a_plain_computation(spark, request, which):
    data_dir = request.getfixturevalue(which)
    tables = load_tables(spark, data_dir, ("application", "application_test"))
    train, new = tables["application"].distinct().collect(), tables["application_test"].collect()
    got = {r.column_name: r for r in monitoring_jobs.population_stability(spark, data_dir).collect()}
    types = dict(tables["application_test"].dtypes)
    assert set(got) == set(types) - {"SK_ID_CURR"}
    for c, r in got.items():
        classes, psi = drift([x[c] for x in train], [x[c] for x in new], types[c] != "string")
        assert r.classes == classes and math.isclose(r.psi, psi, abs_tol=1e-9), c


def test_drift_of_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a", 1.0)], "SK_ID_CURR long, t string, n double")
    for train, new, classes in ((rows, rows.limit(0), 1), (rows.limit(0), rows, 1), (rows.limit(0), rows.limit(0), 0)):
        got = monitoring.population_stability(train, new).collect()
        assert [(r.column_name, r.classes, r.psi) for r in sorted(got)] == [("n", classes, None), ("t", classes, None)]


def test_values_with_a_long_common_start_are_ranked(spark):
    values = [f"{'same beginning ' * 5}{i:05d}" for i in range(3000)]
    df = spark.createDataFrame([(v,) for v in reversed(values)] + [(None,)], "t string")
    got = {r.value: r.code for r in cleaning.category_codes(df).collect()}
    assert got == {None: -1} | {v: i for i, v in enumerate(values)}
