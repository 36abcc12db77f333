"""Profiling and cleaning jobs against their SQL statements, plus brute-force checks."""

from __future__ import annotations

import math

import numpy as np
import pytest

from loanlens.operators import profiling
from loanlens.plans import cleaning_jobs, profile_jobs
from loanlens.reference_sql import sql_text
from support import compare_with_sql, duck

PROFILE_JOBS = [
    "table_overview", "column_info", "columns_by_type", "key_cardinality", "missing_report",
    "missing_bands", "value_counts", "distinct_values", "class_balance", "class_weights", "numeric_summary",
    "describe_by_label", "target_rate_by_category", "correlation_matrix", "target_correlations",
    "sentinel_report", "exceedance_report", "histogram", "box_stats", "density_curve", "bureau_eda_report",
]
CLEANING_JOBS = ["bureau_debt_cleaned", "application_drop_keywords", "dedupe_applications",
                 "category_codes", "index_categories"]


@pytest.mark.parametrize("name", CLEANING_JOBS)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_cleaning_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    compare_with_sql(getattr(cleaning_jobs, name)(spark, data_dir), data_dir, sql_text(name))


def test_approx_describe_ranks_close(spark, sf001):
    exact = {(r.variable, r.TARGET): r for r in profile_jobs.describe_by_label(spark, sf001).collect()}
    for r in profile_jobs.approx_describe_by_label(spark, sf001).collect():
        e = exact[(r.variable, r.TARGET)]
        assert (r["count"], r.mean, r.min, r.max) == (e["count"], e.mean, e.min, e.max)


def test_approx_key_cardinality_close(spark, sf001):
    exact = profile_jobs.key_cardinality(spark, sf001).first()
    approx = profile_jobs.approx_key_cardinality(spark, sf001).first()
    assert approx.rows == exact.rows
    assert abs(approx.distinct_clients - exact.distinct_clients) <= 0.05 * exact.distinct_clients
    assert abs(approx.distinct_credits - exact.distinct_credits) <= 0.05 * exact.distinct_credits


def test_t_test_against_numpy(spark, sf001):
    rows = duck(sf001).sql("SELECT TARGET, AMT_CREDIT FROM application WHERE AMT_CREDIT IS NOT NULL").fetchall()
    a = np.array([v for t, v in rows if t == 0])
    b = np.array([v for t, v in rows if t == 1])
    sp2 = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2)
    t = (a.mean() - b.mean()) / math.sqrt(sp2 * (1 / len(a) + 1 / len(b)))
    got = {r.variable: r for r in profile_jobs.t_test_by_label(spark, sf001).collect()}["AMT_CREDIT"]
    assert got.n0 == len(a) and got.n1 == len(b)
    assert math.isclose(got.t, t, rel_tol=1e-9)
    assert 0 <= got.p_value <= 1


def test_density_against_numpy(spark, sf001):
    v = np.array([r[0] for r in duck(sf001).sql(
        "SELECT AMT_INCOME_TOTAL FROM application WHERE AMT_INCOME_TOTAL IS NOT NULL").fetchall()])
    h = v.std(ddof=1) * len(v) ** -0.2
    rows = sorted(profile_jobs.density_curve(spark, sf001).collect(), key=lambda r: r.point)
    assert len(rows) == 200 and rows[0].x == v.min() and math.isclose(rows[-1].x, v.max())
    for r in rows[::37]:
        want = np.exp(-0.5 * ((r.x - v) / h) ** 2).sum() / (len(v) * h * math.sqrt(2 * math.pi))
        assert math.isclose(r.density, want, rel_tol=1e-9)
        assert math.isclose(r.count_scaled, want * len(v) * (v.max() - v.min()) / 100, rel_tol=1e-9)


def test_histogram_counts_sum(spark, sf001):
    rows = profile_jobs.histogram(spark, sf001).collect()
    assert len(rows) == 100
    counts = duck(sf001).sql("SELECT TARGET, count(DAYS_BIRTH) FROM application GROUP BY 1").fetchall()
    for t, n in counts:
        assert sum(r["count"] for r in rows if r.TARGET == t) == n


def test_quantiles_over_several_ranges(spark, monkeypatch):
    from loanlens.functions import quantiles
    for name, few in (("PROBES", 20), ("ACCURACY", 100), ("COLLECTED", 10)):
        monkeypatch.setattr(quantiles, name, few)
    values = [float(i % 997) * 1.5 for i in range(5000)] + [1e9, -1e9]
    df = spark.createDataFrame([("g", v) for v in values], "grp string, v double")
    got = quantiles.exact_quantiles(df, ["grp"], "v", [0.1, 0.25, 0.5, 0.9])[("g",)]
    for f, q in got.items():
        assert math.isclose(q, float(np.quantile(values, f)), rel_tol=1e-12)


def test_quantiles_of_groups_of_any_size(spark, monkeypatch):
    from loanlens.functions import quantiles
    for name, few in (("PROBES", 20), ("ACCURACY", 100), ("COLLECTED", 10)):
        monkeypatch.setattr(quantiles, name, few)
    wide = [float(i % 313) * 0.25 for i in range(3000)]
    few = [3.0, 1.0, 1.0, 2.0, 7.5]
    rows = [("wide", v) for v in wide] + [(None, v) for v in few] + [("one", 4.0)]
    rows += [("wide", float("nan")), (None, None)]
    df = spark.createDataFrame(rows, "grp string, v double")
    fractions = [0.25, 0.5, 0.75]
    got = quantiles.exact_quantiles(df, ["grp"], "v", fractions)
    for key, vals in [("wide", wide), (None, few), ("one", [4.0])]:
        for f in fractions:
            assert math.isclose(got[(key,)][f], float(np.quantile(vals, f)), rel_tol=1e-12)


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1, 0, 5.0), (2, 1, 5.0), (3, 0, 5.0)], "SK_ID_CURR long, TARGET int, c double")
    row = profiling.label_correlations(df).first()
    assert row.column_name == "c" and row.corr is None


def test_correlation_matrix_pairs_without_complete_rows(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [(1.0, None, 2.0), (2.0, None, nan), (3.0, None, 7.0), (4.0, None, 1.0)], "a double, b double, c double")
    got = {(r.col_a, r.col_b): (r.n, r.corr) for r in profiling.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    assert got[("a", "b")] == (0, None) and got[("b", "b")] == (0, None)
    a, c = np.array([1.0, 3.0, 4.0]), np.array([2.0, 7.0, 1.0])
    assert got[("a", "c")][0] == 3 and got[("c", "a")] == got[("a", "c")]
    assert math.isclose(got[("a", "c")][1], float(np.corrcoef(a, c)[0, 1]), rel_tol=1e-12)
    assert got[("a", "a")] == (4, pytest.approx(1.0))


def test_column_info_with_awkward_names(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1, "x", 1.0), (2, None, nan), (None, "y", 2.0)],
                               "`it's` long, `a\\b` string, `c.d` double")
    got = [tuple(r) for r in profiling.column_info(df).collect()]
    assert got == [("it's", 1, "bigint", 2), ("a\\b", 2, "string", 2), ("c.d", 3, "double", 2)]


def test_quantiles_with_infinite_huge_and_repeated_values(spark):
    from loanlens.functions import quantiles
    groups = {"inf": [*map(float, range(500)), math.inf], "ends": [-math.inf] * 3 + [1.0] + [math.inf] * 3,
              "huge": [-1.7e308, 1.7e308, 5e-324, 0.0, 1e300], "same": [2.5] * 1000 + [1.0], "one": [7.0]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "grp string, v double")
    got = quantiles.exact_quantiles(df, ["grp"], "v", [0.0, 0.25, 0.5, 1.0])
    for g, vs in groups.items():
        for f, q in got[(g,)].items():
            at = sorted(vs)
            low = f * (len(vs) - 1)
            a, b = at[math.floor(low)], at[math.ceil(low)]
            assert q == (a if a == b else pytest.approx(a + (b - a) * (low % 1), rel=1e-12))


def test_quantiles_keep_only_values_inside_brackets(spark):
    from loanlens.functions import quantiles
    data = spark.createDataFrame([("g", float(k)) for k in range(1000)], "grp string, _v double")
    bracket = quantiles.Bracket(("g",), 0.5, (500, 501), 0.5, low=495.0, high=505.0)
    counted = quantiles.place_values(data, ["grp"], [bracket]).groupBy("_id", "_v").count()
    assert {r._v: r["count"] for r in counted.collect()} == {None: 495} | dict.fromkeys(map(float, range(495, 506)), 1)
    # In the printed plan, later steps come first: the shuffle comes after the first count, and that after the join and its filter.
    plan = counted._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Join") and "<= _high" in plan


def test_quantiles_of_wrong_brackets_are_put_right(spark, monkeypatch):
    """The sketch is replaced by one that is always wrong, to see that exact counts catch it."""
    from loanlens.functions import quantiles
    monkeypatch.setattr(quantiles.Bracket, "narrow", lambda b, probes: setattr(b, "low", 900.0) or 1)
    df = spark.createDataFrame([("g", float(k)) for k in range(1000)], "grp string, v double")
    assert quantiles.exact_quantiles(df, ["grp"], "v", [0.5, 0.95]) == {("g",): {0.5: 499.5, 0.95: pytest.approx(949.05)}}


def test_density_far_from_all_values(spark):
    values = [0.0, 1.0, 1.5, 2.0, 900.0, 905.0] * 50
    rows = profiling.density_curve(spark.createDataFrame([(v,) for v in values], "v double"), "v", 50).collect()
    h = np.std(values, ddof=1) * len(values) ** -0.2
    for r in rows:
        want = np.exp(-0.5 * ((r.x - np.array(values)) / h) ** 2).sum() / (len(values) * h * math.sqrt(2 * math.pi))
        assert math.isclose(r.density, want, rel_tol=1e-9)


def test_correlations_of_large_values_with_small_spread(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(4000, 2)) @ [[1, 0.4], [0, 1]] + [1e9, -1e7]
    df = spark.createDataFrame([(float(a), float(b) if k % 3 else None, 0.1) for k, (a, b) in enumerate(x)],
                               "a double, b double, c double").repartition(7)
    got = {(r.col_a, r.col_b): (r.n, r.corr) for r in profiling.correlation_matrix(df, ["a", "b", "c"]).collect()}
    both = x[np.arange(4000) % 3 > 0]
    assert got["a", "b"] == (len(both), pytest.approx(np.corrcoef(both.T - both.mean(0)[:, None])[0, 1], rel=1e-6))
    assert got["a", "c"] == (4000, None)
