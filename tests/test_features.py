"""Per-client feature builders against their SQL statements and hand-worked cases."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from support import assert_rows_match, compare_with_sql
from loanlens.operators import features as feat
from loanlens.plans import feature_jobs as jobs
from loanlens.reference_sql import feature_table_sql

FEATURE_JOBS = [
    "bureau_features",
    "previous_application_features",
    "pos_cash_features",
    "installment_features",
    "previous_loan_summary",
    "application_features",
    "bureau_balance_features",
    "loan_arrears",
]


@pytest.fixture(scope="module")
def hand_tables(spark):
    previous = spark.createDataFrame(
        [(10, 1, "Approved"), (10, 1, "Approved"), (11, 1, "Refused"), (20, 2, "Canceled"),
         (40, 4, "Approved"), (50, 5, None)],
        "SK_ID_PREV long, SK_ID_CURR long, NAME_CONTRACT_STATUS string")
    installments = spark.createDataFrame(
        [(10, -400.0, -396.0, 100.0, 100.0), (10, -180.0, -160.0, 100.0, 50.0),
         (11, -30.0, -35.0, 100.0, 100.0), (11, -10.0, None, 100.0, None),
         (40, -20.0, None, 100.0, None), (50, -181.0, -178.0, 0.0, 10.0),
         (99, -5.0, 0.0, 100.0, 100.0)],
        "SK_ID_PREV long, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, "
        "AMT_INSTALMENT double, AMT_PAYMENT double")
    pos_cash = spark.createDataFrame(
        [(10, -7, 6), (10, -6, 3), (11, -1, 0), (40, -2, None), (50, -12, 4), (99, -1, 9)],
        "SK_ID_PREV long, MONTHS_BALANCE long, SK_DPD long")
    application = spark.createDataFrame([(k,) for k in range(1, 6)], "SK_ID_CURR long")
    return application, previous, installments, pos_cash


def _by_client(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def _approx(a, b):
    return all((x is None and y is None) or (x is not None and y is not None and abs(x - y) < 1e-12)
               for x, y in zip(a, b))


def test_installment_cases(hand_tables):
    _, previous, installments, _ = hand_tables
    got = _by_client(feat.installment_features(installments, previous))
    assert 3 not in got
    assert _approx(got[1], (0.5, 8, 20, 0.625, 1 / 3, 2, 6))
    assert _approx(got[2], (0, 0, 0, 1, 0, 0, None))
    assert _approx(got[4], (0, None, None, 0, 0, None, None))
    assert _approx(got[5], (1, 3, 3, 1, 0, 0, 6))


def test_pos_cash_cases(hand_tables):
    _, previous, _, pos_cash = hand_tables
    got = _by_client(feat.pos_cash_features(pos_cash, previous))
    assert _approx(got[1], (3, 2 / 3, 1.5, 0.5, 6, 1, -4.5, 6))
    assert _approx(got[2], (0, 0, 0, 0, 0, 0, 0, None))
    assert _approx(got[4], (None, 0, None, 0, 0, 0, None, None))
    assert _approx(got[5], (4, 1, 0, 0, 4, 1, -4, 12))


def test_loan_summary_cases(hand_tables):
    application, previous, _, _ = hand_tables
    got = _by_client(feat.previous_loan_summary(application, previous))
    assert _approx(got[1], (3, 2 / 3, 1 / 3))
    assert _approx(got[2], (1, 0, 0))
    assert _approx(got[3], (0, 0, 0))
    assert _approx(got[4], (1, 1, 0))
    assert _approx(got[5], (1, 0, 0))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_feature_table_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    compare_with_sql(jobs.build_feature_table(spark, data_dir), data_dir, feature_table_sql(),
                     rel=1e-9, abs_=1e-9)


def test_feature_table_keeps_one_row_per_client(spark, odd_dir):
    df = jobs.build_feature_table(spark, odd_dir)
    app = spark.read.parquet(f"{odd_dir}/application.parquet")
    assert df.count() == app.select("SK_ID_CURR").distinct().count()
    assert df.columns[: len(app.columns)] == app.columns
    assert len(df.columns) == len(app.columns) + 41


def test_feature_table_plan_has_no_python(spark, sf001):
    plan = jobs.build_feature_table(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_client_profile_reports_unknown_keys(spark, sf001):
    app = spark.read.parquet(f"{sf001}/application.parquet")
    known = [r[0] for r in app.select("SK_ID_CURR").distinct().orderBy("SK_ID_CURR").limit(3).collect()]
    keys = known + [known[0], -5]
    df = jobs.client_profile_lookup(spark, sf001, keys)
    rows = df.collect()
    assert sorted(r.SK_ID_CURR for r in rows) == sorted(known)
    full = jobs.build_feature_table(spark, sf001).where(F.col("SK_ID_CURR").isin(known))
    summary = jobs.installment_features(spark, sf001).where(F.col("SK_ID_CURR").isin(known))
    want = _by_client(summary)
    for r in rows:
        inst = tuple(r[c] for c in feat.INSTALLMENT_FEATURES)
        if r.SK_ID_CURR in want:
            assert _approx(inst, want[r.SK_ID_CURR])
    assert full.count() == len(known)


def test_client_profile_shuffles_no_whole_table(spark, sf001):
    physical = jobs.client_profile_lookup(spark, sf001, [100001])._jdf.queryExecution().executedPlan().toString()
    # Every scan of a client table is filtered by the key, and history rows meet the chosen loans before an exchange.
    scans = [line for line in physical.splitlines() if "FileScan" in line]
    assert scans and all("EqualTo(SK_ID_CURR,100001)" in x or "In(SK_ID_CURR" in x
                         for x in scans if "application.parquet" in x)
    assert physical.count("BroadcastHashJoin [SK_ID_PREV") >= 2


def test_dataset_from_text_copies_equals_the_feature_table(spark, odd_dir):
    report = {r.table_name: r for r in jobs.build_dataset(spark, odd_dir).collect()}
    assert list(report) == ["application", *jobs.HISTORY_TABLES]
    for name, r in report.items():
        assert r.rows_read == spark.read.parquet(f"{odd_dir}/{name}.parquet").count() >= r.rows_used
    want = jobs.build_feature_table(spark, odd_dir)
    assert_rows_match(jobs.stored_feature_table(spark, odd_dir).collect(), want.collect())


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_stored_loans_stand_in_for_the_histories(spark, request, which):
    """The features come out alike, and neither history table is read or shuffled again."""
    data_dir = request.getfixturevalue(which)
    previous, bureau = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("previous_application", "bureau"))
    table = feat.feature_table_of_loans(spark.read.parquet(f"{data_dir}/application_test.parquet"), previous, bureau, jobs.stored_loans(spark, data_dir))
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "SK_ID_PREV" not in "".join(line for line in plan.splitlines() if "Exchange hashpartitioning" in line)
    assert not [f for f in table.inputFiles() if "/pos_cash" in f or "/installments" in f]
    assert_rows_match(table.collect(), jobs.feature_table(spark, data_dir, "application_test").collect())


def test_changed_table_gives_a_new_feature_table(spark, sf0001, tmp_path):
    for name in ("application", *jobs.HISTORY_TABLES):
        shutil.copytree(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet", copy_function=shutil.copyfile) if os.path.isdir(f"{sf0001}/{name}.parquet") \
            else shutil.copyfile(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    before, store = jobs.stored_feature_table(spark, str(tmp_path)).count(), jobs.feature_store(spark, str(tmp_path))
    assert jobs.feature_store(spark, str(tmp_path)) == store
    fewer = spark.read.parquet(f"{sf0001}/application.parquet").where("SK_ID_CURR % 2 = 0").toPandas()
    target = tmp_path / "application.parquet"
    fewer.to_parquet(target / "part-0.parquet" if target.is_dir() else target)
    assert jobs.feature_store(spark, str(tmp_path)) != store
    assert 0 < jobs.stored_feature_table(spark, str(tmp_path)).count() < before


def test_changed_helpers_give_new_stored_features(spark, sf0001, monkeypatch):
    """Features and attributions depend on helper modules, so a change of their code leads to another folder."""
    import inspect

    from loanlens.functions import columns

    before, source = jobs.feature_store(spark, sf0001), inspect.getsource
    monkeypatch.setattr(inspect, "getsource", lambda m: source(m) + ("# changed" if m is columns else ""))
    assert jobs.feature_store(spark, sf0001) != before
