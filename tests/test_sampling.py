"""Sampling, splitting and landing: sizes, determinism, partition independence, round trips."""

from __future__ import annotations

import math
import posixpath

from loanlens.operators import sampling
from loanlens.plans import sampling_jobs
from loanlens.session import workspace
from loanlens.sources.tables import SOURCE_TABLES


def _keys(df):
    return sorted(r[0] for r in df.collect())


def test_sample_exact_size_and_repeatable(spark, sf001):
    a = _keys(sampling_jobs.sample_clients(spark, sf001, n=100))
    b = _keys(sampling_jobs.sample_clients(spark, sf001, n=100))
    assert len(a) == 100 and len(set(a)) == 100 and a == b
    everyone = spark.read.parquet(f"{sf001}/application.parquet").select("SK_ID_CURR").distinct().count()
    assert len(_keys(sampling_jobs.sample_clients(spark, sf001, n=10**6))) == everyone


def test_sample_independent_of_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "SK_ID_CURR")
    a = _keys(sampling.sample_keys(df.repartition(1), 50, 7))
    b = _keys(sampling.sample_keys(df.repartition(13), 50, 7))
    assert a == b


def test_quotas_share_out_largest_remainder():
    assert sampling.class_quotas({0: 92, 1: 9}, 0.2) == {0: 19, 1: 2}
    q = sampling.class_quotas({0: 472, 1: 52}, 0.2)
    assert sum(q.values()) == math.ceil(0.2 * 524)


def test_split_is_stratified_disjoint_and_stable(spark, sf001):
    app = spark.read.parquet(f"{sf001}/application.parquet").dropDuplicates(["SK_ID_CURR"])
    s1 = sampling.stratified_split(app.repartition(3))
    s2 = sampling.stratified_split(app.repartition(11))
    r1 = {r.SK_ID_CURR: r.split for r in s1.collect()}
    r2 = {r.SK_ID_CURR: r.split for r in s2.collect()}
    assert r1 == r2 and len(r1) == app.count()
    n = len(r1)
    assert sum(v == "val" for v in r1.values()) == math.ceil(0.2 * n)
    labels = {r.SK_ID_CURR: r.TARGET for r in app.select("SK_ID_CURR", "TARGET").collect()}
    counts = {c: sum(1 for k in labels if labels[k] == c) for c in (0, 1)}
    quota = sampling.class_quotas(counts, 0.2)
    for c in (0, 1):
        assert sum(1 for k, v in r1.items() if v == "val" and labels[k] == c) == quota[c]


def test_split_lists_written_once(spark, sf0001):
    first = {r.SK_ID_CURR: r.split for r in sampling_jobs.make_split_ids(spark, sf0001).collect()}
    again = {r.SK_ID_CURR: r.split for r in sampling_jobs.make_split_ids(spark, sf0001).collect()}
    assert first == again
    base = workspace(spark, "splits", sampling_jobs.source_key(sf0001, 0.2, 42))
    from loanlens.sources import landing
    assert len(landing.list_dirs(spark, base)) == 1


def test_nested_subsets_nest(spark):
    df = spark.range(0, 300).withColumnRenamed("id", "SK_ID_CURR")
    got = sampling.nested_subsets(df, [10, 50, 1000], seed=3).collect()
    sets = {s: {r.SK_ID_CURR for r in got if r.subset_size == s} for s in (10, 50, 1000)}
    assert len(sets[10]) == 10 and len(sets[50]) == 50 and len(sets[1000]) == 300
    assert sets[10] <= sets[50] <= sets[1000]


def test_land_raw_tables_round_trip(spark, odd_dir):
    report = {r.table_name: r for r in sampling_jobs.land_raw_tables(spark, odd_dir).collect()}
    assert set(report) == set(SOURCE_TABLES)
    base = workspace(spark, "landing")
    from loanlens.sources import landing
    run = posixpath.join(base, landing.list_dirs(spark, base)[-1])
    for name in SOURCE_TABLES:
        src = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        back = landing.read_landed(spark, posixpath.join(run, name), src.schema)
        assert report[name].rows == src.count() == back.count()
        assert report[name].columns == len(src.columns)
        assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_samples_come_from_few_candidates(spark):
    keys = spark.range(0, 50_000).withColumnRenamed("id", "SK_ID_CURR")
    order = sampling.hash_order("SK_ID_CURR", 42, "sample")
    assert 100 <= sampling.first_by_hash(keys, 100, order, "SK_ID_CURR").count() < 300
    want = keys.orderBy(order).limit(100)
    assert _keys(sampling.sample_keys(keys, 100)) == _keys(want)


def test_samples_of_often_repeated_keys_are_whole(spark):
    keys = spark.range(0, 40_000).selectExpr("id % 500 AS SK_ID_CURR")
    assert len(_keys(sampling.sample_keys(keys, 120))) == 120
    assert len(_keys(sampling.sample_keys(keys, 800))) == 500
    assert _keys(sampling.sample_keys(keys.limit(0), 5)) == []


def test_nested_subsets_hold_each_other(spark, sf0001):
    members = sampling_jobs.make_nested_subsets(spark, sf0001, [5, 20, 10**6]).collect()
    by_size = {size: {r[1] for r in members if r[0] == size} for size in (5, 20, 10**6)}
    assert len(by_size[5]) == 5 and len(by_size[20]) == 20 and by_size[5] < by_size[20] < by_size[10**6]
    everyone = spark.read.parquet(f"{sf0001}/application.parquet").select("SK_ID_CURR").distinct().count()
    assert len(by_size[10**6]) == everyone
