"""Top-k, previews, rounding and per-column top values on small built tables."""

from __future__ import annotations

from loanlens.operators import evaluation, ordering, profiling


def test_top_k_orders_missing_last_and_ties_by_key(spark):
    df = spark.createDataFrame([(3, 0.5), (1, 0.5), (2, None), (4, 0.9), (5, 0.1)],
                               "SK_ID_CURR long, v double")
    assert [r.SK_ID_CURR for r in ordering.top_k(df, "v").collect()] == [4, 1, 3, 5, 2]
    assert [r.SK_ID_CURR for r in ordering.top_k(df, "v", 2).collect()] == [4, 1]
    assert [r.SK_ID_CURR for r in ordering.top_k(df, "v", 3, ascending=True).collect()] == [5, 1, 3]


def test_preview_is_repeatable(spark):
    df = spark.createDataFrame([(k,) for k in [9, 3, 7, 1, 5]], "SK_ID_CURR long").repartition(3)
    assert [r.SK_ID_CURR for r in ordering.preview(df, 3).collect()] == [1, 3, 5]


def test_round_metrics_half_to_even(spark):
    df = spark.createDataFrame([(1, 0.125, 0.135, 2.5)], "k long, a double, b double, c double")
    row = ordering.round_metrics(df, 2).first()
    assert (row.k, row.a, row.b) == (1, 0.12, 0.14)
    assert ordering.round_metrics(df, 0, ["c"]).first().c == 2.0


def test_operating_table_rounded(spark):
    scored = spark.createDataFrame([(1, 0, 0.1), (2, 1, 0.3), (3, 0, 0.35), (4, 1, 0.7), (5, 0, 0.05), (6, 0, 0.2)],
                                   "SK_ID_CURR long, TARGET int, score double")
    exact = {r.threshold: r for r in evaluation.operating_table(scored).collect()}
    rounded = {r.threshold: r for r in evaluation.operating_table(scored, places=4).collect()}
    assert exact.keys() == rounded.keys()
    for t, r in rounded.items():
        assert r.fp_rate == round(exact[t].fp_rate, 4) and r.positives_pred == exact[t].positives_pred


def test_value_counts_top_per_column(spark):
    rows = [("a", "x"), ("a", "y"), ("b", "y"), ("a", None), ("c", "z"), ("b", "z"), (None, "z")]
    df = spark.createDataFrame(rows, "s string, t string")
    got = {}
    for r in profiling.value_counts(df, ["s", "t"], top=2).collect():
        got.setdefault(r.column_name, []).append((r.value, r["count"]))
    # Brute force: count non-null values per column, most frequent first, ties by value.
    for i, c in enumerate(["s", "t"]):
        counts = {}
        for row in rows:
            if row[i] is not None:
                counts[row[i]] = counts.get(row[i], 0) + 1
        want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
        assert sorted(got[c], key=lambda kv: (-kv[1], kv[0])) == want
