"""Profiles on hand-made rows with NULL, NaN, signed zeros and empty input."""

from __future__ import annotations

import math

from contactlab.operators import profile
from contactlab.operators.sketches import approx_distinct, approx_quantiles


def test_null_counts_treat_nan_as_value(spark):
    df = spark.createDataFrame([(None, 1), (float("nan"), None), (1.0, 2), (1.0, None)], "v double, w int")
    got = {r["column_name"]: r["n_null"] for r in profile.null_counts(df).collect()}
    assert got == {"v": 1, "w": 2}


def test_counts_of_empty_table_are_zero(spark):
    df = spark.createDataFrame([], "v double, w int")
    assert [r["n_null"] for r in profile.null_counts(df).collect()] == [0, 0]
    assert [r["n_distinct"] for r in profile.distinct_counts(df).orderBy("position").collect()] == [0, 0]
    prof = profile.column_profile(df).orderBy("position").collect()
    assert [r["n_rows"] for r in prof] == [0, 0]


def test_distinct_counts_null_and_nan_are_values(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (1.0,), (1.0,)], "v double")
    assert profile.distinct_counts(df).first()["n_distinct"] == 3


def test_distinct_counts_signed_zero_is_one_value(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (2.0,)], "v double")
    assert profile.distinct_counts(df).first()["n_distinct"] == 2


def test_distinct_counts_keep_large_integers_apart(spark):
    big = 2**53
    df = spark.createDataFrame([(big,), (big + 1,)], "v bigint")
    assert profile.distinct_counts(df).first()["n_distinct"] == 2


def test_column_profile_agrees_with_direct_aggregates(spark):
    rows = [(1, 0.5), (None, float("nan")), (3, 0.25), (3, None), (-2, 0.5)]
    df = spark.createDataFrame(rows, "a int, b double")
    prof = {r["column_name"]: r for r in profile.column_profile(df).collect()}
    a = prof["a"]
    assert (a.n_rows, a.n_null, a.n_distinct, a.min_value, a.max_value) == (5, 1, 4, -2.0, 3.0)
    assert math.isclose(a.mean_value, 5 / 4)
    b = prof["b"]
    assert (b.n_null, b.n_distinct, b.min_value) == (1, 4, 0.25)
    assert math.isnan(b.max_value) and math.isnan(b.mean_value)


def test_summary_stats_nan_and_small_counts(spark):
    df = spark.createDataFrame([(1.0, 5), (float("nan"), None), (3.0, None)], "x double, y int")
    got = {r["column_name"]: r for r in profile.summary_stats(df).collect()}
    assert got["x"].n == 3 and got["x"].min == 1.0
    assert math.isnan(got["x"].max) and math.isnan(got["x"].mean) and math.isnan(got["x"].stddev)
    assert got["y"].n == 1 and got["y"].stddev is None and got["y"].mean == 5.0


def test_value_share_of_empty_table_is_null(spark):
    df = spark.createDataFrame([], "c int")
    r = profile.value_share(df, "c", 1).first()
    assert (r.n_rows, r.n_value, r.share) == (0, 0, None)


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(0, 20000).selectExpr("id % 7919 AS a", "CAST(id % 101 AS DOUBLE) / 3 AS b", "CAST(NULL AS INT) AS c")
    got = {r["column_name"]: r["approx_distinct"] for r in approx_distinct(df, df.columns).collect()}
    assert abs(got["a"] - 7919) <= 0.05 * 7919
    assert abs(got["b"] - 101) <= max(1, 0.05 * 101)
    assert got["c"] == 0


def test_approx_quantiles_rank_error(spark):
    n = 10000
    df = spark.range(0, n).selectExpr("CAST(id AS DOUBLE) AS x").union(spark.createDataFrame([(float("nan"),)], "x double"))
    got = {r["q"]: r["value"] for r in approx_quantiles(df, ["x"], [0.01, 0.5, 0.99]).collect()}
    for q, v in got.items():
        assert abs((v + 1) - q * n) <= 0.01 * n
