"""Label rules, sampling fractions and splits on hand-made and generated rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from contactlab.functions.labels import band, binarize
from contactlab.operators.sampling import (
    bernoulli_sample,
    random_split,
    stratified_sample,
    undersample,
    undersample_fraction,
)
from contactlab.plans.score_feed import downsample_fractions, stratified_downsample


def test_binarize_sends_null_to_one(spark):
    df = spark.createDataFrame([(-5,), (-4,), (None,), (-15,)], "t int")
    assert [r[0] for r in df.select(binarize(F.col("t"))).collect()] == [0, 1, 1, 0]


def test_band_edges(spark):
    vals = [-11, -10, -7, -6, -3, -2, 1, 2, 5, 6, None]
    df = spark.createDataFrame([(v,) for v in vals], "t int")
    assert [r[0] for r in df.select(band(F.col("t"))).collect()] == [0, 1, 1, 2, 2, 3, 3, 4, 4, 5, None]


def test_band_is_half_open_between_whole_numbers(spark):
    df = spark.createDataFrame([(-6.5,), (-10.0,), (5.99,)], "t double")
    assert [r[0] for r in df.select(band(F.col("t"))).collect()] == [1, 1, 4]


def test_undersample_fractions():
    counts = {0: 200, 1: 100}
    assert math.isclose(undersample_fraction(counts, 1, 0, "share"), 1 / 3)
    assert math.isclose(undersample_fraction(counts, 1, 0, "balanced"), 1 / 2)
    with pytest.raises(ValueError):
        undersample_fraction(counts, 1, 0, "other")


def test_undersample_keeps_every_minority_row_and_drops_null(spark):
    rows = [(0,)] * 2000 + [(1,)] * 1000 + [(None,)] * 10
    df = spark.createDataFrame(rows, "c int")
    res = undersample(df, "c", ratio="balanced", seed=3)
    got = {r[0]: r[1] for r in res.rows.groupBy("c").count().collect()}
    assert got[1] == 1000 and None not in got
    p = res.fraction
    assert abs(got[0] - 2000 * p) <= 5 * math.sqrt(2000 * p * (1 - p))


def test_stratified_sample_single_scan(spark):
    df = spark.range(0, 1000).selectExpr("CAST(id % 30 - 15 AS INT) AS t")
    kept = stratified_sample(df, "t", {-15: 1.0, 0: 0.5}, seed=1)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Range") == 1
    got = {r[0]: r[1] for r in kept.groupBy("t").count().collect()}
    assert set(got) <= {-15, 0} and got[-15] == sum(1 for i in range(1000) if i % 30 == 0)


def test_downsample_strata_whole_sampled_and_dropped(spark, medium):
    feed = spark.read.parquet(f"{medium}/pair_score.parquet")
    d = stratified_downsample(feed, seed=13)
    counts = {r.target_value: (r.n_before, r.n_after) for r in d.counts().collect()}
    fractions = downsample_fractions()
    for t, (before, after) in counts.items():
        p = fractions.get(t, 0.0)
        if p == 1.0:
            assert after == before
        elif p == 0.0:
            assert after == 0
        else:
            assert abs(after - p * before) <= 5 * math.sqrt(before * p * (1 - p))
    assert d.rows.count() == sum(a for _, a in counts.values())


def test_split_is_disjoint_exhaustive_and_repeatable(spark, small):
    pairs = spark.read.parquet(f"{small}/pair_class.parquet")
    a = random_split(pairs, [0.8, 0.2], seed=13)
    b = random_split(pairs, [0.8, 0.2], seed=13)
    n = pairs.count()
    assert a.count() == n
    assert a.exceptAll(b).count() == 0
    assert a.drop("split").exceptAll(pairs).count() == 0 and pairs.exceptAll(a.drop("split")).count() == 0
    n_train = a.where("split = 'train'").count()
    assert abs(n_train - 0.8 * n) <= 5 * math.sqrt(0.16 * n)


def test_bernoulli_sample_bounds_and_subset(spark, small):
    pairs = spark.read.parquet(f"{small}/pair_class.parquet")
    s = bernoulli_sample(pairs, 0.1, 13)
    n = pairs.count()
    k = s.count()
    assert abs(k - 0.1 * n) <= 5 * math.sqrt(n * 0.09)
    assert s.exceptAll(pairs).count() == 0


def test_keyed_split_is_invariant_to_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "row_id")
    a = random_split(df, [0.8, 0.2], seed=13, key=["row_id"]).where("split = 'train'")
    b = random_split(df.repartition(7, "row_id"), [0.8, 0.2], seed=13, key=["row_id"]).where("split = 'train'")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    kept = stratified_sample(df, "row_id", {}, seed=5, default=0.3, key=["row_id"])
    again = stratified_sample(df.repartition(3), "row_id", {}, seed=5, default=0.3, key=["row_id"])
    assert sorted(r[0] for r in kept.collect()) == sorted(r[0] for r in again.collect())
    assert abs(kept.count() - 1500) <= 5 * math.sqrt(5000 * 0.21)


def test_summary_stats_by_split(spark):
    from contactlab.operators import profile

    df = spark.createDataFrame([("train", 1.0), ("train", 3.0), ("test", 5.0)], "split string, x double")
    got = {r.split: (r.n, r.mean, r.min, r.max) for r in profile.summary_stats(df, ["x"], by=["split"]).collect()}
    assert got == {"train": (2, 2.0, 1.0, 3.0), "test": (1, 5.0, 5.0, 5.0)}


def test_split_does_not_depend_on_how_files_are_cut_into_tasks(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(4000).repartition(6).write.parquet(path)

    def train() -> set:
        rows = random_split(spark.read.parquet(path), [0.8, 0.2], seed=5)
        return {r.id for r in rows.where("split = 'train'").collect()}

    whole = train()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        cut = train()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert whole == cut
    assert abs(len(whole) - 3200) < 130
