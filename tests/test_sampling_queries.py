"""Sampling queries on the class file and score feed obey their bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from contactlab.plans import class_file, score_feed
from contactlab.sources.tables import read_table


def by_class(df, column="Class"):
    return {r[0]: r[1] for r in df.groupBy(column).count().collect()}


def within(k, n, p):
    return abs(k - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1e-9


def test_bernoulli_per_class_bounds(spark, medium):
    pairs = read_table(spark, medium, "pair_class")
    kept = class_file.bernoulli_sample_class(spark, medium)
    n_in, n_out = by_class(pairs), by_class(kept)
    assert within(sum(n_out.values()), sum(n_in.values()), 0.1)
    for c, n in n_in.items():
        assert within(n_out.get(c, 0), n, 0.1), c
    assert kept.exceptAll(pairs).count() == 0


def test_undersample_share_and_balanced(spark, medium):
    pairs = read_table(spark, medium, "pair_class")
    n_in = by_class(pairs)
    n1, n0, total = n_in[1], n_in[0], sum(n_in.values())
    share = by_class(class_file.undersample_share(spark, medium))
    assert share[1] == n1 and None not in share and within(share[0], n0, n1 / total)
    balanced = by_class(class_file.undersample_balanced(spark, medium))
    p = min(1.0, n1 / n0)
    assert balanced[1] == n1 and None not in balanced and within(balanced[0], n0, p)


def test_split_per_class_share(spark, medium):
    split = class_file.train_test_split_class(spark, medium)
    n = split.count()
    assert n == read_table(spark, medium, "pair_class").count()
    train = split.where(F.col("split") == "train")
    assert within(train.count(), n, 0.8)
    totals, trains = by_class(split), by_class(train)
    for c, k in totals.items():
        assert within(trains.get(c, 0), k, 0.8), c


def test_stratified_downsample_exact_strata(spark, medium):
    feed = read_table(spark, medium, "pair_score")
    out = score_feed.stratified_downsample_score(spark, medium)
    before, after = by_class(feed, "PSSM_central_1_I"), by_class(out, "PSSM_central_1_I")
    for t in [-15, -13, -12, -11, -10, 8, 9]:
        assert after.get(t, 0) == before.get(t, 0)
    for t in range(-9, 8):
        assert within(after.get(t, 0), before.get(t, 0), 0.1)
    assert set(after) <= set(range(-15, 10)) - {-14}
    whole = feed.where(F.col("PSSM_central_1_I").isin(-15, -13, -12, -11, -10, 8, 9))
    assert whole.exceptAll(out).count() == 0
