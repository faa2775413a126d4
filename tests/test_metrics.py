"""ROC, AUC and accuracy against brute force on small made-up score tables."""

from __future__ import annotations

import math
import random

from contactlab.operators import metrics


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_counts_ties_half(spark):
    df = spark.createDataFrame([("r", 0.9, 1), ("r", 0.6, 1), ("r", 0.6, 0), ("r", 0.2, 0)], "g string, score double, label int")
    assert metrics.roc_auc(df, ["g"]).first()["auc"] == 0.875


def test_auc_and_curve_match_brute_force_across_buckets(spark):
    rng = random.Random(7)
    rows = []
    for g in ["a", "b"]:
        for _ in range(400):
            y = rng.random() < 0.3
            # Scores spread over [0, 1] with ties, plus a few outside it.
            s = round(min(1.2, max(-0.2, rng.gauss(0.6 if y else 0.4, 0.25))), 2)
            rows.append((g, s, int(y)))
    df = spark.createDataFrame(rows, "g string, score double, label int")
    got = {r.g: r.auc for r in metrics.roc_auc(df, ["g"]).collect()}
    for g in ["a", "b"]:
        assert math.isclose(got[g], brute_auc([(s, y) for gg, s, y in rows if gg == g]), rel_tol=1e-12)
    curve = metrics.roc_curve(df, ["g"]).where("g = 'a'").collect()
    pts = sorted(((r.threshold is None, r.threshold), r.fpr, r.tpr) for r in curve if r.threshold is not None)
    pts.sort(key=lambda p: -p[0][1])
    fprs = [p[1] for p in pts]
    tprs = [p[2] for p in pts]
    assert fprs == sorted(fprs) and tprs == sorted(tprs)
    assert fprs[-1] == 1.0 and tprs[-1] == 1.0
    a = [(s, y) for gg, s, y in rows if gg == "a"]
    s0 = pts[len(pts) // 2][0][1]
    n_neg = sum(1 for _, y in a if y == 0)
    assert math.isclose(pts[len(pts) // 2][1], sum(1 for s, y in a if y == 0 and s >= s0) / n_neg)
    # Trapezoid area under the curve equals the rank statistic.
    full = [(0.0, 0.0)] + list(zip(fprs, tprs))
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(full, full[1:]))
    assert math.isclose(area, got["a"], rel_tol=1e-12)


def test_binned_auc_close_to_exact(spark):
    rng = random.Random(3)
    rows = [("r", round(rng.random(), 3), int(rng.random() < 0.4)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, score double, label int")
    exact = metrics.roc_auc(df, ["g"]).first()["auc"]
    est = metrics.binned_auc(df, ["g"]).first()["auc_estimate"]
    assert abs(exact - est) <= 0.005


def test_auc_null_without_both_classes(spark):
    df = spark.createDataFrame([("r", 0.5, 1), ("r", 0.7, 1)], "g string, score double, label int")
    r = metrics.roc_auc(df, ["g"]).first()
    assert (r.n_pos, r.n_neg, r.auc) == (2, 0, None)
    assert metrics.roc_curve(df, ["g"]).count() == 0


def test_accuracy_and_error_never_flip(spark):
    df = spark.createDataFrame(
        [("a", 1, 1.0), ("a", 0, 0.0), ("b", 1, 0.0), ("b", None, 1.0), ("c", None, None)],
        "run string, label int, prediction double",
    )
    acc = {r.run: (r.n_scored, r.n_correct, r.accuracy) for r in metrics.accuracy_by(df, ["run"]).collect()}
    assert acc == {"a": (2, 2, 1.0), "b": (1, 0, 0.0), "c": (0, 0, None)}
    err = {r.run: r.test_error for r in metrics.test_error_by(df, ["run"]).collect()}
    assert err == {"a": 0.0, "b": 1.0, "c": None}


def test_recall_precision(spark):
    df = spark.createDataFrame([("r", 1, 1.0), ("r", 1, 2.0), ("r", 2, 2.0), ("r", 3, 2.0)], "run string, label int, prediction double")
    got = {r.band: (r.n_label, r.n_predicted, r.n_correct, r.recall, r.precision) for r in metrics.recall_precision(df, ["run"]).collect()}
    assert got[1] == (2, 1, 1, 0.5, 1.0)
    assert got[2] == (1, 3, 1, 1.0, 1 / 3)
    assert got[3] == (1, 0, 0, 0.0, None)


def test_score_ranges_spread_a_hot_run(spark):
    from pyspark.ml.feature import Bucketizer
    from pyspark.sql import functions as F

    # Made-up scores: one run holds most rows, all squeezed into [0.49, 0.51].
    hot = spark.range(0, 30000).select(F.lit("hot").alias("g"), (F.lit(0.49) + F.rand(1) * 0.02).alias("score"), (F.rand(2) < 0.3).cast("int").alias("label"))
    cold = spark.range(0, 3000).select(F.lit("cold").alias("g"), F.rand(3).alias("score"), (F.rand(4) < 0.3).cast("int").alias("label"))
    df = hot.unionByName(cold)
    splits = metrics.score_splits(df, F.col("score"))
    per_range = Bucketizer(splits=splits, inputCol="score", outputCol="b").transform(df).groupBy("g", "b").count()
    largest = per_range.agg(F.max("count")).first()[0]
    assert largest <= 0.01 * 33000
    exact = metrics.roc_auc(df, ["g"]).collect()
    assert all(0.0 <= r.auc <= 1.0 for r in exact)
