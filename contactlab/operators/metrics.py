"""Evaluation of scored rows: accuracy, confusion counts, recall, ROC and AUC.

Everything is a grouped aggregate over the scored rows, so a table of model
outputs with many runs is evaluated in one pass per metric, runs in parallel.

Exact ROC curves need running sums over scores sorted within a run.  A single
ordered window per run would put a whole run in one task, so the curve is
computed in two levels: scores are cut into about ``ROC_BUCKETS`` ranges at
approximate quantiles of the scores (one bounded-memory sketch pass), so each
range holds about the same number of rows whatever the score distribution;
running sums are taken within each (run, range) by a window partitioned on
both keys, and each range adds the totals of the ranges above it, taken from
a small per-range table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROC_BUCKETS = 1024
QUANTILE_ERROR = 1e-3
AUC_BINS = 500
AUC_ACCURACY = 10_000


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def scored_rows(label: str, prediction: str) -> Column:
    return F.col(label).isNotNull() & F.col(prediction).isNotNull()


def correct(label: str, prediction: str) -> Column:
    """Prediction equals the label numerically (1.0 equals 1)."""
    return F.col(prediction).cast("double") == F.col(label).cast("double")


def accuracy_by(df: DataFrame, group: list, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: rows with label and prediction, those predicted right, and the share.

    Groups with no scored rows still appear, with n_scored 0 and NULL accuracy.
    """
    ok = scored_rows(label, prediction)
    return df.groupBy(*group).agg(
        F.count_if(ok).alias("n_scored"),
        F.count_if(ok & correct(label, prediction)).alias("n_correct"),
    ).withColumn("accuracy", _ratio(F.col("n_correct"), F.col("n_scored")))


def test_error_by(df: DataFrame, group: list, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: 1 - accuracy (0 when every row is right), NULL without scored rows."""
    acc = accuracy_by(df, group, label, prediction)
    return acc.select(*group, "n_scored", (F.lit(1.0) - F.col("accuracy")).alias("test_error"))


def confusion_counts(df: DataFrame, group: list, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per group, true label and predicted value (as an integer) that occur together."""
    ok = df.where(scored_rows(label, prediction))
    return ok.groupBy(
        *group,
        F.col(label).cast("int").alias("label"),
        F.col(prediction).try_cast("int").alias("predicted"),
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def recall_precision(df: DataFrame, group: list, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group and class b seen as a label or a prediction: counts, recall, precision.

    Each scored row contributes once as its label's class and once as its
    prediction's class, so one grouped aggregate gives all three counts.
    """
    ok = df.where(scored_rows(label, prediction))
    hit = correct(label, prediction)
    sides = ok.select(
        *group,
        F.inline(
            F.array(
                F.struct(
                    F.col(label).cast("int").alias("band"),
                    F.lit(1).alias("is_label"),
                    F.lit(0).alias("is_pred"),
                    hit.cast("int").alias("hit"),
                ),
                F.struct(
                    F.col(prediction).try_cast("int").alias("band"),
                    F.lit(0).alias("is_label"),
                    F.lit(1).alias("is_pred"),
                    F.lit(0).alias("hit"),
                ),
            )
        ),
    )
    agg = sides.groupBy(*group, "band").agg(
        F.sum("is_label").cast("bigint").alias("n_label"),
        F.sum("is_pred").cast("bigint").alias("n_predicted"),
        F.sum("hit").cast("bigint").alias("n_correct"),
    )
    return agg.withColumn("recall", _ratio(F.col("n_correct"), F.col("n_label"))).withColumn(
        "precision", _ratio(F.col("n_correct"), F.col("n_predicted"))
    )


def binary_eligible(score: str, label: str) -> Column:
    """Rows a binary curve counts: label 0 or 1 and a score that is a number."""
    return F.col(label).isin(0, 1) & F.col(score).isNotNull() & ~F.isnan(F.col(score))


def score_splits(df: DataFrame, score: Column, buckets: int = ROC_BUCKETS) -> list[float]:
    """Range edges at approximate quantiles of ``score``, open at both ends."""
    probs = [i / buckets for i in range(1, buckets)]
    scores = df.select(score.alias("_score"))
    edges = sorted(set(scores.approxQuantile("_score", probs, QUANTILE_ERROR))) if buckets > 1 else []
    edges = [e for e in edges if e == e] or [0.0]
    return [float("-inf")] + edges + [float("inf")]


def roc_points(
    df: DataFrame, group: list, score: str = "score", label: str = "label", buckets: int = ROC_BUCKETS
) -> DataFrame:
    """Exact ROC counts per group and distinct score.

    Rows count when their label is 0 or 1 and their score is a number; other
    rows only make their group appear, as one row with score NULL and no
    counts.  Columns: group..., score, pos, neg (rows at that score), tp and
    fp (rows with a score at or above it), n_pos and n_neg (group totals).
    """
    ok = binary_eligible(score, label)
    kept_score = F.when(ok, F.col(score))
    splits = score_splits(df, kept_score, buckets)
    per_score = df.groupBy(*group, kept_score.alias("score")).agg(
        F.count_if(ok & (F.col(label) == 1)).alias("pos"),
        F.count_if(ok & (F.col(label) == 0)).alias("neg"),
    )
    per_score = Bucketizer(splits=splits, inputCol="score", outputCol="_bucket").transform(per_score)
    per_score = per_score.withColumn("bucket", F.coalesce(F.col("_bucket").cast("int"), F.lit(-1))).drop("_bucket")
    in_bucket = Window.partitionBy(*group, "bucket")
    within = in_bucket.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_score.select(
        *group,
        "bucket",
        "score",
        "pos",
        "neg",
        F.sum("pos").over(within).alias("cum_pos"),
        F.sum("neg").over(within).alias("cum_neg"),
        F.sum("pos").over(in_bucket).alias("b_pos"),
        F.sum("neg").over(in_bucket).alias("b_neg"),
    )
    # Bucket totals come from the same windowed rows, so both branches share
    # one scan and one shuffle of the scores.
    per_bucket = cum.groupBy(*group, "bucket").agg(F.max("b_pos").alias("b_pos"), F.max("b_neg").alias("b_neg"))
    down = Window.partitionBy(*group).orderBy(F.col("bucket").desc())
    whole = Window.partitionBy(*group)
    above = per_bucket.select(
        *group,
        "bucket",
        (F.sum("b_pos").over(down) - F.col("b_pos")).alias("above_pos"),
        (F.sum("b_neg").over(down) - F.col("b_neg")).alias("above_neg"),
        F.sum("b_pos").over(whole).alias("n_pos"),
        F.sum("b_neg").over(whole).alias("n_neg"),
    )
    keys = list(group) + ["bucket"]
    return cum.join(above, keys).select(
        *group,
        "score",
        "pos",
        "neg",
        (F.col("above_pos") + F.col("cum_pos")).cast("bigint").alias("tp"),
        (F.col("above_neg") + F.col("cum_neg")).cast("bigint").alias("fp"),
        F.col("n_pos").cast("bigint").alias("n_pos"),
        F.col("n_neg").cast("bigint").alias("n_neg"),
    )


def roc_curve(df: DataFrame, group: list, score: str = "score", label: str = "label") -> DataFrame:
    """False and true positive rates at every distinct score threshold, per group.

    Adds a starting point per group with threshold NULL and both rates 0.
    Groups without both classes give no rows.
    """
    pts = roc_points(df, group, score, label).where(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0) & F.col("score").isNotNull()
    )
    curve = pts.select(
        *group,
        F.col("score").alias("threshold"),
        (F.col("fp") / F.col("n_neg")).alias("fpr"),
        (F.col("tp") / F.col("n_pos")).alias("tpr"),
    )
    start = pts.select(*group).distinct().select(
        *group,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return curve.unionByName(start)


def roc_auc(df: DataFrame, group: list, score: str = "score", label: str = "label") -> DataFrame:
    """Exact rank area per group: pairs with the positive scored higher, ties half.

    Columns: group..., n_pos, n_neg, auc (NULL when a class is absent).  Every
    group of ``df`` appears, also one without a countable row.
    """
    pts = roc_points(df, group, score, label)
    # Negatives strictly below a score are n_neg - fp; ties at the score count half.
    pairs = F.col("pos").cast("double") * (F.col("n_neg") - F.col("fp") + F.col("neg") / F.lit(2.0))
    agg = pts.groupBy(*group).agg(
        F.first("n_pos").alias("n_pos"), F.first("n_neg").alias("n_neg"), F.sum(pairs).alias("wins")
    )
    return agg.select(
        *group,
        "n_pos",
        "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("wins") / (F.col("n_pos").cast("double") * F.col("n_neg")))
        .cast("double")
        .alias("auc"),
    )


def roc_auc_intervals(df: DataFrame, group: list, score: str = "score", label: str = "label", z: float = 1.96) -> DataFrame:
    """Exact rank area per group with its standard error and confidence interval.

    A row's placement is the share of the other class that it is ranked right
    against, ties half.  The area is the mean placement of the positives, and
    its variance is the sum of each class's placement variance over its rows.
    Columns: group..., n_pos, n_neg, auc, std_error, ci_low, ci_high.  ``auc``
    is NULL without both classes, the last three with fewer than two rows of
    either.
    """
    pts = roc_points(df, group, score, label)
    of_pos = F.try_divide(F.col("n_neg") - F.col("fp") + F.col("neg") / 2, F.col("n_neg"))
    of_neg = F.try_divide(F.col("tp") - F.col("pos") / 2, F.col("n_pos"))
    pts = pts.select(*group, "pos", "neg", "n_pos", "n_neg", of_pos.alias("of_pos"), of_neg.alias("of_neg"))
    # both classes share the mean placement, so deviations are taken from it once it is known
    mean = F.try_divide(F.sum(F.col("pos") * F.col("of_pos")), F.first("n_pos"))
    means = pts.groupBy(*[F.col(g).alias(f"_{g}") for g in group]).agg(mean.alias("auc"))
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group])

    def variance(n: str, placement: str, total: str) -> Column:
        squares = F.sum(F.col(n) * (F.col(placement) - F.col("auc")) ** 2)
        return F.when(F.first(total) > 1, F.try_divide(squares, F.first(total) - 1))

    agg = pts.join(means, same).groupBy(*group).agg(
        F.first("n_pos").alias("n_pos"),
        F.first("n_neg").alias("n_neg"),
        F.first("auc").alias("auc"),
        variance("pos", "of_pos", "n_pos").alias("v1"),
        variance("neg", "of_neg", "n_neg").alias("v0"),
    )
    error = F.sqrt(F.col("v1") / F.col("n_pos") + F.col("v0") / F.col("n_neg"))
    return agg.select(*group, "n_pos", "n_neg", F.when(F.col("n_neg") > 0, F.col("auc")).alias("auc"), error.alias("std_error")).withColumns(
        {"ci_low": F.col("auc") - z * F.col("std_error"), "ci_high": F.col("auc") + z * F.col("std_error")}
    )


def binned_auc(df: DataFrame, group: list, score: str = "score", label: str = "label", bins: int = AUC_BINS) -> DataFrame:
    """Approximate rank area from the quantiles of each class's scores per group, in one pass.

    Rows count as in ``roc_auc``; every group of ``df`` appears.  The scores of
    each class are cut into ``bins`` equal parts, and the medians of these
    parts are compared instead of the rows, equal ones counting half.  They
    come from a sketch of bounded size, so memory per group does not grow with
    the rows, and crowded or very small scores are told apart like any others.
    Each class adds an error of about half of 1/``bins``.
    """
    ok = binary_eligible(score, label)
    middles = [(i + 0.5) / bins for i in range(bins)]
    agg = df.groupBy(*group).agg(
        *[F.count_if(ok & (F.col(label) == value)).alias(name) for name, value in (("n_pos", 1), ("n_neg", 0))],
        *[
            F.percentile_approx(F.when(ok & (F.col(label) == value), F.col(score).cast("double")), middles, AUC_ACCURACY).alias(name)
            for name, value in (("_pos", 1), ("_neg", 0))
        ],
    )

    def beaten(x: Column) -> Column:
        return F.size(F.filter("_neg", lambda y: y < x)) + F.size(F.filter("_neg", lambda y: y == x)) / 2

    wins = F.aggregate("_pos", F.lit(0.0), lambda total, x: total + beaten(x))
    return agg.select(
        *group, "n_pos", "n_neg", F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), wins / bins**2).alias("auc_estimate")
    )
