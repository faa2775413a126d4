"""End-to-end classification jobs: profile, rebalance, split, fit, evaluate.

Six jobs share one shape and differ in their target rule, sampling rule and
model:

================================  ===============  =======================  ============================
job                               target           sampling                 model
================================  ===============  =======================  ============================
logistic_class_job                Class            undersample at n1/N      elastic-net logistic (MLlib)
naive_bayes_class_job             Class            undersample at n1/N      multinomial naive Bayes
forest_class_job                  Class            undersample at n1/N      forest pipeline (MLlib)
logistic_threshold_job            target <= -5     stratified by target     elastic-net logistic (MLlib)
naive_bayes_multiclass_job        raw target       stratified by target     multinomial naive Bayes
forest_banded_job                 target band      stratified by target     forest pipeline (MLlib)
================================  ===============  =======================  ============================

Each job returns a report of (item, detail, value) rows and keeps its fitted
MLlib pipeline (see ``operators.kept_models``).  The input is read
with both random draws (sampling, splitting) attached in the scan, so every
pass over it sees the same rows in the same parts.  Passes: one profile
aggregate (NULLs, distinct values, class counts and validity, from one value
histogram), one count of the kept rows per part and class (for naive Bayes
the same aggregate also yields the per-class feature statistics the model is
fitted from), the model fit, and one evaluation aggregate.  Only these aggregates reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlab.columns import (
    CLASS,
    CLASS_FILE_COLUMNS,
    DEFAULT_SEED,
    FEATURES,
    NB_SMOOTHING_CLASS,
    NB_SMOOTHING_MULTICLASS,
    SCORE_FEATURES,
    SCORE_TARGET,
    TRAIN_FRACTION,
)
from contactlab.functions.labels import band, binarize
from contactlab.functions.predicates import all_usable
from contactlab.operators import forest, logistic, metrics, profile
from contactlab.operators.kept_models import keep_model
from contactlab.operators.naive_bayes import class_feature_stats, model_from_stats
from contactlab.operators.sampling import (
    SAMPLE_DRAW,
    SPLIT_DRAW,
    fraction_of,
    split_column,
    undersample_fraction,
    with_draw,
)
from contactlab.plans.score_feed import downsample_fractions
from contactlab.sources.tables import read_table

REPORT_SCHEMA = "item string, detail string, value double"


def _text(v) -> str:
    return "null" if v is None else str(v)


@dataclass
class JobResult:
    """The report of a job and the fitted model or pipeline (every stage kept)."""

    report: DataFrame
    model: object = None


def _kept(spark: SparkSession, result: JobResult, name: str) -> DataFrame:
    """The job's report, after its fitted pipeline was saved and listed under ``name``."""
    keep_model(spark, result.model, name)
    return result.report


@dataclass
class Profile:
    rows_in: int
    invalid: int
    n_null: dict
    n_distinct: dict
    target_counts: dict
    valid_target_counts: dict


def profile_input(df: DataFrame, columns: list[str], target: str, valid: Column) -> Profile:
    """NULL and distinct counts per column, target counts, validity: one scan.

    The value histogram of the columns, a validity flag and the target of
    valid rows is reduced on the cluster to one row per column and one row
    per target value before it is collected.
    """
    names = list(columns) + ["_valid", "_valid_target"]
    data = df.select(*columns, valid.cast("int").alias("_valid"), F.when(valid, F.col(target)).alias("_valid_target"))
    hist = profile.value_histogram(data, names)
    per_column = hist.groupBy("position").agg(
        F.sum(F.when(F.col("is_null"), F.col("n")).otherwise(F.lit(0))).alias("n_null"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum("n").alias("n_rows"),
    ).select("position", F.lit(None).cast("bigint").alias("value"), "n_null", "n_distinct", "n_rows")
    t_pos, f_pos, v_pos = names.index(target), len(names) - 2, len(names) - 1
    values = hist.where(F.col("position").isin(t_pos, f_pos, v_pos)).select(
        "position",
        F.col("vl").alias("value"),
        F.lit(None).cast("bigint").alias("n_null"),
        F.lit(None).cast("bigint").alias("n_distinct"),
        F.col("n").alias("n_rows"),
    )
    collected = per_column.unionByName(values, allowMissingColumns=False).collect()
    n_null, n_distinct, target_counts, valid_counts, flags = {}, {}, {}, {}, {}
    rows_in = 0
    for r in collected:
        if r["n_null"] is not None:
            n_null[names[r["position"]]] = r["n_null"]
            n_distinct[names[r["position"]]] = r["n_distinct"]
            rows_in = r["n_rows"]
        elif r["position"] == t_pos:
            target_counts[r["value"]] = r["n_rows"]
        elif r["position"] == f_pos:
            flags[r["value"]] = r["n_rows"]
        else:
            valid_counts[r["value"]] = r["n_rows"]
    for extra in ("_valid", "_valid_target"):
        n_null.pop(extra, None)
        n_distinct.pop(extra, None)
    valid_counts.pop(None, None)  # the invalid rows, counted by the flag
    return Profile(rows_in, flags.get(0, 0), n_null, n_distinct, target_counts, valid_counts)


def _profile_items(p: Profile, before_item: str) -> list[tuple]:
    items = [("rows_in", "", float(p.rows_in)), ("invalid", "", float(p.invalid))]
    items += [("n_null", c, float(v)) for c, v in p.n_null.items()]
    items += [("n_distinct", c, float(v)) for c, v in p.n_distinct.items()]
    items += [(before_item, _text(k), float(v)) for k, v in p.target_counts.items()]
    return items


def _split_summary(counts: dict, name: str) -> list[tuple]:
    """Count, mean, sample stddev, min and max of a label per part, from its value counts."""
    items = []
    for part in ("train", "test"):
        vals = {v: n for (s, v), n in counts.items() if s == part and v is not None}
        n = sum(vals.values())
        items.append((f"{name}_count", part, float(n)))
        if n == 0:
            continue
        mean = sum(v * c for v, c in vals.items()) / n
        items.append((f"{name}_mean", part, mean))
        if n > 1:
            var = sum(c * (v - mean) ** 2 for v, c in vals.items()) / (n - 1)
            items.append((f"{name}_stddev", part, math.sqrt(var)))
        items.append((f"{name}_min", part, float(min(vals))))
        items.append((f"{name}_max", part, float(max(vals))))
    return items


def _drawn(df: DataFrame, seed: int) -> DataFrame:
    """The scanned input with the sampling and splitting draws attached."""
    return with_draw(with_draw(df, SAMPLE_DRAW, seed, "sample"), SPLIT_DRAW, seed, "split")


def _parts(kept: DataFrame) -> DataFrame:
    return kept.withColumn("split", split_column(F.col(SPLIT_DRAW), [TRAIN_FRACTION, 1 - TRAIN_FRACTION], ["train", "test"]))


def _part_counts(parts: DataFrame, label: str) -> dict:
    return {(r[0], r[1]): r[2] for r in parts.groupBy("split", label).agg(F.count(F.lit(1))).collect()}


def _report(spark: SparkSession, items: list[tuple]) -> DataFrame:
    return spark.createDataFrame([(i, d, None if v is None else float(v)) for i, d, v in items], REPORT_SCHEMA)


# --------------------------------------------------------------------------- class jobs


def _class_setup(
    pairs: DataFrame,
    seed: int,
    stats_features: list[str] | None = None,
    ratio: str = "share",
    rebalance: str = "all",
):
    """Profile, undersample and split; then per-part class counts.

    ``ratio`` is the undersampling rule over the valid rows ("share": keep
    non-contacts at n1/N; "balanced": at min(1, n1/n0)).  ``rebalance="all"``
    undersamples before the split, so both parts are rebalanced;
    ``"train"`` splits first and undersamples the train part only, so the
    test part keeps the real class mix.  Both decide every row in the same
    single pass.  With ``stats_features`` the per-part count pass also
    returns the per-class feature statistics naive Bayes is fitted from, so
    the fit needs no pass of its own.
    """
    if rebalance not in ("all", "train"):
        raise ValueError(f"unknown rebalance {rebalance!r}; use 'all' or 'train'")
    data = _drawn(pairs.select(*CLASS_FILE_COLUMNS), seed)
    valid = all_usable(pairs, FEATURES) & F.col(CLASS).isNotNull()
    prof = profile_input(data, CLASS_FILE_COLUMNS, CLASS, valid)
    p = undersample_fraction(prof.valid_target_counts, 1, 0, ratio)
    sampled = F.col(SAMPLE_DRAW) < fraction_of(F.col(CLASS), {1: 1.0, 0: p}, 0.0)
    if rebalance == "all":
        parts = _parts(data.where(valid).where(sampled))
    else:
        parts = _parts(data.where(valid)).where((F.col("split") == "test") | sampled)
    stats = None
    if stats_features is None:
        counts = _part_counts(parts, CLASS)
    else:
        stats = class_feature_stats(parts, CLASS, stats_features, by=["split"])
        counts = {(r["split"], r[CLASS]): r["n"] for r in stats}
    items = _profile_items(prof, "class_before")
    after = {}
    for (_, v), n in counts.items():
        after[v] = after.get(v, 0) + n
    items += [("class_after", _text(v), float(n)) for v, n in after.items()]
    items.append(("sample_fraction", "", p))
    return parts, counts, items, stats


def _auc_items(scored: DataFrame, score: Column, label: str) -> list[tuple]:
    s = scored.select("split", score.alias("score"), F.col(label).alias("label"))
    aucs = metrics.roc_auc(s, ["split"]).collect()
    return [("auc", r["split"], r["auc"]) for r in aucs]


def logistic_class_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Report of profiling, undersampling at the contact share, an 80/20 split and the preset logistic fit on Class: coefficients, objective per iteration, train and test ROC area."""
    return _kept(spark, run_logistic_class(read_table(spark, data_dir, "pair_class"), seed), "class-logistic-job")


def run_logistic_class(
    pairs: DataFrame, seed: int = DEFAULT_SEED, ratio: str = "share", rebalance: str = "all"
) -> JobResult:
    spark = pairs.sparkSession
    parts, counts, items, _ = _class_setup(pairs, seed, None, ratio, rebalance)
    items.append(("n_train", "", float(sum(n for (s, _), n in counts.items() if s == "train"))))
    items.append(("n_test", "", float(sum(n for (s, _), n in counts.items() if s == "test"))))
    n_train = sum(n for (s, _), n in counts.items() if s == "train")
    model = logistic.fit_logistic(parts.where(F.col("split") == "train"), CLASS, FEATURES, n_rows=n_train)
    lr = logistic.classifier(model)
    items += [("coefficient", f, float(w)) for f, w in zip(FEATURES, lr.coefficients.toArray())]
    items.append(("intercept", "", float(lr.intercept)))
    items += [("objective", str(i), float(v)) for i, v in enumerate(lr.summary.objectiveHistory)]
    items += _auc_items(parts, logistic.probability(model, FEATURES), CLASS)
    return JobResult(_report(spark, items), model)


def naive_bayes_class_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Report of undersampling, an 80/20 split, train-range scaling and naive Bayes (smoothing 1.3) on Class: held-out accuracy."""
    return run_naive_bayes_class(read_table(spark, data_dir, "pair_class"), seed).report


def run_naive_bayes_class(
    pairs: DataFrame,
    seed: int = DEFAULT_SEED,
    smoothing: float = NB_SMOOTHING_CLASS,
    ratio: str = "share",
    rebalance: str = "all",
) -> JobResult:
    spark = pairs.sparkSession
    parts, counts, items, stats = _class_setup(pairs, seed, FEATURES, ratio, rebalance)
    items += _split_summary(counts, "class")
    train_stats = {r[CLASS]: r for r in stats if r["split"] == "train"}
    model = model_from_stats(train_stats, FEATURES, smoothing, labels=[0, 1])
    items += _evaluate(parts.where(F.col("split") == "test"), model.predicted_label(), CLASS, sum(model.counts))
    return JobResult(_report(spark, items), model)


def _evaluate(test: DataFrame, prediction: Column, label: str, n_train: int) -> list[tuple]:
    r = test.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(prediction.cast("string") == F.col(label).cast("string")).alias("ok")
    ).first()
    acc = r["ok"] / r["n"] if r["n"] else None
    return [
        ("n_train", "", float(n_train)),
        ("n_test", "", float(r["n"])),
        ("n_correct", "", float(r["ok"])),
        ("accuracy", "", acc),
        ("test_error", "", None if acc is None else 1.0 - acc),
    ]


def forest_class_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Report of undersampling, an 80/20 split and a 10-tree depth-5 forest on the indexed Class: held-out accuracy, error and forest shape."""
    return _kept(spark, run_forest_class(read_table(spark, data_dir, "pair_class"), seed), "class-forest-job")


def run_forest_class(
    pairs: DataFrame, seed: int = DEFAULT_SEED, ratio: str = "share", rebalance: str = "all"
) -> JobResult:
    spark = pairs.sparkSession
    parts, counts, items, _ = _class_setup(pairs, seed, None, ratio, rebalance)
    items += _split_summary(counts, "class")
    train = parts.where(F.col("split") == "train")
    n_train = sum(n for (s, _), n in counts.items() if s == "train")
    model = forest.fit_forest_pipeline(train, CLASS, FEATURES, seed, n_rows=n_train)
    scored = model.transform(parts.where(F.col("split") == "test"))
    items += _evaluate(scored, F.col("predicted_label"), CLASS, sum(n for (s, _), n in counts.items() if s == "train"))
    items += [(k, "", float(v)) for k, v in forest.shape(model).items()]
    return JobResult(_report(spark, items), model)


# --------------------------------------------------------------------------- score jobs


def _score_setup(feed: DataFrame, seed: int, label: Column | None, label_name: str, stats_features: list[str] | None = None):
    cols = SCORE_FEATURES + [SCORE_TARGET]
    data = _drawn(feed.select(*cols), seed)
    valid = all_usable(feed, SCORE_FEATURES)
    prof = profile_input(data, cols, SCORE_TARGET, valid)
    kept = data.where(valid).where(F.col(SAMPLE_DRAW) < fraction_of(F.col(SCORE_TARGET), downsample_fractions(), 0.0))
    if label is not None:
        kept = kept.withColumn(label_name, label)
    parts = _parts(kept)
    stats = None
    label_counts: dict = {}
    if stats_features is not None:
        stats = class_feature_stats(parts, SCORE_TARGET, stats_features, by=["split"])
        counts = {(r["split"], r[SCORE_TARGET]): r["n"] for r in stats}
    elif label is not None:
        # One pass counts both the target and the derived label per part.
        counts = {}
        for r in parts.groupBy("split", SCORE_TARGET, label_name).agg(F.count(F.lit(1))).collect():
            counts[(r[0], r[1])] = counts.get((r[0], r[1]), 0) + r[3]
            label_counts[(r[0], r[2])] = label_counts.get((r[0], r[2]), 0) + r[3]
    else:
        counts = _part_counts(parts, SCORE_TARGET)
    items = _profile_items(prof, "target_before")
    after = {}
    for (_, v), n in counts.items():
        after[v] = after.get(v, 0) + n
    for v in prof.target_counts:
        after.setdefault(v, 0)
    items += [("target_after", _text(v), float(n)) for v, n in after.items()]
    return parts, counts, items, stats if stats is not None else label_counts


def logistic_threshold_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Report of stratified downsampling of the feed, the target binarized at -5 and the preset logistic fit: coefficients, coefficient matrix, history, ROC areas."""
    return _kept(spark, run_logistic_threshold(read_table(spark, data_dir, "pair_score"), seed), "threshold-logistic-job")


def run_logistic_threshold(feed: DataFrame, seed: int = DEFAULT_SEED) -> JobResult:
    spark = feed.sparkSession
    parts, counts, items, _ = _score_setup(feed, seed, binarize(F.col(SCORE_TARGET)), "label")
    items.append(("n_train", "", float(sum(n for (s, _), n in counts.items() if s == "train"))))
    items.append(("n_test", "", float(sum(n for (s, _), n in counts.items() if s == "test"))))
    n_train = sum(n for (s, _), n in counts.items() if s == "train")
    model = logistic.fit_logistic(parts.where(F.col("split") == "train"), "label", SCORE_FEATURES, n_rows=n_train)
    lr = logistic.classifier(model)
    items += [("coefficient", f, float(w)) for f, w in zip(SCORE_FEATURES, lr.coefficients.toArray())]
    items.append(("intercept", "", float(lr.intercept)))
    items += [("coefficient_matrix", f"{k}:{t}", w) for k, t, w in logistic.coefficient_matrix(model, SCORE_FEATURES)]
    items += [("objective", str(i), float(v)) for i, v in enumerate(lr.summary.objectiveHistory)]
    items += _auc_items(parts, logistic.probability(model, SCORE_FEATURES), "label")
    return JobResult(_report(spark, items), model)


def naive_bayes_multiclass_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Report of stratified downsampling and naive Bayes (smoothing 1.0) predicting the raw target from five scaled features: held-out accuracy."""
    return run_naive_bayes_multiclass(read_table(spark, data_dir, "pair_score"), seed).report


def run_naive_bayes_multiclass(feed: DataFrame, seed: int = DEFAULT_SEED, smoothing: float = NB_SMOOTHING_MULTICLASS) -> JobResult:
    spark = feed.sparkSession
    parts, counts, items, stats = _score_setup(feed, seed, None, "", SCORE_FEATURES)
    items += _split_summary(counts, "target")
    train_counts = {v: n for (s, v), n in counts.items() if s == "train"}
    # Label coding of the train part: falling frequency, ties in text order.
    order = sorted(train_counts, key=lambda v: (-train_counts[v], str(v)))
    train_stats = {r[SCORE_TARGET]: r for r in stats if r["split"] == "train"}
    model = model_from_stats(train_stats, SCORE_FEATURES, smoothing, labels=order)
    items += _evaluate(parts.where(F.col("split") == "test"), model.predicted_label(), SCORE_TARGET, sum(model.counts))
    return JobResult(_report(spark, items), model)


def forest_banded_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Report of stratified downsampling, six target bands and a 10-tree depth-5 forest: held-out accuracy, error and forest shape."""
    return _kept(spark, run_forest_banded(read_table(spark, data_dir, "pair_score"), seed), "banded-forest-job")


def run_forest_banded(feed: DataFrame, seed: int = DEFAULT_SEED) -> JobResult:
    spark = feed.sparkSession
    parts, counts, items, band_counts = _score_setup(feed, seed, band(F.col(SCORE_TARGET)), "band")
    items += _split_summary(band_counts, "band")
    train = parts.where(F.col("split") == "train")
    n_train = sum(n for (s, _), n in counts.items() if s == "train")
    model = forest.fit_forest_pipeline(train, "band", SCORE_FEATURES, seed, n_rows=n_train)
    scored = model.transform(parts.where(F.col("split") == "test"))
    items += _evaluate(scored, F.col("predicted_label"), "band", sum(n for (s, _), n in counts.items() if s == "train"))
    items += [(k, "", float(v)) for k, v in forest.shape(model).items()]
    return JobResult(_report(spark, items), model)
