"""Choosing a contact model: penalties by cross-validation, model kinds on one shared test part, and a yearly backtest."""

from __future__ import annotations

import logging

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlab.columns import CLASS, DEFAULT_SEED, FEATURES, NB_SMOOTHING_CLASS, TRAIN_FRACTION
from contactlab.functions.calendar import utc_date
from contactlab.functions.predicates import all_usable
from contactlab.operators import forest, logistic, metrics
from contactlab.operators.joins import join_dimension
from contactlab.operators.kept_models import keep_model
from contactlab.operators.naive_bayes import class_feature_stats, model_from_stats
from contactlab.operators.penalty_grid import fit_penalties
from contactlab.operators.sampling import SAMPLE_DRAW, SPLIT_DRAW, split_column, undersample_fraction, with_draw
from contactlab.plans.models import fit_rows
from contactlab.runtime import written
from contactlab.sources.tables import read_table

log = logging.getLogger(__name__)

FOLDS = 3
PENALTIES = [(reg_param, elastic_net) for reg_param in (0.01, 0.1, 0.3) for elastic_net in (0.0, 0.8)]
#: Enough for any penalty to converge; fits stop earlier once the loss stands still.
MAX_ITERATIONS = 200


def tune_logistic_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC area of each penalty and fold, the folds made of whole chains.

    The setting with the highest mean area (ties: the stronger penalty, then
    the larger elastic-net mix) is fitted again on all rows and kept as
    ``contact-logistic-tuned``.
    """
    rows = fit_rows(spark, data_dir).select(F.pmod("protein_id", F.lit(FOLDS)).cast("int").alias("fold"), CLASS, *FEATURES)
    sizes = {r.fold: r["count"] for r in rows.groupBy("fold").count().collect()}
    total = sum(sizes.values())
    outside = {fold: total - sizes.get(fold, 0) for fold in range(FOLDS)}
    models = fit_penalties(rows, "fold", CLASS, FEATURES, PENALTIES)
    areas = {}
    if models:
        # every row is scored by the six models that never saw its fold, all in one pass
        scores = [
            F.when(F.col("fold") == fold, F.struct(F.lit(PENALTIES.index((reg, net))).alias("setting"), logistic.sigmoid(m.intercept, m.coefficients, FEATURES).alias("score")))
            for (reg, net, fold), m in models.items()
        ]
        scored = rows.select("fold", F.col(CLASS).alias("label"), F.explode(F.array_compact(F.array(*scores))).alias("s"))
        found = metrics.roc_auc(scored.select("fold", "label", "s.*"), ["setting", "fold"]).collect()
        areas = {(*PENALTIES[r.setting], r.fold): r.auc for r in found}

    def merit(setting: tuple) -> tuple:
        own = [areas[(*setting, fold)] for fold in range(FOLDS) if areas.get((*setting, fold)) is not None]
        return (sum(own) / len(own) if own else -1.0, *setting)

    chosen = max(PENALTIES, key=merit)
    keep_model(spark, logistic.fit_logistic(rows, CLASS, FEATURES, MAX_ITERATIONS, *chosen, total), "contact-logistic-tuned")
    report = [
        (reg, net, fold, outside[fold], sizes.get(fold, 0), areas.get((reg, net, fold)), (reg, net) == chosen)
        for reg, net in PENALTIES
        for fold in range(FOLDS)
    ]
    schema = "reg_param double, elastic_net double, fold int, n_fit long, n_held_out long, auc double, chosen boolean"
    return spark.createDataFrame(report, schema)


def compare_contact_models(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Three kinds of model, each trained on all, ``share`` and ``balanced`` rows, on one test part with the real class mix.

    All nine score the test part in one pass over it.
    """
    pairs = read_table(spark, data_dir, "pair_class")
    drawn = with_draw(with_draw(pairs, SAMPLE_DRAW, seed, "sample"), SPLIT_DRAW, seed, "split")
    part = split_column(F.col(SPLIT_DRAW), [TRAIN_FRACTION, 1 - TRAIN_FRACTION], ["train", "test"]).alias("split")
    rows = drawn.where(F.col(CLASS).isin(0, 1) & all_usable(pairs, FEATURES)).select(part, SAMPLE_DRAW, CLASS, *FEATURES)
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    counts = {r[CLASS]: r["count"] for r in train.groupBy(CLASS).count().collect()}
    kept = {"all": 1.0} | {ratio: undersample_fraction(counts, 1, 0, ratio) for ratio in ("share", "balanced")}
    chosen = {name: (F.col(CLASS) == 1) | (F.col(SAMPLE_DRAW) < share) for name, share in kept.items()}

    member = F.explode(F.array_compact(F.array(*[F.when(own, F.lit(name)) for name, own in chosen.items()]))).alias("training_set")
    stats = class_feature_stats(train.select(member, CLASS, *FEATURES), CLASS, FEATURES, by=["training_set"])
    n_train = {name: sum(r["n"] for r in stats if r.training_set == name) for name in kept}

    scored = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(test)
    scores = {}
    for name, own in chosen.items():
        subset = train.where(own)
        bayes = model_from_stats({r[CLASS]: r for r in stats if r.training_set == name}, FEATURES, NB_SMOOTHING_CLASS, labels=[0, 1])
        scores["naive_bayes", name] = bayes.probability_of_label(1)
        scores["logistic", name] = logistic.probability(logistic.fit_logistic(subset, CLASS, FEATURES, n_rows=n_train[name]), FEATURES)
        trees = forest.forest_of(forest.fit_forest(subset, CLASS, FEATURES, seed, n_rows=n_train[name]))
        trees = trees.setRawPredictionCol("").setPredictionCol("").setProbabilityCol(f"_trees_{name}")
        scored = trees.transform(scored)
        scores["forest", name] = vector_to_array(F.col(f"_trees_{name}"))[1]

    names = {key: f"{key[0]}_{key[1]}" for key in scores}
    wide = written(scored.select(F.col(CLASS).alias("label"), *[score.alias(names[key]) for key, score in scores.items()]), "compared-models")
    each = [F.struct(F.lit(m).alias("model"), F.lit(t).alias("training_set"), F.col(n).alias("score")) for (m, t), n in names.items()]
    long = wide.select("label", F.inline(F.array(*each)))
    by = ["model", "training_set"]
    right = F.col("label") == (F.col("score") > 0.5).cast("int")
    rates = long.groupBy(*by).agg(
        *[F.count_if((F.col("label") == label) & right).alias(f"right_{label}") for label in (0, 1)]
    )
    found = metrics.roc_auc(long, by).join(rates, by)
    sizes = spark.createDataFrame(list(n_train.items()), "training_set string, n_train long")
    return found.join(F.broadcast(sizes), "training_set").select(
        *by,
        "n_train",
        "n_pos",
        "n_neg",
        F.try_divide("right_1", "n_pos").alias("tpr"),
        F.try_divide("right_0", "n_neg").alias("tnr"),
        F.try_divide(F.col("right_0") + F.col("right_1"), F.col("n_pos") + F.col("n_neg")).alias("accuracy"),
        "auc",
    )


def _merged(rows: list) -> dict:
    """Class statistics of several groups of rows taken together."""
    ways = {"n": sum, "s": sum, "l": min, "h": max}
    return {name: ways[name[0]](r[name] for r in rows) for name in rows[0].asDict() if name[0] in ways}


def _yearly_parameters(spark: SparkSession, models: dict) -> DataFrame:
    """One row per year with its model's priors, feature ranges and weights, to be joined to the rows of the year."""
    rows = [(year, m.log_prior, m.ranges.minimum, m.ranges.maximum, *m.theta) for year, m in models.items()]
    arrays = ", ".join(f"{name} array<double>" for name in ("log_prior", "low", "high", "theta_0", "theta_1"))
    return spark.createDataFrame(rows, f"release_year int, {arrays}")


def _yearly_probability() -> Column:
    """Naive Bayes probability of a contact from the parameters in the row."""
    log_scores = [F.col("log_prior")[k] for k in (0, 1)]
    for i, name in enumerate(FEATURES):
        low, high = F.col("low")[i], F.col("high")[i]
        scaled = F.when(high == low, 0.5).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(F.col(name) - low, high - low))))
        log_scores = [total + scaled * F.col(f"theta_{k}")[i] for k, total in enumerate(log_scores)]
    return 1 / (1 + F.exp(log_scores[0] - log_scores[1]))


def backtest_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of naive Bayes on the chains released in each year, trained on all released earlier.

    One pass gathers feature statistics per year and class; the models of all
    years follow from their running totals, and one more pass scores the rows.
    """
    released = read_table(spark, data_dir, "proteins").select("protein_id", F.year(utc_date(F.col("released_at"))).alias("release_year"))
    rows = join_dimension(fit_rows(spark, data_dir), released, ["protein_id"], "inner").select("release_year", CLASS, *FEATURES)
    stats = class_feature_stats(rows, CLASS, FEATURES, by=["release_year"])
    years = sorted({r.release_year for r in stats})
    report, models = {}, {}
    for year in years[1:]:
        past = {k: _merged(own) for k in (0, 1) if (own := [r for r in stats if r.release_year < year and r[CLASS] == k])}
        now = {r[CLASS]: r["n"] for r in stats if r.release_year == year}
        report[year] = (sum(s["n"] for s in past.values()), sum(now.values()), now.get(1, 0))
        if len(past) == len(now) == 2:
            models[year] = model_from_stats(past, FEATURES, NB_SMOOTHING_CLASS, labels=[0, 1])
    areas = {}
    if models:
        scored = rows.join(F.broadcast(_yearly_parameters(spark, models)), "release_year")
        scored = scored.select("release_year", _yearly_probability().alias("score"), F.col(CLASS).alias("label"))
        areas = {r.release_year: r.auc for r in metrics.roc_auc(scored, ["release_year"]).collect()}
    return spark.createDataFrame(
        [(year, *counts, areas.get(year)) for year, counts in report.items()],
        "release_year int, n_train long, n_test long, n_contact long, auc double",
    )
