"""Contact probabilities that hold for the real class mix, from a forest trained on undersampled pairs."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlab.columns import CLASS, DEFAULT_SEED, FEATURES, PAIR_KEY
from contactlab.functions.predicates import all_usable
from contactlab.operators import forest
from contactlab.operators.kept_models import keep_model
from contactlab.operators.sampling import SAMPLE_DRAW, SPLIT_DRAW, class_counts, split_column, undersample_fraction, with_draw
from contactlab.runtime import written
from contactlab.sources.tables import read_table

PARTS = {"fit": 0.6, "calibrate": 0.2, "test": 0.2}


def calibrated_contact_probabilities(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Forest probability, its correction for the sampling share, and its calibrated value, of all pairs not fitted on.

    The calibration is the non-decreasing step function with the least squared
    error over the part ``calibrate``, which the forest never saw; ``test``
    shows that it holds.  Forest and calibration are kept as one pipeline,
    ``contact-forest-calibrated``.
    """
    pairs = read_table(spark, data_dir, "pair_class")
    drawn = with_draw(with_draw(pairs, SAMPLE_DRAW, seed, "sample"), SPLIT_DRAW, seed, "calibration")
    part = split_column(F.col(SPLIT_DRAW), list(PARTS.values()), list(PARTS)).alias("part")
    rows = drawn.where(F.col(CLASS).isin(0, 1) & all_usable(pairs, FEATURES)).select(part, SAMPLE_DRAW, *PAIR_KEY, CLASS, *FEATURES)
    to_fit = rows.where("part = 'fit'")
    share = undersample_fraction(class_counts(to_fit, CLASS), 1, 0, "balanced")
    model = forest.fit_forest(to_fit.where((F.col(CLASS) == 1) | (F.col(SAMPLE_DRAW) < share)), CLASS, FEATURES, seed)

    p = F.col("prob_model")
    scored = model.transform(rows.where("part <> 'fit'"))
    scored = written(scored.select("part", *PAIR_KEY, CLASS, forest.probability_of_class_1().alias("prob_model")), "calibration")
    # equal probabilities are one weighted point, so the fit sorts distinct values only
    points = scored.where("part = 'calibrate'").groupBy("prob_model").agg(F.avg(CLASS).alias("share"), F.count("*").cast("double").alias("n"))
    steps = IsotonicRegression(featuresCol="prob_model", labelCol="share", weightCol="n", predictionCol="prob_calibrated").fit(points)
    result = steps.transform(scored.withColumn("prob_corrected", share * p / (share * p + 1 - p)))
    of_vector = steps.copy().setFeaturesCol("probability").setFeatureIndex(1)
    keep_model(spark, PipelineModel([*model.stages, of_vector]), "contact-forest-calibrated")
    return result.select("part", *PAIR_KEY, CLASS, "prob_model", "prob_corrected", "prob_calibrated")
