"""Model fits on the class file and the score feed, and scoring of the feed.

Naive Bayes is fitted with one grouped aggregate and scores with column
expressions.  Logistic regression and the random forest are fitted by MLlib;
logistic scoring is again a column expression, the forest scores through its
pipeline.  The feed is scored by models fitted on the class file, so both
tables are read, each once per pass.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlab.columns import CLASS, FEATURES, NB_SMOOTHING_CLASS, NB_SMOOTHING_MULTICLASS, PAIR_KEY, SCORE_FEATURES, SCORE_TARGET
from contactlab.functions.predicates import all_usable
from contactlab.operators import forest, logistic
from contactlab.operators.kept_models import keep_model
from contactlab.operators.naive_bayes import NaiveBayesModel, fit_scaled_naive_bayes
from contactlab.reporting import report_left_out
from contactlab.sources.tables import read_table

log = logging.getLogger(__name__)


def fit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-file rows a contact model is fitted on: Class 0 or 1, six usable features."""
    pairs = read_table(spark, data_dir, "pair_class")
    return pairs.where(F.col(CLASS).isin(0, 1) & all_usable(pairs, FEATURES))


def feed_rows(spark: SparkSession, data_dir: str, report: bool = True) -> DataFrame:
    """Feed rows a contact model can score: six usable features.

    The rows left out are counted and logged unless ``report`` is false.
    """
    feed = read_table(spark, data_dir, "pair_score")
    if report:
        report_left_out(feed, all_usable(feed, FEATURES), "feed scoring")
    return feed.where(all_usable(feed, FEATURES))


def contact_naive_bayes(spark: SparkSession, data_dir: str) -> NaiveBayesModel:
    return fit_scaled_naive_bayes(fit_rows(spark, data_dir), CLASS, FEATURES, NB_SMOOTHING_CLASS, labels=[0, 1])


def naive_bayes_fit_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log priors and feature log likelihoods of the contact naive Bayes model."""
    return contact_naive_bayes(spark, data_dir).params(spark)


NAIVE_BAYES_FIT_CONTACT_SQL = """
WITH v AS (
  SELECT * FROM pair_class
  WHERE Class IN (0, 1) AND PSSM_r2_minus1_V IS NOT NULL AND AA_freq_global_F IS NOT NULL
    AND NOT isnan(AA_freq_global_F) AND PSSM_r2_3_R IS NOT NULL AND PSSM_r1_0_Q IS NOT NULL
    AND PSSM_r1_minus1_H IS NOT NULL AND PSSM_central_1_I IS NOT NULL
), r AS (
  SELECT min(COLUMNS('^PSSM|^AA')) AS "lo_\\0", max(COLUMNS('^PSSM|^AA')) AS "hi_\\0" FROM v
), s AS (
  UNPIVOT (
    SELECT Class AS class_value,
           sum(CASE WHEN hi_PSSM_r2_minus1_V = lo_PSSM_r2_minus1_V THEN 0.5
                    ELSE (PSSM_r2_minus1_V - lo_PSSM_r2_minus1_V) / (hi_PSSM_r2_minus1_V - lo_PSSM_r2_minus1_V) END) AS PSSM_r2_minus1_V,
           sum(CASE WHEN hi_AA_freq_global_F = lo_AA_freq_global_F THEN 0.5
                    ELSE (AA_freq_global_F - lo_AA_freq_global_F) / (hi_AA_freq_global_F - lo_AA_freq_global_F) END) AS AA_freq_global_F,
           sum(CASE WHEN hi_PSSM_r2_3_R = lo_PSSM_r2_3_R THEN 0.5
                    ELSE (PSSM_r2_3_R - lo_PSSM_r2_3_R) / (hi_PSSM_r2_3_R - lo_PSSM_r2_3_R) END) AS PSSM_r2_3_R,
           sum(CASE WHEN hi_PSSM_r1_0_Q = lo_PSSM_r1_0_Q THEN 0.5
                    ELSE (PSSM_r1_0_Q - lo_PSSM_r1_0_Q) / (hi_PSSM_r1_0_Q - lo_PSSM_r1_0_Q) END) AS PSSM_r1_0_Q,
           sum(CASE WHEN hi_PSSM_r1_minus1_H = lo_PSSM_r1_minus1_H THEN 0.5
                    ELSE (PSSM_r1_minus1_H - lo_PSSM_r1_minus1_H) / (hi_PSSM_r1_minus1_H - lo_PSSM_r1_minus1_H) END) AS PSSM_r1_minus1_H,
           sum(CASE WHEN hi_PSSM_central_1_I = lo_PSSM_central_1_I THEN 0.5
                    ELSE (PSSM_central_1_I - lo_PSSM_central_1_I) / (hi_PSSM_central_1_I - lo_PSSM_central_1_I) END) AS PSSM_central_1_I
    FROM v, r GROUP BY Class
  ) ON COLUMNS(* EXCLUDE (class_value)) INTO NAME term VALUE s
), n AS (SELECT Class AS class_value, count(*) AS nk FROM v GROUP BY Class)
SELECT class_value, 'log_prior' AS term,
       ln((nk + 1.3) / ((SELECT count(*) FROM v) + (SELECT count(*) FROM n) * 1.3)) AS value
FROM n
UNION ALL
SELECT class_value, term,
       ln((s + 1.3) / (sum(s) OVER (PARTITION BY class_value) + 6 * 1.3)) AS value
FROM s
"""


def contact_predictions_for_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact probability and predicted class of each scorable feed pair (naive Bayes)."""
    model = contact_naive_bayes(spark, data_dir)
    return feed_rows(spark, data_dir).select(
        *PAIR_KEY,
        "computed_at",
        model.probability_of_label(1).alias("prob_contact"),
        model.predicted_label().cast("int").alias("prediction"),
    )


CONTACT_PREDICTIONS_FOR_FEED_SQL = """
WITH v AS (
  SELECT * FROM pair_class
  WHERE Class IN (0, 1) AND PSSM_r2_minus1_V IS NOT NULL AND AA_freq_global_F IS NOT NULL
    AND NOT isnan(AA_freq_global_F) AND PSSM_r2_3_R IS NOT NULL AND PSSM_r1_0_Q IS NOT NULL
    AND PSSM_r1_minus1_H IS NOT NULL AND PSSM_central_1_I IS NOT NULL
), r AS (SELECT min(COLUMNS('^PSSM|^AA')) AS "lo_\\0", max(COLUMNS('^PSSM|^AA')) AS "hi_\\0" FROM v),
sums AS (
  SELECT Class, count(*) AS nk,
         sum(CASE WHEN hi_PSSM_r2_minus1_V = lo_PSSM_r2_minus1_V THEN 0.5 ELSE (PSSM_r2_minus1_V - lo_PSSM_r2_minus1_V) / (hi_PSSM_r2_minus1_V - lo_PSSM_r2_minus1_V) END) AS s_PSSM_r2_minus1_V,
         sum(CASE WHEN hi_AA_freq_global_F = lo_AA_freq_global_F THEN 0.5 ELSE (AA_freq_global_F - lo_AA_freq_global_F) / (hi_AA_freq_global_F - lo_AA_freq_global_F) END) AS s_AA_freq_global_F,
         sum(CASE WHEN hi_PSSM_r2_3_R = lo_PSSM_r2_3_R THEN 0.5 ELSE (PSSM_r2_3_R - lo_PSSM_r2_3_R) / (hi_PSSM_r2_3_R - lo_PSSM_r2_3_R) END) AS s_PSSM_r2_3_R,
         sum(CASE WHEN hi_PSSM_r1_0_Q = lo_PSSM_r1_0_Q THEN 0.5 ELSE (PSSM_r1_0_Q - lo_PSSM_r1_0_Q) / (hi_PSSM_r1_0_Q - lo_PSSM_r1_0_Q) END) AS s_PSSM_r1_0_Q,
         sum(CASE WHEN hi_PSSM_r1_minus1_H = lo_PSSM_r1_minus1_H THEN 0.5 ELSE (PSSM_r1_minus1_H - lo_PSSM_r1_minus1_H) / (hi_PSSM_r1_minus1_H - lo_PSSM_r1_minus1_H) END) AS s_PSSM_r1_minus1_H,
         sum(CASE WHEN hi_PSSM_central_1_I = lo_PSSM_central_1_I THEN 0.5 ELSE (PSSM_central_1_I - lo_PSSM_central_1_I) / (hi_PSSM_central_1_I - lo_PSSM_central_1_I) END) AS s_PSSM_central_1_I
  FROM v, r GROUP BY Class
), p AS (
  SELECT Class,
         ln((nk + 1.3) / ((SELECT count(*) FROM v) + (SELECT count(*) FROM sums) * 1.3)) AS lp,
         ln((s_PSSM_r2_minus1_V + 1.3) / (s_PSSM_r2_minus1_V + s_AA_freq_global_F + s_PSSM_r2_3_R + s_PSSM_r1_0_Q + s_PSSM_r1_minus1_H + s_PSSM_central_1_I + 6 * 1.3)) AS t_PSSM_r2_minus1_V,
         ln((s_AA_freq_global_F + 1.3) / (s_PSSM_r2_minus1_V + s_AA_freq_global_F + s_PSSM_r2_3_R + s_PSSM_r1_0_Q + s_PSSM_r1_minus1_H + s_PSSM_central_1_I + 6 * 1.3)) AS t_AA_freq_global_F,
         ln((s_PSSM_r2_3_R + 1.3) / (s_PSSM_r2_minus1_V + s_AA_freq_global_F + s_PSSM_r2_3_R + s_PSSM_r1_0_Q + s_PSSM_r1_minus1_H + s_PSSM_central_1_I + 6 * 1.3)) AS t_PSSM_r2_3_R,
         ln((s_PSSM_r1_0_Q + 1.3) / (s_PSSM_r2_minus1_V + s_AA_freq_global_F + s_PSSM_r2_3_R + s_PSSM_r1_0_Q + s_PSSM_r1_minus1_H + s_PSSM_central_1_I + 6 * 1.3)) AS t_PSSM_r1_0_Q,
         ln((s_PSSM_r1_minus1_H + 1.3) / (s_PSSM_r2_minus1_V + s_AA_freq_global_F + s_PSSM_r2_3_R + s_PSSM_r1_0_Q + s_PSSM_r1_minus1_H + s_PSSM_central_1_I + 6 * 1.3)) AS t_PSSM_r1_minus1_H,
         ln((s_PSSM_central_1_I + 1.3) / (s_PSSM_r2_minus1_V + s_AA_freq_global_F + s_PSSM_r2_3_R + s_PSSM_r1_0_Q + s_PSSM_r1_minus1_H + s_PSSM_central_1_I + 6 * 1.3)) AS t_PSSM_central_1_I
  FROM sums
), f AS (
  SELECT protein_id, res_i, res_j, computed_at,
         CASE WHEN hi_PSSM_r2_minus1_V = lo_PSSM_r2_minus1_V THEN 0.5 ELSE greatest(0.0, least(1.0, (PSSM_r2_minus1_V - lo_PSSM_r2_minus1_V) / (hi_PSSM_r2_minus1_V - lo_PSSM_r2_minus1_V))) END AS x_PSSM_r2_minus1_V,
         CASE WHEN hi_AA_freq_global_F = lo_AA_freq_global_F THEN 0.5 ELSE greatest(0.0, least(1.0, (AA_freq_global_F - lo_AA_freq_global_F) / (hi_AA_freq_global_F - lo_AA_freq_global_F))) END AS x_AA_freq_global_F,
         CASE WHEN hi_PSSM_r2_3_R = lo_PSSM_r2_3_R THEN 0.5 ELSE greatest(0.0, least(1.0, (PSSM_r2_3_R - lo_PSSM_r2_3_R) / (hi_PSSM_r2_3_R - lo_PSSM_r2_3_R))) END AS x_PSSM_r2_3_R,
         CASE WHEN hi_PSSM_r1_0_Q = lo_PSSM_r1_0_Q THEN 0.5 ELSE greatest(0.0, least(1.0, (PSSM_r1_0_Q - lo_PSSM_r1_0_Q) / (hi_PSSM_r1_0_Q - lo_PSSM_r1_0_Q))) END AS x_PSSM_r1_0_Q,
         CASE WHEN hi_PSSM_r1_minus1_H = lo_PSSM_r1_minus1_H THEN 0.5 ELSE greatest(0.0, least(1.0, (PSSM_r1_minus1_H - lo_PSSM_r1_minus1_H) / (hi_PSSM_r1_minus1_H - lo_PSSM_r1_minus1_H))) END AS x_PSSM_r1_minus1_H,
         CASE WHEN hi_PSSM_central_1_I = lo_PSSM_central_1_I THEN 0.5 ELSE greatest(0.0, least(1.0, (PSSM_central_1_I - lo_PSSM_central_1_I) / (hi_PSSM_central_1_I - lo_PSSM_central_1_I))) END AS x_PSSM_central_1_I
  FROM pair_score, r
  WHERE PSSM_r2_minus1_V IS NOT NULL AND AA_freq_global_F IS NOT NULL
    AND NOT isnan(AA_freq_global_F) AND PSSM_r2_3_R IS NOT NULL AND PSSM_r1_0_Q IS NOT NULL
    AND PSSM_r1_minus1_H IS NOT NULL AND PSSM_central_1_I IS NOT NULL
), a AS (
  SELECT f.*, p0.lp + x_PSSM_r2_minus1_V * p0.t_PSSM_r2_minus1_V + x_AA_freq_global_F * p0.t_AA_freq_global_F + x_PSSM_r2_3_R * p0.t_PSSM_r2_3_R + x_PSSM_r1_0_Q * p0.t_PSSM_r1_0_Q + x_PSSM_r1_minus1_H * p0.t_PSSM_r1_minus1_H + x_PSSM_central_1_I * p0.t_PSSM_central_1_I AS a0,
         p1.lp + x_PSSM_r2_minus1_V * p1.t_PSSM_r2_minus1_V + x_AA_freq_global_F * p1.t_AA_freq_global_F + x_PSSM_r2_3_R * p1.t_PSSM_r2_3_R + x_PSSM_r1_0_Q * p1.t_PSSM_r1_0_Q + x_PSSM_r1_minus1_H * p1.t_PSSM_r1_minus1_H + x_PSSM_central_1_I * p1.t_PSSM_central_1_I AS a1
  FROM f, (SELECT * FROM p WHERE Class = 0) p0, (SELECT * FROM p WHERE Class = 1) p1
)
SELECT protein_id, res_i, res_j, computed_at, 1.0 / (1.0 + exp(a0 - a1)) AS prob_contact,
       CASE WHEN a1 > a0 THEN 1 ELSE 0 END AS prediction
FROM a
"""


def naive_bayes_fit_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes parameters per raw target value of the feed (smoothing 1.0)."""
    feed = read_table(spark, data_dir, "pair_score")
    rows = feed.where(F.col(SCORE_TARGET).isNotNull() & all_usable(feed, SCORE_FEATURES))
    model = fit_scaled_naive_bayes(rows, SCORE_TARGET, SCORE_FEATURES, NB_SMOOTHING_MULTICLASS)
    return model.params(spark, "target_value")


NAIVE_BAYES_FIT_MULTICLASS_SQL = """
WITH v AS (
  SELECT * FROM pair_score
  WHERE PSSM_central_1_I IS NOT NULL AND PSSM_r2_minus1_V IS NOT NULL AND AA_freq_global_F IS NOT NULL
    AND NOT isnan(AA_freq_global_F) AND PSSM_r2_3_R IS NOT NULL AND PSSM_r1_0_Q IS NOT NULL
    AND PSSM_r1_minus1_H IS NOT NULL
), r AS (SELECT min(COLUMNS('^PSSM_r|^AA')) AS "lo_\\0", max(COLUMNS('^PSSM_r|^AA')) AS "hi_\\0" FROM v),
s AS (
  UNPIVOT (
    SELECT PSSM_central_1_I AS target_value,
           sum(CASE WHEN hi_PSSM_r2_minus1_V = lo_PSSM_r2_minus1_V THEN 0.5 ELSE (PSSM_r2_minus1_V - lo_PSSM_r2_minus1_V) / (hi_PSSM_r2_minus1_V - lo_PSSM_r2_minus1_V) END) AS PSSM_r2_minus1_V,
           sum(CASE WHEN hi_AA_freq_global_F = lo_AA_freq_global_F THEN 0.5 ELSE (AA_freq_global_F - lo_AA_freq_global_F) / (hi_AA_freq_global_F - lo_AA_freq_global_F) END) AS AA_freq_global_F,
           sum(CASE WHEN hi_PSSM_r2_3_R = lo_PSSM_r2_3_R THEN 0.5 ELSE (PSSM_r2_3_R - lo_PSSM_r2_3_R) / (hi_PSSM_r2_3_R - lo_PSSM_r2_3_R) END) AS PSSM_r2_3_R,
           sum(CASE WHEN hi_PSSM_r1_0_Q = lo_PSSM_r1_0_Q THEN 0.5 ELSE (PSSM_r1_0_Q - lo_PSSM_r1_0_Q) / (hi_PSSM_r1_0_Q - lo_PSSM_r1_0_Q) END) AS PSSM_r1_0_Q,
           sum(CASE WHEN hi_PSSM_r1_minus1_H = lo_PSSM_r1_minus1_H THEN 0.5 ELSE (PSSM_r1_minus1_H - lo_PSSM_r1_minus1_H) / (hi_PSSM_r1_minus1_H - lo_PSSM_r1_minus1_H) END) AS PSSM_r1_minus1_H
    FROM v, r GROUP BY PSSM_central_1_I
  ) ON COLUMNS(* EXCLUDE (target_value)) INTO NAME term VALUE s
), n AS (SELECT PSSM_central_1_I AS target_value, count(*) AS nk FROM v GROUP BY PSSM_central_1_I)
SELECT target_value, 'log_prior' AS term,
       ln((nk + 1.0) / ((SELECT count(*) FROM v) + (SELECT count(*) FROM n) * 1.0)) AS value
FROM n
UNION ALL
SELECT target_value, term, ln((s + 1.0) / (sum(s) OVER (PARTITION BY target_value) + 5 * 1.0)) AS value
FROM s
"""


def contact_logistic(spark: SparkSession, data_dir: str):
    return logistic.fit_logistic(fit_rows(spark, data_dir), CLASS, FEATURES)


def logistic_fit_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the preset elastic-net logistic model of Class, on the raw feature scale; the model is kept as ``contact-logistic``."""
    model = contact_logistic(spark, data_dir)
    keep_model(spark, model, "contact-logistic")
    return logistic.weights(spark, model, FEATURES)


def logistic_objective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalized mean log loss per iteration of the preset logistic fit."""
    return logistic.objective_history(spark, contact_logistic(spark, data_dir))


def logistic_predict_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact probability and predicted class of each scorable feed pair (logistic)."""
    model = contact_logistic(spark, data_dir)
    scored = feed_rows(spark, data_dir).select(
        *PAIR_KEY, "computed_at", logistic.probability(model, FEATURES).alias("probability")
    )
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def contact_forest(spark: SparkSession, data_dir: str):
    return forest.fit_forest(fit_rows(spark, data_dir), CLASS, FEATURES)


def forest_fit_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and node count of each tree of the preset contact forest, which is kept as ``contact-forest``."""
    model = contact_forest(spark, data_dir)
    keep_model(spark, model, "contact-forest")
    log.info("forest shape: %s", forest.shape(model))
    return forest.describe_trees(spark, model)


def forest_predict_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact probability and predicted class of each scorable feed pair (random forest)."""
    model = contact_forest(spark, data_dir)
    scored = model.transform(feed_rows(spark, data_dir).select(*PAIR_KEY, "computed_at", *FEATURES))
    probability = forest.probability_of_class_1()
    return scored.select(
        *PAIR_KEY, "computed_at", probability.alias("prob_contact"), (probability > 0.5).cast("int").alias("prediction")
    )
