"""Evaluation of earlier model runs from the ``model_outputs`` table.

Each query groups the scored rows by run (and month or band where asked) in
one pass; the ROC queries use the two-level exact running sums of
``operators.metrics`` so that no run is ever funnelled through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlab.functions.calendar import utc_month
from contactlab.operators import metrics
from contactlab.sources.tables import read_table


def _outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_outputs")


def _contact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the binary (contact) runs."""
    return _outputs(spark, data_dir).where(F.col("task") == "contact").select("run_id", "label", "score")


def accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each run's rows whose prediction equals the label."""
    df = _outputs(spark, data_dir).select("run_id", "label", "prediction")
    return metrics.accuracy_by(df, ["run_id"]).select("run_id", "n_scored", "n_correct", "accuracy")


ACCURACY_BY_RUN_SQL = """
SELECT run_id,
       count(*) FILTER (WHERE label IS NOT NULL AND prediction IS NOT NULL) AS n_scored,
       count(*) FILTER (WHERE label IS NOT NULL AND prediction IS NOT NULL
                          AND prediction = CAST(label AS DOUBLE)) AS n_correct,
       CAST(n_correct AS DOUBLE) / NULLIF(n_scored, 0) AS accuracy
FROM model_outputs
GROUP BY run_id
"""


def test_error_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One minus each run's accuracy; 0 for a run that predicts every row right."""
    df = _outputs(spark, data_dir).select("run_id", "label", "prediction")
    return metrics.test_error_by(df, ["run_id"])


TEST_ERROR_BY_RUN_SQL = """
SELECT run_id,
       count(*) FILTER (WHERE label IS NOT NULL AND prediction IS NOT NULL) AS n_scored,
       1.0 - CAST(count(*) FILTER (WHERE label IS NOT NULL AND prediction IS NOT NULL
                                     AND prediction = CAST(label AS DOUBLE)) AS DOUBLE)
             / NULLIF(n_scored, 0) AS test_error
FROM model_outputs
GROUP BY run_id
"""


def confusion_counts_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per run, true label and predicted class that occur together."""
    df = _outputs(spark, data_dir).select("run_id", "label", "prediction")
    return metrics.confusion_counts(df, ["run_id"])


CONFUSION_COUNTS_BY_RUN_SQL = """
SELECT run_id, label, CAST(prediction AS INTEGER) AS predicted, count(*) AS n_rows
FROM model_outputs
WHERE label IS NOT NULL AND prediction IS NOT NULL
GROUP BY ALL
"""


def band_recall_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall and precision of each band per band-model run."""
    df = _outputs(spark, data_dir).where(F.col("task") == "band").select("run_id", "label", "prediction")
    return metrics.recall_precision(df, ["run_id"]).select(
        "run_id", "band", "n_label", "n_predicted", "n_correct", "recall", "precision"
    )


BAND_RECALL_BY_RUN_SQL = """
WITH scored AS (
  SELECT run_id, label, CAST(prediction AS INTEGER) AS predicted
  FROM model_outputs
  WHERE task = 'band' AND label IS NOT NULL AND prediction IS NOT NULL
), l AS (
  SELECT run_id, label AS band, count(*) AS n_label,
         count(*) FILTER (WHERE predicted = label) AS n_correct
  FROM scored GROUP BY ALL
), p AS (
  SELECT run_id, predicted AS band, count(*) AS n_predicted FROM scored GROUP BY ALL
)
SELECT coalesce(l.run_id, p.run_id) AS run_id, coalesce(l.band, p.band) AS band,
       coalesce(n_label, 0) AS n_label, coalesce(n_predicted, 0) AS n_predicted,
       coalesce(n_correct, 0) AS n_correct,
       CAST(coalesce(n_correct, 0) AS DOUBLE) / NULLIF(coalesce(n_label, 0), 0) AS recall,
       CAST(coalesce(n_correct, 0) AS DOUBLE) / NULLIF(coalesce(n_predicted, 0), 0) AS precision
FROM l FULL OUTER JOIN p ON l.run_id = p.run_id AND l.band = p.band
"""


def accuracy_by_run_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per run and UTC calendar month of scoring, to watch for drift."""
    df = _outputs(spark, data_dir).select("run_id", utc_month(F.col("scored_at")).alias("month"), "label", "prediction")
    return metrics.accuracy_by(df, ["run_id", "month"]).select("run_id", "month", "n_scored", "n_correct", "accuracy")


ACCURACY_BY_RUN_MONTH_SQL = """
SELECT run_id,
       CAST(date_trunc('month', timezone('UTC', scored_at)) AS DATE) AS month,
       count(*) FILTER (WHERE label IS NOT NULL AND prediction IS NOT NULL) AS n_scored,
       count(*) FILTER (WHERE label IS NOT NULL AND prediction IS NOT NULL
                          AND prediction = CAST(label AS DOUBLE)) AS n_correct,
       CAST(n_correct AS DOUBLE) / NULLIF(n_scored, 0) AS accuracy
FROM model_outputs
GROUP BY ALL
"""


def roc_curve_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve of each contact run at every distinct score."""
    return metrics.roc_curve(_contact_rows(spark, data_dir), ["run_id"])


ROC_CURVE_BY_RUN_SQL = """
WITH e AS (
  SELECT run_id, score, label FROM model_outputs
  WHERE task = 'contact' AND label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score)
), s AS (
  SELECT run_id, score,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM e GROUP BY ALL
), c AS (
  SELECT run_id, score,
         sum(pos) OVER (PARTITION BY run_id ORDER BY score DESC) AS tp,
         sum(neg) OVER (PARTITION BY run_id ORDER BY score DESC) AS fp,
         sum(pos) OVER (PARTITION BY run_id) AS p,
         sum(neg) OVER (PARTITION BY run_id) AS n
  FROM s
)
SELECT run_id, score AS threshold, fp / n AS fpr, tp / p AS tpr FROM c WHERE p > 0 AND n > 0
UNION ALL
SELECT DISTINCT run_id, CAST(NULL AS DOUBLE), 0.0, 0.0 FROM c WHERE p > 0 AND n > 0
"""


def roc_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of each contact run, ties counting half."""
    return metrics.roc_auc(_contact_rows(spark, data_dir), ["run_id"])


ROC_AUC_BY_RUN_SQL = """
WITH runs AS (SELECT DISTINCT run_id FROM model_outputs WHERE task = 'contact'),
e AS (
  SELECT run_id, score, label FROM model_outputs
  WHERE task = 'contact' AND label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score)
), s AS (
  SELECT run_id, score,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM e GROUP BY ALL
), c AS (
  SELECT run_id, pos, neg,
         coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY score
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM s
), a AS (
  SELECT run_id, sum(pos) AS n_pos, sum(neg) AS n_neg, sum(pos * (neg_below + neg / 2.0)) AS wins
  FROM c GROUP BY run_id
)
SELECT runs.run_id, coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN wins / (n_pos * n_neg) END AS auc
FROM runs LEFT JOIN a USING (run_id)
"""


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of each contact run from a bounded sketch of its scores, within 0.005 of the exact one."""
    return metrics.binned_auc(_contact_rows(spark, data_dir), ["run_id"])


def roc_auc_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of each contact run with its standard error and 95 % confidence interval."""
    return metrics.roc_auc_intervals(_contact_rows(spark, data_dir), ["run_id"])


ROC_AUC_INTERVALS_SQL = """
WITH runs AS (SELECT DISTINCT run_id FROM model_outputs WHERE task = 'contact'),
e AS (
  SELECT run_id, score, label FROM model_outputs
  WHERE task = 'contact' AND label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score)
), s AS (
  SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM e GROUP BY ALL
), c AS (
  SELECT *, sum(pos) OVER r AS p, sum(neg) OVER r AS n,
         sum(neg) OVER (r ORDER BY score) - neg / 2.0 AS neg_below, p - sum(pos) OVER (r ORDER BY score) + pos / 2.0 AS pos_above
  FROM s WINDOW r AS (PARTITION BY run_id)
), placed AS (
  SELECT e.run_id, e.label, CASE WHEN e.label = 1 THEN neg_below / nullif(n, 0) ELSE pos_above / nullif(p, 0) END AS placement
  FROM e JOIN c USING (run_id, score)
), a AS (
  SELECT run_id, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg,
         avg(placement) FILTER (WHERE label = 1) AS auc,
         sqrt(var_samp(placement) FILTER (WHERE label = 1) / n_pos + var_samp(placement) FILTER (WHERE label = 0) / n_neg) AS std_error
  FROM placed GROUP BY run_id
)
SELECT run_id, coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg, auc, std_error,
       auc - 1.96 * std_error AS ci_low, auc + 1.96 * std_error AS ci_high
FROM runs LEFT JOIN a USING (run_id)
"""
