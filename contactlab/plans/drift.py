"""Watching whether the score feed still looks like the rows the models were trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlab.columns import FEATURES
from contactlab.functions.calendar import utc_month
from contactlab.operators.drift import ks_distances
from contactlab.sources.tables import read_table


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each feature of the feed to the class file, per UTC month; rows without a time form the NULL month."""
    feed = read_table(spark, data_dir, "pair_score").select(utc_month(F.col("computed_at")).alias("month"), *FEATURES)
    return ks_distances(feed, read_table(spark, data_dir, "pair_class"), FEATURES, ["month"])


FEATURE_DRIFT_BY_MONTH_SQL = """
WITH own AS (
  SELECT month, column_name, CASE WHEN NOT isnan(value) THEN value END AS value
  FROM (SELECT CAST(date_trunc('month', timezone('UTC', computed_at)) AS DATE) AS month,
               CAST(COLUMNS('^PSSM|^AA') AS DOUBLE) FROM pair_score)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^PSSM|^AA')))
), ref AS (
  SELECT column_name, value
  FROM (SELECT CAST(COLUMNS('^PSSM|^AA') AS DOUBLE) FROM pair_class)
  UNPIVOT (value FOR column_name IN (COLUMNS('^PSSM|^AA')))
  WHERE NOT isnan(value)
), groups AS (
  SELECT month, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing FROM own GROUP BY ALL
), points AS (SELECT column_name, value FROM own WHERE value IS NOT NULL UNION SELECT column_name, value FROM ref),
own_counts AS (SELECT month, column_name, value, count(*) AS n FROM own GROUP BY ALL),
ref_counts AS (SELECT column_name, value, count(*) AS n FROM ref GROUP BY ALL),
shares AS (
  SELECT g.month, column_name,
         sum(o.n) OVER (w ORDER BY p.value) / sum(o.n) OVER w AS own_share,
         sum(r.n) OVER (w ORDER BY p.value) / sum(r.n) OVER w AS ref_share
  FROM groups g JOIN points p USING (column_name)
  LEFT JOIN own_counts o ON o.month IS NOT DISTINCT FROM g.month AND o.column_name = g.column_name AND o.value = p.value
  LEFT JOIN ref_counts r ON r.column_name = g.column_name AND r.value = p.value
  WINDOW w AS (PARTITION BY g.month, column_name)
), gaps AS (
  SELECT month, column_name, max(abs(coalesce(own_share, 0) - coalesce(ref_share, 0))) AS ks,
         count(own_share) > 0 AND count(ref_share) > 0 AS comparable
  FROM shares GROUP BY ALL
)
SELECT g.month, g.column_name, n_rows, n_missing, CASE WHEN comparable THEN ks END AS ks
FROM groups g LEFT JOIN gaps ON gaps.month IS NOT DISTINCT FROM g.month AND gaps.column_name = g.column_name
"""
