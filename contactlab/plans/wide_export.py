"""Queries over the 632-column wide feature export (``pair_wide``).

Columns are addressed by zero-based position.  Profiles over all columns run
as one pass each: exact counts through the value histogram, estimates through
per-column sketches in one aggregate.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlab.columns import CLASS_FILE_COLUMNS, FEATURES, FOREST_MAX_CATEGORIES, WIDE_POSITIONS
from contactlab.operators import profile
from contactlab.operators.correlation import correlations_with
from contactlab.operators.features import zero_first_codes
from contactlab.operators.sketches import approx_distinct
from contactlab.runtime import fresh_path
from contactlab.sources.csv_files import select_by_position, write_headerless_csv
from contactlab.sources.tables import read_table

log = logging.getLogger(__name__)


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_wide")


def null_counts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in each of the wide columns, in one pass."""
    return profile.null_counts(_wide(spark, data_dir))


NULL_COUNTS_WIDE_SQL = """
WITH s AS (SELECT CAST(COLUMNS(*) IS NULL AS INTEGER) FROM pair_wide),
u AS (
  SELECT name AS column_name, sum(v) AS n_null
  FROM (UNPIVOT s ON COLUMNS(*) INTO NAME name VALUE v)
  GROUP BY name
)
SELECT CAST(c.column_index - 1 AS INTEGER) AS position, c.column_name,
       CAST(coalesce(u.n_null, 0) AS BIGINT) AS n_null
FROM duckdb_columns() c LEFT JOIN u USING (column_name)
WHERE c.table_name = 'pair_wide'
"""


def distinct_counts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values of each wide column, NULL counting as one value."""
    return profile.distinct_counts(_wide(spark, data_dir))


DISTINCT_COUNTS_WIDE_SQL = """
WITH s AS (
  SELECT count(DISTINCT COLUMNS(*)) + CAST(bool_or(COLUMNS(*) IS NULL) AS INTEGER) FROM pair_wide
),
u AS (UNPIVOT s ON COLUMNS(*) INTO NAME name VALUE v)
SELECT CAST(c.column_index - 1 AS INTEGER) AS position, c.column_name,
       CAST(coalesce(u.v, 0) AS BIGINT) AS n_distinct
FROM duckdb_columns() c LEFT JOIN u ON u.name = c.column_name
WHERE c.table_name = 'pair_wide'
"""


def column_profile_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, distinct values, minimum, maximum and mean of every wide column, in one pass."""
    return profile.column_profile(_wide(spark, data_dir))


# Means of values given to two decimals often sit exactly halfway between two
# six-decimal roundings, so they are compared within a tolerance, not rounded.
COLUMN_PROFILE_WIDE_SQL = """
WITH u AS (
  UNPIVOT (SELECT {'v': CAST(COLUMNS(*) AS DOUBLE)} FROM pair_wide) ON COLUMNS(*) INTO NAME column_name VALUE s
)
SELECT CAST(c.column_index - 1 AS INTEGER) AS position, u.column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE s.v IS NULL) AS n_null,
       count(DISTINCT s.v) + CAST(bool_or(s.v IS NULL) AS INTEGER) AS n_distinct,
       min(s.v) AS min_value, max(s.v) AS max_value, avg(s.v) AS mean_value
FROM u JOIN duckdb_columns() c ON c.table_name = 'pair_wide' AND c.column_name = u.column_name
GROUP BY ALL
"""


def approx_distinct_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-NULL values of every wide column, one sketch per column."""
    df = _wide(spark, data_dir)
    return approx_distinct(df, df.columns)


def index_wide_categorical(spark: SparkSession, data_dir: str, max_categories: int = FOREST_MAX_CATEGORIES) -> DataFrame:
    """Category codes of the features with at most ``max_categories`` distinct values.

    Features are all columns but the last (the class).  NULL is ignored; the
    value 0 gets code 0 and the other values the next codes in ascending
    order.  Distinct values come from the value histogram, so the table is
    scanned once; the coding window partitions by feature.
    """
    df = _wide(spark, data_dir)
    names = df.columns[:-1]
    hist = profile.value_histogram(df, names).where(~F.col("is_null"))
    values = hist.select("position", F.coalesce(F.col("vd"), F.col("vl").cast("double")).alias("value"))
    few = values.groupBy("position").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") <= max_categories)
    coded = zero_first_codes(values.join(few, "position", "left_semi"), ["position"], "value")
    columns = profile.column_list(spark, names)
    return coded.join(F.broadcast(columns), "position").select("position", "column_name", "value", "code")


INDEX_WIDE_CATEGORICAL_SQL = """
WITH u AS (
  UNPIVOT (SELECT CAST(COLUMNS(* EXCLUDE ("class")) AS DOUBLE) FROM pair_wide)
  ON COLUMNS(*) INTO NAME column_name VALUE value
), d AS (SELECT DISTINCT column_name, value FROM u),
k AS (SELECT column_name FROM d GROUP BY column_name HAVING count(*) <= 6)
SELECT CAST(c.column_index - 1 AS INTEGER) AS position, d.column_name, d.value,
       CAST(row_number() OVER (PARTITION BY d.column_name ORDER BY d.value <> 0, d.value) - 1 AS INTEGER) AS code
FROM d JOIN k USING (column_name)
JOIN duckdb_columns() c ON c.table_name = 'pair_wide' AND c.column_name = d.column_name
"""


def extract_by_position(wide: DataFrame, positions: dict[str, int], path: str, n_files: int | None = 1) -> DataFrame:
    """Cut columns out by position, write a headerless CSV folder, read it back.

    The scan and projection stay parallel.  ``n_files=1`` gathers the write
    into one file (one writer task); ``None`` writes one file per input
    split, which keeps the write parallel on large exports.  An existing
    folder is never overwritten.
    """
    narrow = select_by_position(wide, positions)
    log.info("extract schema: %s", narrow.schema.simpleString())
    write_headerless_csv(narrow, path, n_files)
    return wide.sparkSession.read.schema(narrow.schema).option("header", "false").option("nanValue", "NaN").csv(path)


def extract_class_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven class-job columns of the wide export, written as one CSV file and read back."""
    positions = {c: WIDE_POSITIONS[c] for c in CLASS_FILE_COLUMNS}
    return extract_by_position(_wide(spark, data_dir), positions, fresh_path(spark, "class-extract"))


def extract_score_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six score-job columns (no class), written as one CSV file and read back."""
    positions = {c: WIDE_POSITIONS[c] for c in FEATURES}
    return extract_by_position(_wide(spark, data_dir), positions, fresh_path(spark, "score-extract"))


EXTRACT_CLASS_COLUMNS_SQL = """
SELECT "PSSM_r2_minus1_V", "AA_freq_global_F", "PSSM_r2_3_R", "PSSM_r1_0_Q",
       "PSSM_r1_minus1_H", "PSSM_central_1_I", "class" AS "Class"
FROM pair_wide
"""

EXTRACT_SCORE_COLUMNS_SQL = """
SELECT "PSSM_r2_minus1_V", "AA_freq_global_F", "PSSM_r2_3_R", "PSSM_r1_0_Q",
       "PSSM_r1_minus1_H", "PSSM_central_1_I"
FROM pair_wide
"""


def rank_wide_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All features of the wide export by the strength of their correlation with the class, its last column."""
    wide = _wide(spark, data_dir)
    *features, target = wide.columns
    return correlations_with(wide.where(F.col(target).isin(0, 1)), target, features)


#: Without the rank, which rounding may swap between equally strong features.
WIDE_CORRELATIONS_SQL = """
WITH cells AS (
  UNPIVOT (SELECT class AS y, CAST(COLUMNS(* EXCLUDE (class)) AS DOUBLE) FROM pair_wide WHERE class IN (0, 1))
  ON COLUMNS(* EXCLUDE (y)) INTO NAME column_name VALUE x
), found AS (
  SELECT column_name, count(*) AS n_used,
         CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
  FROM cells WHERE isfinite(x) GROUP BY column_name
)
SELECT CAST(c.column_index - 1 AS INTEGER) AS position, c.column_name, coalesce(n_used, 0) AS n_used, correlation
FROM duckdb_columns() c LEFT JOIN found USING (column_name)
WHERE c.table_name = 'pair_wide' AND c.column_name <> 'class'
"""
