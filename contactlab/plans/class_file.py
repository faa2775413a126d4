"""Queries over the class file (``pair_class``): profiles, samples, examples.

The class file holds six features, the binary ``Class`` and the pair's
location.  Profiles are single-pass aggregates; samplers draw once per row
in the scan; per-chain and per-family views aggregate pairs before any join.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactlab.columns import CLASS, CLASS_FILE_COLUMNS, DEFAULT_SEED, FEATURES, PAIR_KEY, TRAIN_FRACTION
from contactlab.operators import profile
from contactlab.operators.features import assemble_examples, fit_ranges
from contactlab.operators.sampling import bernoulli_sample, random_split, undersample
from contactlab.operators.sketches import approx_quantiles
from contactlab.reporting import report_counts, report_left_out
from contactlab.runtime import fresh_path
from contactlab.sources.csv_files import write_headerless_csv
from contactlab.sources.tables import TABLES, read_table

log = logging.getLogger(__name__)


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_class")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each input table, repeats and all-NULL rows included."""
    counts = [
        profile.row_count(read_table(spark, data_dir, t)).select(F.lit(t).alias("table_name"), "n_rows") for t in TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


TABLE_ROW_COUNTS_SQL = """
SELECT 'pair_wide' AS table_name, count(*) AS n_rows FROM pair_wide
UNION ALL SELECT 'pair_class', count(*) FROM pair_class
UNION ALL SELECT 'pair_score', count(*) FROM pair_score
UNION ALL SELECT 'proteins', count(*) FROM proteins
UNION ALL SELECT 'model_outputs', count(*) FROM model_outputs
"""


def filter_contacts(spark: SparkSession, data_dir: str, value: int = 1) -> DataFrame:
    """Rows whose class equals ``value`` (the contacts); NULL never matches."""
    return _pairs(spark, data_dir).where(F.col(CLASS) == F.lit(value))


FILTER_CONTACTS_SQL = "SELECT * FROM pair_class WHERE Class = 1"


def preview_class_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows in a fixed order, ranked 1..n.

    Order: pair location, then the seven class-file columns, ascending with
    NULL first and NaN after every number.  ``orderBy().limit()`` runs as a
    per-task top-n followed by a merge of n rows per task.
    """
    df = _pairs(spark, data_dir)
    order = [F.col(c).asc_nulls_first() for c in PAIR_KEY + CLASS_FILE_COLUMNS]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


PREVIEW_CLASS_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY protein_id, res_i, res_j, PSSM_r2_minus1_V NULLS FIRST,
         AA_freq_global_F NULLS FIRST, PSSM_r2_3_R NULLS FIRST, PSSM_r1_0_Q NULLS FIRST,
         PSSM_r1_minus1_H NULLS FIRST, PSSM_central_1_I NULLS FIRST, Class NULLS FIRST) AS INTEGER) AS rank,
       *
FROM pair_class
ORDER BY rank
LIMIT 20
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class value, NULL as a group of its own."""
    return profile.value_distribution(_pairs(spark, data_dir), CLASS, "class_value")


CLASS_DISTRIBUTION_SQL = "SELECT Class AS class_value, count(*) AS n_rows FROM pair_class GROUP BY Class"


def class_share(spark: SparkSession, data_dir: str, value: int = 1) -> DataFrame:
    """All rows, rows of class ``value`` and their share, the fraction that undersampling at the contact share keeps."""
    return profile.value_share(_pairs(spark, data_dir), CLASS, value)


CLASS_SHARE_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE Class = 1) AS n_value,
       CAST(n_value AS DOUBLE) / NULLIF(n_rows, 0) AS share
FROM pair_class
"""


def null_counts_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in every column of the class file, in one pass."""
    return profile.null_counts(_pairs(spark, data_dir))


NULL_COUNTS_CLASS_SQL = """
WITH s AS (SELECT CAST(COLUMNS(*) IS NULL AS INTEGER) FROM pair_class),
u AS (
  SELECT name AS column_name, sum(v) AS n_null
  FROM (UNPIVOT s ON COLUMNS(*) INTO NAME name VALUE v)
  GROUP BY name
)
SELECT CAST(c.column_index - 1 AS INTEGER) AS position, c.column_name,
       CAST(coalesce(u.n_null, 0) AS BIGINT) AS n_null
FROM duckdb_columns() c LEFT JOIN u USING (column_name)
WHERE c.table_name = 'pair_class'
"""


def distinct_counts_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values in every column, NULL counting as one value."""
    return profile.distinct_counts(_pairs(spark, data_dir)).select("column_name", "n_distinct")


DISTINCT_COUNTS_CLASS_SQL = """
WITH s AS (
  SELECT count(DISTINCT COLUMNS(*)) + CAST(bool_or(COLUMNS(*) IS NULL) AS INTEGER) FROM pair_class
),
u AS (UNPIVOT s ON COLUMNS(*) INTO NAME name VALUE v)
SELECT c.column_name, CAST(coalesce(u.v, 0) AS BIGINT) AS n_distinct
FROM duckdb_columns() c LEFT JOIN u ON u.name = c.column_name
WHERE c.table_name = 'pair_class'
"""


def summary_stats_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of the seven columns."""
    return profile.summary_stats(_pairs(spark, data_dir), CLASS_FILE_COLUMNS)


SUMMARY_STATS_CLASS_SQL = """
WITH u AS (
  UNPIVOT (SELECT PSSM_r2_minus1_V, AA_freq_global_F, PSSM_r2_3_R, PSSM_r1_0_Q, PSSM_r1_minus1_H,
                  PSSM_central_1_I, Class FROM pair_class)
  ON COLUMNS(*)::DOUBLE INTO NAME column_name VALUE x
)
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
FROM u GROUP BY column_name
"""


def class_balance_by_protein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and contact share per chain.

    A grouped aggregate with map-side partial aggregation: a chain holding a
    tenth of all rows leaves one partial row per task, so it does not skew.
    """
    df = _pairs(spark, data_dir)
    agg = df.groupBy("protein_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(CLASS) == 1).alias("n_contact"),
        F.count_if(F.col(CLASS) == 0).alias("n_none"),
        F.count_if(F.col(CLASS).isNull()).alias("n_unknown"),
    )
    return agg.withColumn(
        "contact_share",
        F.try_divide(F.col("n_contact").cast("double"), (F.col("n_contact") + F.col("n_none")).cast("double")),
    )


CLASS_BALANCE_BY_PROTEIN_SQL = """
SELECT protein_id, count(*) AS n_rows,
       count(*) FILTER (WHERE Class = 1) AS n_contact,
       count(*) FILTER (WHERE Class = 0) AS n_none,
       count(*) FILTER (WHERE Class IS NULL) AS n_unknown,
       CAST(n_contact AS DOUBLE) / NULLIF(n_contact + n_none, 0) AS contact_share
FROM pair_class GROUP BY protein_id
"""


def contact_share_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact share of pairs per fold family.

    Pairs are first reduced to one row per chain (partial aggregation, so the
    long chain costs nothing extra); only then are chains joined to their
    family, so the join sees one row per chain on each side.  Chains missing
    from ``proteins`` fall into the NULL family.
    """
    per_chain = _pairs(spark, data_dir).groupBy("protein_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(CLASS) == 1).alias("n_contact"),
        F.count_if(F.col(CLASS).isin(0, 1)).alias("n_known"),
    )
    families = read_table(spark, data_dir, "proteins").select("protein_id", "family")
    joined = per_chain.join(families, "protein_id", "left")
    agg = joined.groupBy("family").agg(
        F.count(F.lit(1)).alias("n_proteins"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_contact").cast("bigint").alias("n_contact"),
        F.sum("n_known").alias("n_known"),
    )
    return agg.select(
        "family",
        "n_proteins",
        "n_rows",
        "n_contact",
        F.try_divide(F.col("n_contact").cast("double"), F.col("n_known").cast("double")).alias("contact_share"),
    )


CONTACT_SHARE_BY_FAMILY_SQL = """
SELECT p.family, count(DISTINCT c.protein_id) AS n_proteins, count(*) AS n_rows,
       count(*) FILTER (WHERE c.Class = 1) AS n_contact,
       CAST(n_contact AS DOUBLE) / NULLIF(count(*) FILTER (WHERE c.Class IN (0, 1)), 0) AS contact_share
FROM pair_class c LEFT JOIN proteins p USING (protein_id)
GROUP BY p.family
"""


def bernoulli_sample_class(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each row, each copy of a repeat separately, kept with probability ``fraction``."""
    return bernoulli_sample(_pairs(spark, data_dir), fraction, seed)


def _undersample(spark: SparkSession, data_dir: str, ratio: str, seed: int) -> DataFrame:
    result = undersample(_pairs(spark, data_dir), CLASS, 1, 0, ratio, seed)
    log.info("undersample %s: fraction %.6f, class counts before %s", ratio, result.fraction, result.counts_before)
    report_counts(result.rows, CLASS, f"undersample {ratio}: class counts after")
    return result.rows


def undersample_share(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep all contacts; keep non-contacts at the contact share of all rows."""
    return _undersample(spark, data_dir, "share", seed)


def undersample_balanced(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep all contacts; keep non-contacts at min(1, n1/n0), about as many as contacts."""
    return _undersample(spark, data_dir, "balanced", seed)


def train_test_split_class(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every row exactly once, tagged 'train' (80%) or 'test' (20%) by a seeded draw."""
    return random_split(_pairs(spark, data_dir), [TRAIN_FRACTION, 1 - TRAIN_FRACTION], seed)


def assemble_class_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled examples: Class and the six features as a double array, per valid row."""
    ex = assemble_examples(_pairs(spark, data_dir), FEATURES, CLASS, "label", PAIR_KEY)
    report_left_out(ex.flagged, F.col("_valid"), "class examples")
    return ex.rows


ASSEMBLE_CLASS_EXAMPLES_SQL = """
SELECT Class AS label,
       [CAST(PSSM_r2_minus1_V AS DOUBLE), AA_freq_global_F, CAST(PSSM_r2_3_R AS DOUBLE),
        CAST(PSSM_r1_0_Q AS DOUBLE), CAST(PSSM_r1_minus1_H AS DOUBLE),
        CAST(PSSM_central_1_I AS DOUBLE)] AS features,
       protein_id, res_i, res_j
FROM pair_class
WHERE Class IS NOT NULL AND PSSM_r2_minus1_V IS NOT NULL AND AA_freq_global_F IS NOT NULL
  AND NOT isnan(AA_freq_global_F) AND PSSM_r2_3_R IS NOT NULL AND PSSM_r1_0_Q IS NOT NULL
  AND PSSM_r1_minus1_H IS NOT NULL AND PSSM_central_1_I IS NOT NULL
"""


def minmax_scale_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows with the six features rescaled to [0, 1] by their learned range."""
    ex = assemble_examples(_pairs(spark, data_dir), FEATURES, None, "label", PAIR_KEY + [CLASS])
    valid = ex.flagged.where("_valid")
    report_left_out(ex.flagged, F.col("_valid"), "min-max scaling")
    ranges = fit_ranges(valid, FEATURES)
    log.info("learned ranges: %s", list(zip(ranges.features, ranges.minimum, ranges.maximum)))
    return valid.select(*PAIR_KEY, CLASS, F.array(*ranges.scaled(clip=True)).alias("scaled"))


MINMAX_SCALE_CLASS_SQL = """
WITH v AS (
  SELECT * FROM pair_class
  WHERE PSSM_r2_minus1_V IS NOT NULL AND AA_freq_global_F IS NOT NULL
    AND NOT isnan(AA_freq_global_F) AND PSSM_r2_3_R IS NOT NULL AND PSSM_r1_0_Q IS NOT NULL
    AND PSSM_r1_minus1_H IS NOT NULL AND PSSM_central_1_I IS NOT NULL
), r AS (SELECT min(COLUMNS('^PSSM|^AA')) AS "lo_\\0", max(COLUMNS('^PSSM|^AA')) AS "hi_\\0" FROM v)
SELECT protein_id, res_i, res_j, Class,
  [CASE WHEN hi_PSSM_r2_minus1_V = lo_PSSM_r2_minus1_V THEN 0.5 ELSE (PSSM_r2_minus1_V - lo_PSSM_r2_minus1_V) / (hi_PSSM_r2_minus1_V - lo_PSSM_r2_minus1_V) END,
   CASE WHEN hi_AA_freq_global_F = lo_AA_freq_global_F THEN 0.5 ELSE (AA_freq_global_F - lo_AA_freq_global_F) / (hi_AA_freq_global_F - lo_AA_freq_global_F) END,
   CASE WHEN hi_PSSM_r2_3_R = lo_PSSM_r2_3_R THEN 0.5 ELSE (PSSM_r2_3_R - lo_PSSM_r2_3_R) / (hi_PSSM_r2_3_R - lo_PSSM_r2_3_R) END,
   CASE WHEN hi_PSSM_r1_0_Q = lo_PSSM_r1_0_Q THEN 0.5 ELSE (PSSM_r1_0_Q - lo_PSSM_r1_0_Q) / (hi_PSSM_r1_0_Q - lo_PSSM_r1_0_Q) END,
   CASE WHEN hi_PSSM_r1_minus1_H = lo_PSSM_r1_minus1_H THEN 0.5 ELSE (PSSM_r1_minus1_H - lo_PSSM_r1_minus1_H) / (hi_PSSM_r1_minus1_H - lo_PSSM_r1_minus1_H) END,
   CASE WHEN hi_PSSM_central_1_I = lo_PSSM_central_1_I THEN 0.5 ELSE (PSSM_central_1_I - lo_PSSM_central_1_I) / (hi_PSSM_central_1_I - lo_PSSM_central_1_I) END] AS scaled
FROM v, r
"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1%, 25%, 50%, 75% and 99% quantiles of each feature, in one pass."""
    return approx_quantiles(_pairs(spark, data_dir), FEATURES, [0.01, 0.25, 0.5, 0.75, 0.99])


def union_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six shared features and pair location of both inputs, stacked by name."""
    cols = FEATURES + PAIR_KEY
    a = _pairs(spark, data_dir).select(F.lit("class").alias("source"), *cols)
    b = read_table(spark, data_dir, "pair_score").select(F.lit("score").alias("source"), *cols)
    return a.unionByName(b)


UNION_PAIR_FEATURES_SQL = """
SELECT 'class' AS source, PSSM_r2_minus1_V, AA_freq_global_F, PSSM_r2_3_R, PSSM_r1_0_Q,
       PSSM_r1_minus1_H, PSSM_central_1_I, protein_id, res_i, res_j FROM pair_class
UNION ALL
SELECT 'score', PSSM_r2_minus1_V, AA_freq_global_F, PSSM_r2_3_R, PSSM_r1_0_Q,
       PSSM_r1_minus1_H, PSSM_central_1_I, protein_id, res_i, res_j FROM pair_score
"""


def write_class_file(pairs: DataFrame, path: str, n_files: int = 1) -> DataFrame:
    """Write all rows as a headerless CSV folder of ``n_files`` files and read it back."""
    write_headerless_csv(pairs, path, n_files)
    return pairs.sparkSession.read.schema(pairs.schema).option("header", "false").option("nanValue", "NaN").csv(path)


def write_class_csv(spark: SparkSession, data_dir: str, n_files: int = 1) -> DataFrame:
    """The class file written to a new folder under the work root, read back."""
    return write_class_file(_pairs(spark, data_dir), fresh_path(spark, "class-csv"), n_files)


WRITE_CLASS_CSV_SQL = "SELECT * FROM pair_class"
