"""Queries over the score feed (``pair_score``): strata, derived labels, examples.

The score jobs predict ``PSSM_central_1_I`` (the target) from the other five
features.  Strata are target values; labels derived from the target are plain
column expressions evaluated in the scan's generated code.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlab.columns import (
    DEFAULT_SEED,
    PAIR_KEY,
    SAMPLED_FRACTION,
    SAMPLED_TARGETS,
    SCORE_FEATURES,
    SCORE_TARGET,
    WHOLE_KEPT_TARGETS,
)
from contactlab.functions.labels import band, binarize
from contactlab.functions.predicates import all_usable
from contactlab.operators import profile
from contactlab.operators.features import assemble_examples, fit_ranges, frequency_index
from contactlab.operators.sampling import SAMPLE_DRAW, fraction_of, with_draw
from contactlab.reporting import report_left_out
from contactlab.sources.tables import read_table

log = logging.getLogger(__name__)

# Labels beyond this many are not a class column; coding them would not fit a model.
MAX_CLASSES = 10_000


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_score")


def downsample_fractions() -> dict:
    """Fraction per target value: rare values whole, common values at 0.1."""
    fractions = {v: 1.0 for v in WHOLE_KEPT_TARGETS}
    fractions.update({v: SAMPLED_FRACTION for v in SAMPLED_TARGETS})
    return fractions


@dataclass
class Downsample:
    """Rows kept by stratified downsampling, with the draw that decided each."""

    flagged: DataFrame
    column: str

    @property
    def rows(self) -> DataFrame:
        return self.flagged.where("_kept").drop("_kept")

    def counts(self) -> DataFrame:
        """Per target value: rows before and after, from one pass."""
        return self.flagged.groupBy(F.col(self.column).alias("target_value")).agg(
            F.count(F.lit(1)).alias("n_before"), F.count_if("_kept").alias("n_after")
        )


def stratified_downsample(
    df: DataFrame, column: str = SCORE_TARGET, seed: int = DEFAULT_SEED, fractions: dict | None = None
) -> Downsample:
    """Keep each row with its target's fraction; unlisted values and NULL are dropped.

    One scan serves every stratum: the draw is compared with a CASE over the
    fraction map instead of filtering and unioning one branch per value.
    """
    fractions = fractions if fractions is not None else downsample_fractions()
    drawn = with_draw(df, SAMPLE_DRAW, seed, "sample")
    flagged = drawn.withColumn("_kept", F.col(SAMPLE_DRAW) < fraction_of(F.col(column), fractions, 0.0)).drop(SAMPLE_DRAW)
    return Downsample(flagged=flagged, column=column)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per target value, NULL as a group of its own."""
    return profile.value_distribution(_feed(spark, data_dir), SCORE_TARGET, "target_value")


SCORE_DISTRIBUTION_SQL = """
SELECT PSSM_central_1_I AS target_value, count(*) AS n_rows FROM pair_score GROUP BY PSSM_central_1_I
"""


def stratified_downsample_score(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seven rare target values kept whole, seventeen common ones sampled at 0.1, the rest dropped."""
    d = stratified_downsample(_feed(spark, data_dir), SCORE_TARGET, seed)
    counts = sorted((r.target_value is None, r.target_value, r.n_before, r.n_after) for r in d.counts().collect())
    log.info("target counts (value, before, after): %s", [c[1:] for c in counts])
    return d.rows


def _with_target(df: DataFrame, derived: Column, name: str) -> DataFrame:
    return df.select(*PAIR_KEY, "computed_at", F.col(SCORE_TARGET).alias("target"), derived.alias(name))


def binarize_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary label of the target: 0 at or below -5, otherwise (NULL included) 1."""
    return _with_target(_feed(spark, data_dir), binarize(F.col(SCORE_TARGET)), "label")


BINARIZE_SCORE_SQL = """
SELECT protein_id, res_i, res_j, computed_at, PSSM_central_1_I AS target,
       CASE WHEN PSSM_central_1_I <= -5 THEN 0 ELSE 1 END AS label
FROM pair_score
"""


def band_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six ordered bands of the target; NULL stays NULL."""
    return _with_target(_feed(spark, data_dir), band(F.col(SCORE_TARGET)), "band")


BAND_SCORE_SQL = """
SELECT protein_id, res_i, res_j, computed_at, PSSM_central_1_I AS target,
       CASE WHEN PSSM_central_1_I IS NULL THEN NULL
            WHEN PSSM_central_1_I < -10 THEN 0 WHEN PSSM_central_1_I < -6 THEN 1
            WHEN PSSM_central_1_I < -2 THEN 2 WHEN PSSM_central_1_I < 2 THEN 3
            WHEN PSSM_central_1_I < 6 THEN 4 ELSE 5 END AS band
FROM pair_score
"""


def index_score_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target values as text, coded 0..k-1 by falling frequency, ties in text order."""
    return frequency_index(_feed(spark, data_dir), SCORE_TARGET)


INDEX_SCORE_LABELS_SQL = """
SELECT label_text, n_rows,
       CAST(row_number() OVER (ORDER BY n_rows DESC, label_text COLLATE "C" ASC) - 1 AS INTEGER) AS label_index
FROM (SELECT CAST(PSSM_central_1_I AS VARCHAR) AS label_text, count(*) AS n_rows
      FROM pair_score WHERE PSSM_central_1_I IS NOT NULL GROUP BY 1)
"""


@dataclass
class LabelCoding:
    """Label texts in index order, as a label indexer fitted by frequency holds them."""

    labels: list[str]

    def index_of(self, value: Column) -> Column:
        mapping = F.create_map(*[x for i, t in enumerate(self.labels) for x in (F.lit(t), F.lit(i))])
        return F.element_at(mapping, value.cast("string")).cast("int")

    def decode(self, index: Column) -> Column:
        return F.element_at(F.array(*[F.lit(t) for t in self.labels]), index.cast("int") + 1)


def fit_label_coding(df: DataFrame, column: str) -> LabelCoding:
    """Collect the frequency coding of a class column (its few distinct values)."""
    coded = frequency_index(df, column).orderBy("label_index").limit(MAX_CLASSES + 1).collect()
    if len(coded) > MAX_CLASSES:
        raise ValueError(f"{column} has more than {MAX_CLASSES} distinct values; it is not a class column")
    return LabelCoding([r["label_text"] for r in coded])


def decode_score_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-NULL target with its frequency code and the text that code decodes to."""
    df = _feed(spark, data_dir)
    coding = fit_label_coding(df, SCORE_TARGET)
    report_left_out(df, F.col(SCORE_TARGET).isNotNull(), "label decoding (NULL target)")
    rows = df.where(F.col(SCORE_TARGET).isNotNull()).select(
        *PAIR_KEY, F.col(SCORE_TARGET).alias("target"), coding.index_of(F.col(SCORE_TARGET)).alias("label_index")
    )
    return rows.withColumn("decoded", coding.decode(F.col("label_index")))


DECODE_SCORE_LABELS_SQL = f"""
WITH idx AS ({INDEX_SCORE_LABELS_SQL})
SELECT protein_id, res_i, res_j, PSSM_central_1_I AS target, label_index, label_text AS decoded
FROM pair_score JOIN idx ON CAST(PSSM_central_1_I AS VARCHAR) = idx.label_text
"""


def band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per target band, and how many carry a target kept whole by downsampling."""
    df = _feed(spark, data_dir)
    return df.groupBy(band(F.col(SCORE_TARGET)).alias("band")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(SCORE_TARGET).isin(*WHOLE_KEPT_TARGETS)).alias("n_whole_kept"),
    )


BAND_DISTRIBUTION_SQL = """
SELECT CASE WHEN PSSM_central_1_I IS NULL THEN NULL
            WHEN PSSM_central_1_I < -10 THEN 0 WHEN PSSM_central_1_I < -6 THEN 1
            WHEN PSSM_central_1_I < -2 THEN 2 WHEN PSSM_central_1_I < 2 THEN 3
            WHEN PSSM_central_1_I < 6 THEN 4 ELSE 5 END AS band,
       count(*) AS n_rows,
       count(*) FILTER (WHERE PSSM_central_1_I IN (-15, -13, -12, -11, -10, 8, 9)) AS n_whole_kept
FROM pair_score GROUP BY 1
"""


def assemble_score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples of the feed: the raw target and the five other features as doubles."""
    ex = assemble_examples(
        _feed(spark, data_dir), SCORE_FEATURES, SCORE_TARGET, "target", PAIR_KEY + ["computed_at"], require_label=False
    )
    report_left_out(ex.flagged, F.col("_valid"), "score examples")
    return ex.rows


ASSEMBLE_SCORE_EXAMPLES_SQL = """
SELECT PSSM_central_1_I AS target,
       [CAST(PSSM_r2_minus1_V AS DOUBLE), AA_freq_global_F, CAST(PSSM_r2_3_R AS DOUBLE),
        CAST(PSSM_r1_0_Q AS DOUBLE), CAST(PSSM_r1_minus1_H AS DOUBLE)] AS features,
       protein_id, res_i, res_j, computed_at
FROM pair_score
WHERE PSSM_r2_minus1_V IS NOT NULL AND AA_freq_global_F IS NOT NULL AND NOT isnan(AA_freq_global_F)
  AND PSSM_r2_3_R IS NOT NULL AND PSSM_r1_0_Q IS NOT NULL AND PSSM_r1_minus1_H IS NOT NULL
"""


def scale_score_by_class_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's five features scaled by ranges learned on the class file, clipped to [0, 1]."""
    pairs = read_table(spark, data_dir, "pair_class")
    ranges = fit_ranges(pairs.where(all_usable(pairs, SCORE_FEATURES)), SCORE_FEATURES)
    feed = _feed(spark, data_dir)
    report_left_out(feed, all_usable(feed, SCORE_FEATURES), "feed scaling")
    valid = feed.where(all_usable(feed, SCORE_FEATURES))
    return valid.select(*PAIR_KEY, "computed_at", F.array(*ranges.scaled(clip=True)).alias("scaled"))


SCALE_SCORE_BY_CLASS_RANGE_SQL = """
WITH r AS (
  SELECT min(COLUMNS('^PSSM_r|^AA')) AS "lo_\\0", max(COLUMNS('^PSSM_r|^AA')) AS "hi_\\0"
  FROM pair_class
  WHERE PSSM_r2_minus1_V IS NOT NULL AND AA_freq_global_F IS NOT NULL AND NOT isnan(AA_freq_global_F)
    AND PSSM_r2_3_R IS NOT NULL AND PSSM_r1_0_Q IS NOT NULL AND PSSM_r1_minus1_H IS NOT NULL
)
SELECT protein_id, res_i, res_j, computed_at,
  [CASE WHEN hi_PSSM_r2_minus1_V = lo_PSSM_r2_minus1_V THEN 0.5 ELSE greatest(0.0, least(1.0,
     (PSSM_r2_minus1_V - lo_PSSM_r2_minus1_V) / (hi_PSSM_r2_minus1_V - lo_PSSM_r2_minus1_V))) END,
   CASE WHEN hi_AA_freq_global_F = lo_AA_freq_global_F THEN 0.5 ELSE greatest(0.0, least(1.0,
     (AA_freq_global_F - lo_AA_freq_global_F) / (hi_AA_freq_global_F - lo_AA_freq_global_F))) END,
   CASE WHEN hi_PSSM_r2_3_R = lo_PSSM_r2_3_R THEN 0.5 ELSE greatest(0.0, least(1.0,
     (PSSM_r2_3_R - lo_PSSM_r2_3_R) / (hi_PSSM_r2_3_R - lo_PSSM_r2_3_R))) END,
   CASE WHEN hi_PSSM_r1_0_Q = lo_PSSM_r1_0_Q THEN 0.5 ELSE greatest(0.0, least(1.0,
     (PSSM_r1_0_Q - lo_PSSM_r1_0_Q) / (hi_PSSM_r1_0_Q - lo_PSSM_r1_0_Q))) END,
   CASE WHEN hi_PSSM_r1_minus1_H = lo_PSSM_r1_minus1_H THEN 0.5 ELSE greatest(0.0, least(1.0,
     (PSSM_r1_minus1_H - lo_PSSM_r1_minus1_H) / (hi_PSSM_r1_minus1_H - lo_PSSM_r1_minus1_H))) END] AS scaled
FROM pair_score, r
WHERE PSSM_r2_minus1_V IS NOT NULL AND AA_freq_global_F IS NOT NULL AND NOT isnan(AA_freq_global_F)
  AND PSSM_r2_3_R IS NOT NULL AND PSSM_r1_0_Q IS NOT NULL AND PSSM_r1_minus1_H IS NOT NULL
"""
