"""Data-quality checks of the class file before training.

Pairs are meant to be unique per (chain, i, j) and to lie inside their
chain, with at least six residues between i and j.  Repeats with different
content and pairs outside their chain are worth finding before any model
sees them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlab.columns import CLASS, CLASS_FILE_COLUMNS, PAIR_KEY
from contactlab.operators.joins import join_dimension
from contactlab.sources.tables import read_table

MIN_SEPARATION = 6


def pair_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs listed more than once with different features or class.

    One row per such (protein_id, res_i, res_j): n_rows, n_variants (distinct
    feature-and-class rows), n_contact, n_none, and class_conflict, true when
    the pair is labelled both contact and non-contact.  Grouping on the full
    pair key spreads even the longest chain over many tasks.
    """
    pairs = read_table(spark, data_dir, "pair_class")
    # First collapse identical rows (map-side), then count the variants per pair.
    variants = pairs.groupBy(*PAIR_KEY, *CLASS_FILE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_pair = variants.groupBy(*PAIR_KEY).agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_variants"),
        F.sum(F.when(F.col(CLASS) == 1, F.col("n")).otherwise(F.lit(0))).alias("n_contact"),
        F.sum(F.when(F.col(CLASS) == 0, F.col("n")).otherwise(F.lit(0))).alias("n_none"),
    )
    return per_pair.where(F.col("n_variants") > 1).withColumn(
        "class_conflict", (F.col("n_contact") > 0) & (F.col("n_none") > 0)
    )


PAIR_LABEL_CONFLICTS_SQL = """
SELECT protein_id, res_i, res_j, count(*) AS n_rows,
       count(DISTINCT {'a': PSSM_r2_minus1_V, 'b': AA_freq_global_F, 'c': PSSM_r2_3_R, 'd': PSSM_r1_0_Q,
                       'e': PSSM_r1_minus1_H, 'f': PSSM_central_1_I, 'g': Class}) AS n_variants,
       count(*) FILTER (WHERE Class = 1) AS n_contact,
       count(*) FILTER (WHERE Class = 0) AS n_none,
       n_contact > 0 AND n_none > 0 AS class_conflict
FROM pair_class GROUP BY ALL
HAVING n_variants > 1
"""


def pairs_outside_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-file rows whose residue numbers do not fit their chain.

    Reasons, first that applies: 'unknown chain' (no row in proteins),
    'res_i below 1', 'res_j beyond chain end' (above the stated length),
    'too close' (res_j < res_i + 6).  Columns: protein_id, res_i, res_j,
    seq_length, reason.  Chains are looked up with a size-checked broadcast.
    """
    pairs = read_table(spark, data_dir, "pair_class").select(*PAIR_KEY)
    chains = read_table(spark, data_dir, "proteins").select("protein_id", "seq_length", F.lit(True).alias("_known"))
    joined = join_dimension(pairs, chains, ["protein_id"])
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown chain"))
        .when(F.col("res_i") < 1, F.lit("res_i below 1"))
        .when(F.col("res_j") > F.col("seq_length"), F.lit("res_j beyond chain end"))
        .when(F.col("res_j") < F.col("res_i") + MIN_SEPARATION, F.lit("too close"))
    )
    return joined.select(*PAIR_KEY, "seq_length", reason.alias("reason")).where(F.col("reason").isNotNull())


PAIRS_OUTSIDE_CHAIN_SQL = """
SELECT c.protein_id, c.res_i, c.res_j, p.seq_length,
       CASE WHEN p.protein_id IS NULL THEN 'unknown chain'
            WHEN c.res_i < 1 THEN 'res_i below 1'
            WHEN c.res_j > p.seq_length THEN 'res_j beyond chain end'
            WHEN c.res_j < c.res_i + 6 THEN 'too close' END AS reason
FROM pair_class c LEFT JOIN proteins p USING (protein_id)
WHERE reason IS NOT NULL
"""


def chain_length_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains whose stated length disagrees with their sequence.

    The sequence is cleaned first (surrounding whitespace removed, letters
    upper-cased).  Columns: protein_id, chain_code, seq_length,
    sequence_length (NULL without a sequence) and reason: 'no sequence' or
    'length differs'.  Pair positions are checked against ``seq_length``, so a
    chain listed here may also have pairs reported as outside it.
    """
    chains = read_table(spark, data_dir, "proteins")
    cleaned = F.upper(F.trim(F.regexp_replace(F.col("sequence"), r"\s+", "")))
    out = chains.select(
        "protein_id", "chain_code", "seq_length", F.length(cleaned).cast("int").alias("sequence_length")
    )
    reason = F.when(F.col("sequence_length").isNull(), F.lit("no sequence")).when(
        F.col("sequence_length") != F.col("seq_length"), F.lit("length differs")
    )
    return out.withColumn("reason", reason).where(F.col("reason").isNotNull())


CHAIN_LENGTH_MISMATCHES_SQL = """
SELECT protein_id, chain_code, seq_length,
       CAST(length(upper(regexp_replace(sequence, '\\s+', '', 'g'))) AS INTEGER) AS sequence_length,
       CASE WHEN sequence IS NULL THEN 'no sequence'
            WHEN length(upper(regexp_replace(sequence, '\\s+', '', 'g'))) <> seq_length THEN 'length differs' END AS reason
FROM proteins
WHERE reason IS NOT NULL
"""
