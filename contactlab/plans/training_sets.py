"""Training data from the class file: cleaned rows, and parts that share no protein family."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactlab.columns import CLASS, CLASS_FILE_COLUMNS, DEFAULT_SEED, FEATURES, PAIR_KEY
from contactlab.functions.draws import whole_draw
from contactlab.functions.predicates import all_usable, usable
from contactlab.operators.joins import join_dimension
from contactlab.operators.sampling import among_smallest
from contactlab.runtime import fresh_path, written
from contactlab.sources.tables import read_table

log = logging.getLogger(__name__)

#: The one feature that is the same for all pairs of a chain, so a missing value can be restored.
CHAIN_FEATURE = "AA_freq_global_F"
TEST_SHARE = 5
_SLOTS = 4096


@dataclass
class CleanedFile:
    """Accepted rows, rejected ones with their ``reason``, and what was mended on the way."""

    rows: DataFrame
    quarantine: DataFrame
    n_restored: int
    n_repeats: int


def clean_pairs(pairs: DataFrame, chains: DataFrame) -> CleanedFile:
    """Restore, deduplicate and check the rows of a class file.

    A missing share of F takes the value its chain has most often (ties: the
    smaller).  Equal rows then count once.  A row is rejected for its class,
    for a missing feature, for lying outside its chain, or because its pair
    has both classes among the rows that pass all else.
    """
    spark, columns = pairs.sparkSession, pairs.columns
    values = pairs.where(usable(pairs, CHAIN_FEATURE)).groupBy("protein_id", CHAIN_FEATURE).agg(F.count(F.lit(1)).alias("n"))
    most = F.max(F.struct("n", (-F.col(CHAIN_FEATURE)).alias("negated")))
    usual = values.groupBy("protein_id").agg(most.alias("most")).select("protein_id", (-F.col("most.negated")).alias("_usual"))
    known = chains.select("protein_id", F.col("seq_length").alias("_length")).join(usual, "protein_id", "full")
    known = written(known, "chain-values")
    joined = join_dimension(pairs, known, ["protein_id"])
    missing = ~usable(pairs, CHAIN_FEATURE)
    repaired = joined.withColumns(
        {CHAIN_FEATURE: F.when(missing, F.coalesce("_usual", CHAIN_FEATURE)).otherwise(F.col(CHAIN_FEATURE)), "_restored": missing & F.col("_usual").isNotNull()}
    )
    distinct = repaired.groupBy(*columns, "_length").agg(F.count_if("_restored").alias("_n_restored"), F.count(F.lit(1)).alias("_n"))
    inside = (F.col("res_i") >= 1) & (F.col("res_i") < F.col("res_j")) & (F.col("res_j") <= F.col("_length"))
    reason = (
        F.when(~F.coalesce(F.col(CLASS).isin(0, 1), F.lit(False)), "class is not 0 or 1")
        .when(~all_usable(pairs, FEATURES), "a feature is missing")
        .when(~F.coalesce(inside, F.lit(False)), "outside its chain")
    )
    checked = distinct.withColumn("reason", reason)
    passing, pair = F.when(F.col("reason").isNull(), F.col(CLASS)), Window.partitionBy(*PAIR_KEY)
    both = F.min(passing).over(pair) < F.max(passing).over(pair)
    checked = checked.withColumn("_both", both).withColumn(
        "reason", F.when(F.col("reason").isNull() & F.col("_both"), "pair has both classes").otherwise(F.col("reason"))
    )
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantine").alias("outcome")
    path = fresh_path(spark, "clean-class-file")
    table = checked.select(*columns, "reason", "_n_restored", "_n", outcome)
    table.write.partitionBy("outcome").parquet(path)
    stored = spark.read.schema(table.schema).parquet(path)
    totals = stored.agg(F.sum("_n_restored").alias("restored"), F.sum(F.col("_n") - 1).alias("repeats")).first()
    return CleanedFile(
        stored.where("outcome = 'accepted'").select(*columns),
        stored.where("outcome = 'quarantine'").select(*columns, "reason"),
        totals.restored or 0,
        totals.repeats or 0,
    )


def clean_class_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class file's rows that are fit for training; rejected rows go to a quarantine table beside them."""
    cleaned = clean_pairs(read_table(spark, data_dir, "pair_class"), read_table(spark, data_dir, "proteins"))
    reasons = {r.reason: r["count"] for r in cleaned.quarantine.groupBy("reason").count().collect()}
    log.info("class file: %d values restored, %d repeats dropped, rejected: %s", cleaned.n_restored, cleaned.n_repeats, reasons)
    return cleaned.rows


CLEAN_CLASS_FILE_SQL = """
WITH usual AS (
  SELECT protein_id, AA_freq_global_F AS usual
  FROM (SELECT protein_id, AA_freq_global_F, count(*) AS n FROM pair_class
        WHERE AA_freq_global_F IS NOT NULL AND NOT isnan(AA_freq_global_F) GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY protein_id ORDER BY n DESC, AA_freq_global_F) = 1
), repaired AS (
  SELECT DISTINCT c.* REPLACE (CASE WHEN AA_freq_global_F IS NULL OR isnan(AA_freq_global_F)
                                    THEN coalesce(usual, AA_freq_global_F) ELSE AA_freq_global_F END AS AA_freq_global_F)
  FROM pair_class c LEFT JOIN usual USING (protein_id)
), passing AS (
  SELECT r.* FROM repaired r JOIN proteins USING (protein_id)
  WHERE Class IN (0, 1) AND PSSM_r2_minus1_V IS NOT NULL AND AA_freq_global_F IS NOT NULL AND NOT isnan(AA_freq_global_F)
    AND PSSM_r2_3_R IS NOT NULL AND PSSM_r1_0_Q IS NOT NULL AND PSSM_r1_minus1_H IS NOT NULL AND PSSM_central_1_I IS NOT NULL
    AND 1 <= res_i AND res_i < res_j AND res_j <= seq_length
)
SELECT * FROM passing
QUALIFY min(Class) OVER (PARTITION BY protein_id, res_i, res_j) = max(Class) OVER (PARTITION BY protein_id, res_i, res_j)
"""


def held_out_groups(sizes: DataFrame, budget: int, seed: int) -> DataFrame:
    """The ``_group`` values to hold out: at most ``budget`` rows in all, and no other group would still fit.

    ``sizes`` has one row per ``_group`` with its ``n`` rows.  Groups are drawn at
    random, by slots of a hash, while they fit; the smallest of the others
    then fill what is left.
    """
    slot = F.pmod(F.xxhash64("_group", F.lit(seed)), F.lit(_SLOTS))
    per_slot = {r.slot: r.n for r in sizes.groupBy(slot.alias("slot")).agg(F.sum("n").alias("n")).collect()}
    left, taken = budget, []
    for own in range(_SLOTS):
        if 0 < per_slot.get(own, 0) <= left:
            taken.append(own)
            left -= per_slot[own]
    drawn = slot.isin(taken) if taken else F.lit(False)
    others = sizes.where(~drawn & (F.col("n") <= left))
    # the number of different sizes grows with the square root of the rows at most
    rising = Window.orderBy("n")
    by_size = others.groupBy("n").agg(F.count(F.lit(1)).alias("k")).withColumn("up_to", F.sum(F.col("n") * F.col("k")).over(rising))
    first_over = by_size.where(F.col("up_to") > left).orderBy("n").first()
    if first_over is None:
        return sizes.where(drawn | (F.col("n") <= left)).select("_group")
    fitting = (left - (first_over.up_to - first_over.n * first_over.k)) // first_over.n
    draws = {f"_draw_{i}": F.shiftrightunsigned(F.xxhash64("_group", F.lit(seed + i)), 11) for i in (1, 2)}
    drawn_sizes = sizes.withColumns(draws)
    same_size = drawn_sizes.where(~drawn & (F.col("n") == first_over.n))
    some = (F.col("n") == first_over.n) & among_smallest(same_size, list(draws), fitting)
    return drawn_sizes.where(drawn | (F.col("n") < first_over.n) | some).select("_group")


def family_training_set(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Valid class-file rows split by protein family, the training part with as many non-contacts as contacts.

    A chain without a family, or not listed, stands alone.  Groups of about a
    fifth of the rows form ``test``, which keeps the real class mix.  In
    ``train`` exactly the surplus of non-contacts is dropped, at random.
    """
    pairs = read_table(spark, data_dir, "pair_class")
    draws = ["_draw_1", "_draw_2"]
    drawn = pairs.withColumns({name: whole_draw(pairs, seed, name) for name in draws})
    valid = drawn.where(F.col(CLASS).isin(0, 1) & all_usable(pairs, FEATURES))
    families = read_table(spark, data_dir, "proteins").select("protein_id", "family")
    group = F.coalesce(F.concat(F.lit("family "), "family"), F.concat(F.lit("chain "), F.col("protein_id").cast("string")))
    rows = join_dimension(valid, families, ["protein_id"]).withColumn("_group", group)
    sizes = written(rows.groupBy("_group").agg(F.count(F.lit(1)).alias("n")), "family-sizes")
    budget = (sizes.agg(F.sum("n")).first()[0] or 0) // TEST_SHARE
    held_out = written(held_out_groups(sizes, budget, seed).withColumn("_test", F.lit(True)), "held-out-families")
    split = F.when(F.col("_test"), "test").otherwise("train")
    parts = join_dimension(rows, held_out, ["_group"]).withColumn("split", split)

    train = parts.where("split = 'train'")
    before = {r[CLASS]: r["count"] for r in train.groupBy(CLASS).count().collect()}
    n_kept = min(before.get(0, 0), before.get(1, 0))
    kept = among_smallest(train.where(F.col(CLASS) == 0), draws, n_kept)
    log.info("training part: classes before balancing %s, after %s", before, before | {0: n_kept})
    return parts.where((F.col("split") == "test") | (F.col(CLASS) == 1) | kept).select(
        "split", "family", *CLASS_FILE_COLUMNS, *PAIR_KEY
    )
