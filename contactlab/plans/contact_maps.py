"""Contact maps: the most probable residue pairs of each chain, and how many of them are true.

A map has one pair for every five residues of its chain, so each chain has a
number of its own.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlab.functions.predicates import usable
from contactlab.operators.top_pairs import RESIDUES_PER_CONTACT, inside_chain, newest_per_pair, top_pairs
from contactlab.plans.models import contact_predictions_for_feed
from contactlab.runtime import written
from contactlab.sources.tables import read_table

log = logging.getLogger(__name__)


def contact_maps(scored: DataFrame, chains: DataFrame) -> DataFrame:
    """Top pairs of each chain from ``scored`` pairs (``prob_contact``, ``computed_at``).

    A pair scored more than once counts with its latest ``computed_at``, ties
    with the higher probability.
    """
    known = inside_chain(scored, chains.select("protein_id", "seq_length", "chain_code"))
    pairs = newest_per_pair(known, ["computed_at", "prob_contact"], also=["seq_length", "chain_code"])
    best = top_pairs(pairs, "prob_contact", F.floor(F.col("seq_length") / RESIDUES_PER_CONTACT))
    return best.select("protein_id", "chain_code", "rank", "res_i", "res_j", "prob_contact")


def predicted_contact_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable contacts of each chain in the feed, a fifth as many as it has residues."""
    return contact_maps(contact_predictions_for_feed(spark, data_dir), read_table(spark, data_dir, "proteins"))


#: ``scored_pairs`` are the pairs with their contact probability.
CONTACT_MAPS_SQL = """
WITH pairs AS (
  SELECT protein_id, chain_code, seq_length, res_i, res_j, prob_contact,
         row_number() OVER (PARTITION BY protein_id, res_i, res_j
                            ORDER BY computed_at DESC NULLS LAST, prob_contact DESC) AS age
  FROM scored_pairs JOIN proteins USING (protein_id)
  WHERE 1 <= res_i AND res_i < res_j AND res_j <= seq_length
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY protein_id ORDER BY prob_contact DESC, res_i, res_j) AS rank
  FROM pairs WHERE age = 1
)
SELECT protein_id, chain_code, rank, res_i, res_j, prob_contact FROM ranked WHERE rank <= seq_length // 5
"""


def map_precision(outputs: DataFrame, chains: DataFrame) -> DataFrame:
    """Per run and chain, the true contacts among its top pairs."""
    eligible = outputs.where((F.col("task") == "contact") & F.col("label").isin(0, 1) & usable(outputs, "score"))
    known = inside_chain(eligible, chains.select("protein_id", "seq_length"))
    pairs = newest_per_pair(known, ["scored_at", "score", "label"], also=["seq_length"], by=["run_id"])
    counted = pairs.groupBy("run_id", "protein_id").agg(F.count(F.lit(1)).alias("n_pairs"))
    best = top_pairs(pairs, "score", F.floor(F.col("seq_length") / RESIDUES_PER_CONTACT), by=["run_id"])
    hits = best.groupBy("run_id", "protein_id").agg(
        F.count(F.lit(1)).alias("n_top"), F.sum("label").cast("bigint").alias("n_correct")
    )
    return counted.join(hits, ["run_id", "protein_id"]).withColumn("precision", F.col("n_correct") / F.col("n_top"))


def top_contact_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of true contacts in each run's map of each chain; logs each run's mean over its chains."""
    found = map_precision(read_table(spark, data_dir, "model_outputs"), read_table(spark, data_dir, "proteins"))
    found = written(found, "contact-precision")
    for run in found.groupBy("run_id").agg(F.avg("precision").alias("mean"), F.count(F.lit(1)).alias("n")).orderBy("run_id").collect():
        log.info("run %s: mean precision %.4f over %d chains", run.run_id, run.mean, run.n)
    return found


TOP_CONTACT_PRECISION_SQL = """
WITH pairs AS (
  SELECT run_id, protein_id, seq_length, res_i, res_j, score, label,
         row_number() OVER (PARTITION BY run_id, protein_id, res_i, res_j
                            ORDER BY scored_at DESC, score DESC, label DESC) AS age
  FROM model_outputs JOIN proteins USING (protein_id)
  WHERE task = 'contact' AND label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score)
    AND 1 <= res_i AND res_i < res_j AND res_j <= seq_length
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, protein_id ORDER BY score DESC, res_i, res_j) AS rank
  FROM pairs WHERE age = 1
)
SELECT run_id, protein_id, count(*) AS n_pairs, count(*) FILTER (WHERE rank <= seq_length // 5) AS n_top,
       count(*) FILTER (WHERE rank <= seq_length // 5 AND label = 1) AS n_correct,
       n_correct / n_top AS precision
FROM ranked GROUP BY run_id, protein_id HAVING n_top > 0
"""
