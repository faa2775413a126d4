"""The best-scored pairs of each chain, as many as the chain's length asks for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactlab.columns import PAIR_KEY
from contactlab.operators.joins import join_dimension

#: A chain has one top pair for so many residues.
RESIDUES_PER_CONTACT = 5
#: Each chain's pairs are first ranked in so many shares, so the longest chain is never one task.
SHARES = 32


def inside_chain(pairs: DataFrame, chains: DataFrame) -> DataFrame:
    """``pairs`` whose chain is known and whose residues lie in it in order, with the columns of ``chains``."""
    known = join_dimension(pairs, chains, ["protein_id"], "inner")
    return known.where((F.col("res_i") >= 1) & (F.col("res_i") < F.col("res_j")) & (F.col("res_j") <= F.col("seq_length")))


def newest_per_pair(pairs: DataFrame, newest_by: list[str], also: list[str] = (), by: list[str] = ()) -> DataFrame:
    """One row per pair (and ``by``): the one greatest in ``newest_by``, compared in that order, NULL smallest.

    ``also`` names columns that depend on the chain alone.
    """
    best = F.max(F.struct(*newest_by)).alias("best")
    return pairs.groupBy(*by, *PAIR_KEY, *also).agg(best).select(*by, *PAIR_KEY, *also, "best.*")


def top_pairs(pairs: DataFrame, score: str, n_top: Column, by: list[str] = ()) -> DataFrame:
    """The ``n_top`` best-scored pairs of each chain (and ``by``), with their ``rank`` from 1.

    Equal scores are ordered by ``res_i``, then ``res_j``.  Whatever belongs to
    the best of a chain is also among the best of its share, so the first
    ranking leaves at most ``SHARES`` times ``n_top`` pairs to the second.
    """
    order = [F.col(score).desc(), F.col("res_i"), F.col("res_j")]
    share = F.pmod(F.xxhash64("res_i", "res_j"), F.lit(SHARES))
    in_share = Window.partitionBy(*by, "protein_id", "_share").orderBy(*order)
    in_chain = Window.partitionBy(*by, "protein_id").orderBy(*order)
    first = pairs.withColumn("_share", share).withColumn("rank", F.row_number().over(in_share)).where(F.col("rank") <= n_top)
    return first.withColumn("rank", F.row_number().over(in_chain)).where(F.col("rank") <= n_top).drop("_share")
