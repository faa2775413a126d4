"""Cleaning, exact sampling and family splits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contactlab.functions.draws import DRAW_BITS, whole_draw
from contactlab.operators.sampling import among_smallest
from contactlab.plans import training_sets
from contactlab.sources.tables import read_table
from tests.helpers import bag


@pytest.mark.parametrize("n", [0, 1, 7, 499, 500, 900])
def test_exactly_n_rows_are_chosen(spark, n):
    df = spark.range(500).select("id", F.pmod(F.xxhash64("id"), F.lit(1 << DRAW_BITS)).alias("a"), F.lit(0).cast("long").alias("b"))
    chosen = {r.id for r in df.where(among_smallest(df, ["a"], n)).collect()}
    assert chosen == {r.id for r in df.orderBy("a").limit(n).collect()}
    again = df.repartition(13).where(among_smallest(df.repartition(3), ["b", "a"], n))
    assert {r.id for r in again.collect()} == chosen


def test_rows_equal_in_every_draw_are_refused(spark):
    df = spark.range(5).select(F.lit(3).cast("long").alias("a"))
    with pytest.raises(ValueError, match="equal"):
        among_smallest(df, ["a"], 2)
    assert df.where(among_smallest(df, ["a"], 5)).count() == 5


def test_draws_repeat_between_passes(spark, small):
    pairs = read_table(spark, small, "pair_class")
    first, second = (pairs.select(whole_draw(pairs, 13, "x").alias("d")).agg(F.bit_xor("d"), F.count_distinct("d"), F.count("*")).first() for _ in range(2))
    assert first == second and first[1] == first[2]


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_family_parts_are_apart_and_balanced(spark, request, scale):
    folder = request.getfixturevalue(scale)
    found = training_sets.family_training_set(spark, folder).cache()
    pairs, chains = read_table(spark, folder, "pair_class"), read_table(spark, folder, "proteins").select("protein_id", "family")
    valid = pairs.where("Class IN (0, 1)").dropna(subset=pairs.columns[:6])  # dropna also drops NaN
    group = F.coalesce("family", F.col("protein_id").cast("string")).alias("g")
    sizes = {r.g: r["count"] for r in valid.join(chains, "protein_id", "left").groupBy(group).count().collect()}
    groups = {part: {r.g for r in found.where(F.col("split") == part).select(group).distinct().collect()} for part in ("train", "test")}
    assert not groups["train"] & groups["test"]
    test_rows = sum(sizes[g] for g in groups["test"])
    assert found.where("split = 'test'").count() == test_rows <= sum(sizes.values()) / 5
    assert all(test_rows + n > sum(sizes.values()) / 5 for g, n in sizes.items() if g not in groups["test"])
    counts = {r.Class: r["count"] for r in found.where("split = 'train'").groupBy("Class").count().collect()}
    assert counts[0] == counts[1]
    assert found.select(*pairs.columns).exceptAll(valid).count() == 0


def test_cleaning_again_changes_nothing_and_nothing_is_lost(spark, odd):
    pairs, chains = read_table(spark, odd, "pair_class"), read_table(spark, odd, "proteins")
    once = training_sets.clean_pairs(pairs, chains)
    again = training_sets.clean_pairs(once.rows, chains)
    assert bag(again.rows.collect()) == bag(once.rows.collect())
    assert (again.quarantine.count(), again.n_restored, again.n_repeats) == (0, 0, 0)
    assert once.rows.count() + once.quarantine.count() + once.n_repeats == pairs.count()


def test_first_reason_counts(spark):
    chains = spark.createDataFrame([(1, 20)], "protein_id long, seq_length int")
    columns = "PSSM_r2_minus1_V int, AA_freq_global_F double, PSSM_r2_3_R int, PSSM_r1_0_Q int, PSSM_r1_minus1_H int, PSSM_central_1_I int, Class int, protein_id long, res_i int, res_j int"
    nan = float("nan")
    rows = [
        (1, 0.5, 1, 1, 1, 1, 1, 1, 1, 9), (1, nan, 1, 1, 1, 1, 1, 1, 1, 9), (1, None, 1, 1, 1, 1, 0, 1, 2, 9),  # restored from the chain
        (1, 0.5, 1, 1, 1, 1, None, 1, 1, 99), (None, 0.5, 1, 1, 1, 1, 1, 1, 1, 99), (1, 0.5, 1, 1, 1, 1, 1, 1, 9, 9),
        (1, 0.5, 1, 1, 1, 1, 1, 7, 1, 9), (1, None, 1, 1, 1, 1, 1, 8, 1, 9),
        (2, 0.5, 1, 1, 1, 1, 0, 1, 3, 9), (3, 0.5, 1, 1, 1, 1, 1, 1, 3, 9), (3, 0.25, 1, 1, 1, 1, 1, 1, 3, 10),
    ]
    cleaned = training_sets.clean_pairs(spark.createDataFrame(rows, columns), chains)
    assert sorted((r.res_i, r.res_j, r.AA_freq_global_F) for r in cleaned.rows.collect()) == [(1, 9, 0.5), (2, 9, 0.5), (3, 10, 0.25)]
    reasons = {r.reason: r["count"] for r in cleaned.quarantine.groupBy("reason").count().collect()}
    assert reasons == {"class is not 0 or 1": 1, "a feature is missing": 2, "outside its chain": 2, "pair has both classes": 2}
    assert (cleaned.n_restored, cleaned.n_repeats) == (2, 1)
