"""Contact maps: the right pairs per chain, complete also for the longest one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from contactlab.plans import contact_maps, models
from contactlab.sources.tables import read_table
from tests.conftest import duck_for
from tests.helpers import bag


def test_maps_equal_sql_over_the_same_scores(spark, odd):
    con = duck_for(odd)
    con.register("scored_pairs", models.contact_predictions_for_feed(spark, odd).toArrow())
    rows = contact_maps.predicted_contact_maps(spark, odd).collect()
    assert bag(rows) == bag(con.sql(contact_maps.CONTACT_MAPS_SQL).fetchall())
    by_chain = {}
    for r in sorted(rows, key=lambda r: (r.protein_id, r.rank)):
        by_chain.setdefault(r.protein_id, []).append(r)
    for own in by_chain.values():
        assert [r.rank for r in own] == list(range(1, len(own) + 1))
        assert all(a.prob_contact >= b.prob_contact for a, b in zip(own, own[1:]))


def test_longest_chain_is_complete(spark, medium):
    chain = read_table(spark, medium, "proteins").orderBy(F.desc("seq_length")).first()
    found = contact_maps.predicted_contact_maps(spark, medium).where(F.col("protein_id") == chain.protein_id).count()
    scored = models.contact_predictions_for_feed(spark, medium).where(F.col("protein_id") == chain.protein_id)
    inside = scored.where(f"res_i >= 1 AND res_i < res_j AND res_j <= {chain.seq_length}").select("res_i", "res_j").distinct().count()
    assert found == min(chain.seq_length // 5, inside) > 100


def test_newest_score_counts_and_ties_go_by_place(spark):
    chains = spark.createDataFrame([(1, "cx-1", 10), (2, "cx-2", 4)], "protein_id long, chain_code string, seq_length int")
    day = dt.datetime(2026, 1, 2)
    rows = [
        (1, 1, 8, day, 0.2), (1, 1, 8, None, 0.99), (1, 1, 8, day - dt.timedelta(1), 0.98),
        (1, 2, 9, day, 0.5), (1, 2, 8, day, 0.5), (1, 3, 8, day, 0.5), (1, 3, 11, day, 0.9), (1, 0, 8, day, 0.9),
        (2, 1, 4, day, 0.9), (3, 1, 9, day, 0.9),
    ]
    scored = spark.createDataFrame(rows, "protein_id long, res_i int, res_j int, computed_at timestamp, prob_contact double")
    got = [(r["rank"], r.res_i, r.res_j) for r in contact_maps.contact_maps(scored, chains).orderBy("rank").collect()]
    assert got == [(1, 2, 8), (2, 2, 9)]
    assert contact_maps.contact_maps(scored.limit(0), chains).count() == 0
