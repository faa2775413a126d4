"""Fits keep their rows in partitions of bounded size, however few files the rows come from."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from contactlab.columns import CLASS, FEATURES
from contactlab.operators import forest, partitions
from contactlab.plans import model_selection, models
from contactlab.streaming import queries as streams

QUERIES = [
    models.forest_fit_contact,
    models.forest_predict_feed,
    streams.stream_contact_scoring_forest,
    model_selection.compare_contact_models,
]


@pytest.fixture
def fitted(monkeypatch):
    """Rows in the largest partition of each table that a model is fitted on."""
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 500)
    largest, fit = [], Pipeline.fit

    def noted(self, data, *args):
        sizes = data.groupBy(F.spark_partition_id()).count().collect()
        largest.append(max(r["count"] for r in sizes))
        return fit(self, data, *args)

    monkeypatch.setattr(Pipeline, "fit", noted)
    return largest


@pytest.mark.parametrize("query", QUERIES)
def test_rows_to_fit_come_in_bounded_partitions(spark, small, fitted, query):
    query(spark, small)
    assert fitted and max(fitted) <= 550


def test_dealt_rows_give_the_same_forest_again(spark, small, fitted):
    rows = models.fit_rows(spark, small)
    first, second = (forest.forest_of(forest.fit_forest(rows, CLASS, FEATURES)).toDebugString.split("\n", 1)[1] for _ in range(2))
    assert first == second
