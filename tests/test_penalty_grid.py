"""Models of all penalties and folds, fitted together, against one MLlib fit each."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from contactlab.columns import CLASS, FEATURES
from contactlab.operators import logistic
from contactlab.operators.penalty_grid import fit_penalties
from contactlab.plans import model_selection, models


def test_equals_single_fits(spark, small):
    rows = models.fit_rows(spark, small).withColumn("fold", F.expr("int(protein_id % 3)")).withColumn("flat", F.lit(2.5))
    names = [*FEATURES, "flat"]
    penalties = [(0.0001, 0.0), (0.01, 0.8), (0.3, 0.8)]
    fits = fit_penalties(rows, "fold", CLASS, names, penalties)
    assert set(fits) == {(*p, fold) for p in penalties for fold in range(3)}
    for reg, mix in penalties:
        alone = logistic.classifier(logistic.fit_logistic(rows.where("fold <> 1"), CLASS, names, 1000, reg, mix))
        got = fits[reg, mix, 1]
        spread = np.array(rows.where("fold <> 1").select(*[F.stddev(n) for n in names]).first())
        assert np.abs((got.coefficients - alone.coefficients.toArray()) * spread).max() < 2e-3
        assert got.coefficients[-1] == 0


def test_labels_all_alike(spark):
    rows = spark.createDataFrame([(0, 1, 0.5), (0, 1, 1.5), (1, 0, 2.0), (1, 0, 3.0), (None, 0, 9.0)], "fold int, y int, x double")
    fits = fit_penalties(rows, "fold", "y", ["x"], [(0.1, 0.0)])
    assert (fits[0.1, 0.0, 0].intercept, fits[0.1, 0.0, 1].intercept) == (-math.inf, math.inf)


def test_penalty_choice_fits_only_the_chosen_model_alone(spark, small, monkeypatch):
    calls, fit = [], logistic.fit_logistic
    monkeypatch.setattr(logistic, "fit_logistic", lambda *a, **k: calls.append(a) or fit(*a, **k))
    rows = model_selection.tune_logistic_penalty(spark, small).collect()
    assert len(calls) == 1 and len(rows) == 18 and all(r.auc is not None for r in rows)
