"""Stored models, penalty choice, model comparison, calibration and the yearly backtest."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from contactlab.columns import CLASS, FEATURES
from contactlab.operators import logistic
from contactlab.operators.kept_models import kept_models, load_newest
from contactlab.operators.naive_bayes import NaiveBayesModel, fit_scaled_naive_bayes
from contactlab.plans import calibration, jobs, model_selection, models
from contactlab.sources.tables import read_table
from tests.helpers import bag


def plain_area(scores: list, labels: list) -> float:
    pos, neg = ([s for s, y in zip(scores, labels) if y == k] for k in (1, 0))
    neg = np.sort(neg)
    wins = np.searchsorted(neg, pos, "left") + np.searchsorted(neg, pos, "right")
    return float(wins.sum() / 2 / len(pos) / len(neg))


@pytest.mark.parametrize(
    "query,name",
    [
        (models.logistic_fit_contact, "contact-logistic"),
        (models.forest_fit_contact, "contact-forest"),
        (jobs.logistic_class_job, "class-logistic-job"),
        (jobs.forest_class_job, "class-forest-job"),
        (jobs.forest_banded_job, "banded-forest-job"),
    ],
    ids=lambda x: x if isinstance(x, str) else "",
)
def test_fitted_models_are_kept(spark, small, query, name):
    query(spark, small)
    model = load_newest(spark, name)
    rows = models.fit_rows(spark, small).limit(50)
    assert len(model.transform(rows).select("prediction").collect()) == 50
    assert kept_models(spark).where(F.col("name") == name).count() >= 1


def test_kept_forest_predicts_as_before(spark, small):
    models.forest_fit_contact(spark, small)
    rows = models.feed_rows(spark, small)
    kept = load_newest(spark, "contact-forest").transform(rows).select("protein_id", "res_i", "res_j", "prediction")
    fresh = models.forest_predict_feed(spark, small).select("protein_id", "res_i", "res_j", F.col("prediction").cast("double"))
    assert bag(kept.collect()) == bag(fresh.collect())


def test_unknown_model_name_raises(spark):
    with pytest.raises(LookupError, match="no model"):
        load_newest(spark, "never-kept")


def test_naive_bayes_as_text(spark, small):
    model = models.contact_naive_bayes(spark, small)
    assert NaiveBayesModel.from_json(model.to_json()) == model


def test_penalty_choice(spark, medium):
    rows = model_selection.tune_logistic_penalty(spark, medium).collect()
    assert len(rows) == 18 and all(r.n_fit + r.n_held_out == rows[0].n_fit + rows[0].n_held_out for r in rows)
    means = {}
    for r in rows:
        means.setdefault((r.reg_param, r.elastic_net), []).append(r.auc)
    means = {k: sum(v) / 3 for k, v in means.items()}
    assert min(means, key=means.get) == (0.3, 0.8)
    chosen = {(r.reg_param, r.elastic_net) for r in rows if r.chosen}
    assert chosen == {max(means, key=means.get)}
    # one case again by itself
    valid = models.fit_rows(spark, medium)
    model = logistic.fit_logistic(valid.where("protein_id % 3 <> 1"), CLASS, FEATURES, 500, 0.1, 0.0)
    held = valid.where("protein_id % 3 = 1").select(logistic.probability(model, FEATURES), CLASS).collect()
    want = plain_area([r[0] for r in held], [r[1] for r in held])
    assert math.isclose(next(r.auc for r in rows if (r.reg_param, r.elastic_net, r.fold) == (0.1, 0.0, 1)), want, rel_tol=1e-3)
    refitted = logistic.classifier(load_newest(spark, "contact-logistic-tuned"))
    assert (refitted.getRegParam(), refitted.getElasticNetParam()) in chosen


def test_models_share_one_test_part(spark, small):
    rows = model_selection.compare_contact_models(spark, small).collect()
    assert len({(r.model, r.training_set) for r in rows}) == 9 == len(rows)
    assert len({(r.n_pos, r.n_neg) for r in rows}) == 1
    n = models.fit_rows(spark, small).count()
    for r in rows:
        assert math.isclose(r.accuracy, (r.tpr * r.n_pos + r.tnr * r.n_neg) / (r.n_pos + r.n_neg))
        assert r.training_set != "all" or r.n_train + r.n_pos + r.n_neg == n
        assert r.model != "forest" or r.auc > 0.7


def test_calibration_fits_the_real_class_mix(spark, medium):
    rows = calibration.calibrated_contact_probabilities(spark, medium).collect()
    share, mean, n = {}, {}, {}
    for part in ("calibrate", "test"):
        own = [r for r in rows if r.part == part]
        n[part], share[part] = len(own), sum(r.Class for r in own) / len(own)
        mean[part] = sum(r.prob_calibrated for r in own) / len(own)
    assert math.isclose(mean["calibrate"], share["calibrate"], abs_tol=1e-9)
    assert abs(mean["test"] - share["test"]) < 2.5 * math.sqrt(1 / n["calibrate"] + 1 / n["test"])
    ordered = sorted(rows, key=lambda r: r.prob_model)
    assert all(a.prob_calibrated <= b.prob_calibrated + 1e-12 for a, b in zip(ordered, ordered[1:]))
    model = load_newest(spark, "contact-forest-calibrated")
    again = model.transform(models.fit_rows(spark, medium)).select("protein_id", "res_i", "res_j", "prob_calibrated").distinct()
    known = {(r.protein_id, r.res_i, r.res_j, round(r.prob_calibrated, 9)) for r in again.collect()}
    assert all((r.protein_id, r.res_i, r.res_j, round(r.prob_calibrated, 9)) in known for r in rows)


def test_backtest_equals_separate_fits(spark, small):
    rows = model_selection.backtest_by_release_year(spark, small).orderBy("release_year").collect()
    assert all(a.n_train + a.n_test == b.n_train for a, b in zip(rows, rows[1:]))
    years = read_table(spark, small, "proteins").select("protein_id", F.year("released_at").alias("y"))
    valid = models.fit_rows(spark, small).join(years, "protein_id").cache()
    for r in rows[:: max(1, len(rows) // 3)]:
        model = fit_scaled_naive_bayes(valid.where(F.col("y") < r.release_year), CLASS, FEATURES, 1.3, labels=[0, 1])
        own = valid.where(F.col("y") == r.release_year).select(model.probability_of_label(1), CLASS).collect()
        assert (r.n_test, r.n_contact) == (len(own), sum(x[1] for x in own))
        if 0 < r.n_contact < r.n_test:
            assert math.isclose(r.auc, plain_area([x[0] for x in own], [x[1] for x in own]), abs_tol=1e-9)
