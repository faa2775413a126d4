"""Feature drift, feature ranking and binned areas against plain computations, on odd values too."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from contactlab.operators.correlation import correlations_with
from contactlab.operators.drift import ks_distances
from contactlab.operators.metrics import binned_auc, roc_auc, roc_auc_intervals
from contactlab.plans import wide_export
from tests.conftest import duck_for
from tests.helpers import bag


def plain_distance(own: list, ref: list) -> float | None:
    own, ref = ([v for v in side if v is not None and v == v] for side in (own, ref))
    if not own or not ref:
        return None
    return max(abs(np.mean(np.array(own) <= v) - np.mean(np.array(ref) <= v)) for v in {*own, *ref})


@pytest.mark.parametrize("ranges", [2, 5, 256])
def test_distances_equal_a_plain_computation(spark, ranges):
    rng = np.random.default_rng(5)
    ref = [float(x) for x in rng.normal(0, 1, 300)] + [None, float("nan"), 0.0, 0.0]
    own = {g: [round(float(x), 1) for x in rng.normal(g or 0, 1 + (g or 0), 40)] for g in (0, 1, None)}
    own[2] = [None, float("nan")]
    own[3] = [50.0]
    current = spark.createDataFrame([(g, v) for g, vs in own.items() for v in vs], "g int, x double")
    got = {r.g: r for r in ks_distances(current, spark.createDataFrame([(v,) for v in ref], "x double"), ["x"], ["g"], ranges).collect()}
    assert got.keys() == own.keys()
    for g, values in own.items():
        want = plain_distance(values, ref)
        assert got[g].ks is None if want is None else math.isclose(got[g].ks, want, abs_tol=1e-12)
        assert (got[g].n_rows, got[g].n_missing) == (len(values), sum(v is None or v != v for v in values))


def test_distance_without_a_reference_is_unknown(spark):
    current = spark.createDataFrame([(1, 2.0)], "g int, x double")
    assert ks_distances(current, spark.createDataFrame([], "x double"), ["x"], ["g"]).first().ks is None
    assert ks_distances(current.limit(0), current.select("x"), ["x"], ["g"]).count() == 0


def test_no_window_sorts_a_whole_feature(spark):
    current = spark.createDataFrame([(1, 2.0)], "g int, x double")
    plan = ks_distances(current, current.select("x"), ["x"], ["g"])._jdf.queryExecution().optimizedPlan().toString()
    by_value = [line for line in plan.splitlines() if "Window" in line and "value" in line.split("]")[-2]]
    assert by_value and all("range" in line for line in by_value)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_ranking_of_wide_features(spark, request, scale):
    folder = request.getfixturevalue(scale)
    rows = wide_export.rank_wide_features(spark, folder).orderBy("rank").collect()
    assert bag([r[:4] for r in rows]) == bag(duck_for(folder).sql(wide_export.WIDE_CORRELATIONS_SQL).fetchall())
    assert [r["rank"] for r in rows] == list(range(1, 632))
    strength = [abs(r.correlation) if r.correlation is not None else -1 for r in rows]
    assert all(a >= b - 1e-9 for a, b in zip(strength, strength[1:]))


def test_correlation_survives_a_large_constant_and_odd_values(spark):
    rows = [(float(i % 7), i % 2, 3.0, None) for i in range(50)] + [(None, 1, 3.0, None), (float("nan"), 0, 3.0, None), (float("inf"), 0, 3.0, None)]
    df = spark.createDataFrame(rows, "x double, y int, same double, none double").withColumn("moved", F.col("x") * 2 + 1e9)
    got = {r.column_name: r for r in correlations_with(df, "y", ["x", "moved", "same", "none"]).collect()}
    want = np.corrcoef([r[0] for r in rows[:50]], [r[1] for r in rows[:50]])[0, 1]
    assert math.isclose(got["x"].correlation, want, abs_tol=1e-12) and math.isclose(got["moved"].correlation, want, abs_tol=1e-9)
    assert (got["x"].n_used, got["same"].n_used, got["none"].n_used) == (50, 53, 0)
    assert got["same"].correlation is None and got["none"].correlation is None


def test_binned_area_holds_for_crowded_scores_and_rare_classes(spark):
    rng = np.random.default_rng(3)
    rows = [("tiny", int(y), float((s + y * 0.5) * 1e-6)) for y, s in zip(rng.integers(0, 2, 3000), rng.random(3000))]
    rows += [("rare", 1, 0.7)] * 3000 + [("rare", 0, 0.7 - 1e-9 * i) for i in range(1, 4)]
    rows += [("wide", int(y), float(rng.normal(y, 1) * 1e12)) for y in rng.integers(0, 2, 3000)]
    rows += [("empty", None, 0.5), ("one class", 1, 0.5)]
    df = spark.createDataFrame(rows, "run string, label int, score double")
    exact = {r.run: r.auc for r in roc_auc(df, ["run"]).collect()}
    for r in binned_auc(df, ["run"]).collect():
        assert r.auc_estimate is None if exact[r.run] is None else abs(r.auc_estimate - exact[r.run]) <= 0.005


def test_interval_needs_two_rows_of_each_class(spark):
    rows = [("a", 1, 0.9), ("a", 0, 0.1), ("a", 0, 0.95), ("b", 1, 0.2), ("c", 1, 0.9), ("c", 1, 0.4), ("c", 0, 0.4), ("c", 0, 0.1)]
    got = {r.run: r for r in roc_auc_intervals(spark.createDataFrame(rows, "run string, label int, score double"), ["run"]).collect()}
    assert got["a"].auc == 0.5 and got["a"].std_error is None and got["b"].auc is None
    # placements: positives 1 and 0.75, negatives 0.75 and 1
    assert math.isclose(got["c"].auc, 0.875) and math.isclose(got["c"].std_error, math.sqrt(2 * 0.03125 / 2))
    assert math.isclose(got["c"].ci_high - got["c"].ci_low, 2 * 1.96 * got["c"].std_error)
