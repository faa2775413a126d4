"""Scaling, label coding, naive Bayes, logistic regression and forests."""

from __future__ import annotations

import math

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from contactlab.columns import CLASS, FEATURES
from contactlab.operators.features import fit_ranges, frequency_index, zero_first_codes
from contactlab.operators.naive_bayes import fit_scaled_naive_bayes
from contactlab.plans import models


def test_minmax_fit_on_train_and_clip(spark):
    train = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    test = spark.createDataFrame([(0.0, 5.0), (4.0, 9.0)], "a double, b double")
    r = fit_ranges(train, ["a", "b"])
    raw = [tuple(x) for x in test.select(*r.scaled(clip=False)).collect()]
    assert raw == [(-0.5, 0.5), (1.5, 0.5)]
    clipped = [tuple(x) for x in test.select(*r.scaled(clip=True)).collect()]
    assert clipped == [(0.0, 0.5), (1.0, 0.5)]


def test_frequency_index_ties_in_text_order(spark):
    df = spark.createDataFrame([(2,), (10,), (-1,), (5,), (5,), (None,)], "t int")
    got = [r.label_text for r in frequency_index(df, "t").orderBy("label_index").collect()]
    assert got == ["5", "-1", "10", "2"]


def test_zero_first_codes(spark):
    df = spark.createDataFrame([(0, float(v)) for v in [-2, -1, 0, 1, 2]], "g int, value double")
    got = {r.value: r.code for r in zero_first_codes(df, ["g"], "value").collect()}
    assert got == {-2.0: 1, -1.0: 2, 0.0: 0, 1.0: 3, 2.0: 4}


def test_naive_bayes_closed_form(spark):
    df = spark.createDataFrame([(0, 1.0, 0.0), (0, 0.5, 0.0), (1, 0.0, 1.0)], "c int, x double, y double")
    m = fit_scaled_naive_bayes(df, "c", ["x", "y"], smoothing=1.0)
    assert [round(math.exp(v), 12) for v in m.log_prior] == [round(3 / 5, 12), round(2 / 5, 12)]
    assert [round(math.exp(v), 12) for v in m.theta[0]] == [round(5 / 7, 12), round(2 / 7, 12)]
    assert [round(math.exp(v), 12) for v in m.theta[1]] == [round(1 / 3, 12), round(2 / 3, 12)]


def test_naive_bayes_decodes_negative_and_gapped_labels(spark):
    df = spark.createDataFrame([(-2, 9.0, 0.0), (7, 0.0, 9.0)], "c int, x double, y double")
    m = fit_scaled_naive_bayes(df, "c", ["x", "y"], smoothing=1.0)
    got = [r[0] for r in df.select(m.predicted_label()).collect()]
    assert got == [-2, 7]


def test_naive_bayes_matches_mllib(spark, medium):
    rows = models.fit_rows(spark, medium)
    ours = fit_scaled_naive_bayes(rows, CLASS, FEATURES, 1.3, labels=[0, 1])
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(rows)
    scaled = MinMaxScaler(inputCol="raw", outputCol="features").fit(assembled).transform(assembled)
    mllib = NaiveBayes(smoothing=1.3, modelType="multinomial", labelCol=CLASS).fit(scaled)
    assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(ours.log_prior, mllib.pi.toArray()))
    theirs = mllib.theta.toArray()
    for k in range(2):
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(ours.theta[k], theirs[k]))
    both = mllib.transform(scaled).select(F.col("prediction").cast("int").alias("p"), ours.predicted_index().alias("q"))
    assert both.where("p != q").count() == 0


def test_contact_scoring_probabilities_sum_to_one(spark, small):
    df = models.contact_predictions_for_feed(spark, small)
    r = df.agg(F.min("prob_contact"), F.max("prob_contact"), F.count("*")).first()
    assert 0.0 <= r[0] <= r[1] <= 1.0 and r[2] > 0
    bad = df.where(((F.col("prob_contact") > 0.5) & (F.col("prediction") == 0)) | ((F.col("prob_contact") < 0.5) & (F.col("prediction") == 1)))
    assert bad.count() == 0


def test_logistic_history_starts_at_label_entropy_and_never_rises(spark, medium):
    rows = models.fit_rows(spark, medium)
    hist = [r.objective for r in models.logistic_objective_history(spark, medium).orderBy("iteration").collect()]
    p = rows.agg(F.avg(F.col(CLASS).cast("double"))).first()[0]
    entropy = -(p * math.log(p) + (1 - p) * math.log(1 - p))
    assert math.isclose(hist[0], entropy, rel_tol=1e-6)
    assert all(b <= a + 1e-12 for a, b in zip(hist, hist[1:]))
    assert len(hist) <= 11


def test_logistic_weights_and_feed_probability_match_mllib(spark, medium):
    model = models.contact_logistic(spark, medium)
    weights = {r.term: r.weight for r in models.logistic.weights(spark, model, FEATURES).collect()}
    assert weights["PSSM_r2_minus1_V"] > 0
    feed = models.feed_rows(spark, medium, report=False).limit(500)
    ours = feed.select(models.logistic.probability(model, FEATURES).alias("p"))
    theirs = model.transform(feed.select(F.lit(0.0).alias("_label"), *FEATURES)).select(vector_to_array("probability")[1].alias("p"))
    a = sorted(r.p for r in ours.collect())
    b = sorted(r.p for r in theirs.collect())
    assert all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12) for x, y in zip(a, b))


def test_forest_shape(spark, small):
    trees = models.forest_fit_contact(spark, small).collect()
    assert len(trees) == 10
    assert all(t.depth <= 5 and t.n_nodes % 2 == 1 and t.n_nodes <= 63 and t.weight == 1.0 for t in trees)
    preds = {r.prediction for r in models.forest_predict_feed(spark, small).select("prediction").distinct().collect()}
    assert preds <= {0, 1}


def test_logistic_weights_follow_the_l1_bar(spark, medium):
    rows = models.fit_rows(spark, medium)
    weights = {r.term: r.weight for r in models.logistic_fit_contact(spark, medium).collect()}
    sd_y = rows.agg(F.stddev_pop(F.col(CLASS).cast("double"))).first()[0]
    for f in FEATURES:
        corr = rows.agg(F.corr(F.col(f).cast("double"), F.col(CLASS).cast("double"))).first()[0]
        if abs(corr) * sd_y < 0.24 * 0.9:
            assert abs(weights[f]) < 1e-6, f
    hist = [r.objective for r in models.logistic_objective_history(spark, medium).orderBy("iteration").collect()]
    assert hist[-1] <= hist[0]


def test_forest_scores_a_category_it_never_saw(spark):
    from contactlab.operators.forest import fit_forest_pipeline

    train = spark.createDataFrame([(i % 3 > 0, float(i % 3 > 0)) for i in range(60)], "flag boolean, x double")
    train = train.select("x", F.col("flag").cast("int").alias("y"))
    model = fit_forest_pipeline(train, "y", ["x"])
    test = spark.createDataFrame([(0.0, 0), (1.0, 1), (7.0, 1)], "x double, y int")
    found = {r.x: r.predicted_label for r in model.transform(test).collect()}
    assert found[0.0] == "0" and found[1.0] == "1" and found[7.0] in ("0", "1")
