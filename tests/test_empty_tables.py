"""Every query on empty tables: counts are 0, never NULL, and nothing fails but model fits."""

from __future__ import annotations

import pytest

from contactlab.plans import (
    class_file,
    contact_accuracy,
    contact_maps,
    drift,
    jobs,
    model_runs,
    model_selection,
    models,
    quality,
    score_feed,
    training_sets,
    wide_export,
)
from contactlab.sources.tables import TABLES, read_table
from contactlab.streaming import queries as streams


@pytest.fixture(scope="module")
def empty(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for t in TABLES:
        schema = read_table(spark, small, t).schema
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{t}.parquet")
    return folder


def test_profiles_give_zero(spark, empty):
    assert {r.n_null for r in class_file.null_counts_class(spark, empty).collect()} == {0}
    assert {r.n_distinct for r in class_file.distinct_counts_class(spark, empty).collect()} == {0}
    assert {r.n_null for r in wide_export.null_counts_wide(spark, empty).collect()} == {0}
    assert {r.n_distinct for r in wide_export.distinct_counts_wide(spark, empty).collect()} == {0}
    assert {r.approx_distinct for r in wide_export.approx_distinct_wide(spark, empty).collect()} == {0}
    assert {r.n_rows for r in class_file.table_row_counts(spark, empty).collect()} == {0}
    share = class_file.class_share(spark, empty).first()
    assert (share.n_rows, share.n_value, share.share) == (0, 0, None)
    stats = class_file.summary_stats_class(spark, empty).collect()
    assert all(r.n == 0 and r.mean is None and r.stddev is None for r in stats)


EMPTY_RESULTS = [
    class_file.filter_contacts,
    class_file.class_distribution,
    class_file.class_balance_by_protein,
    class_file.contact_share_by_family,
    class_file.undersample_share,
    class_file.undersample_balanced,
    class_file.train_test_split_class,
    class_file.minmax_scale_class,
    score_feed.stratified_downsample_score,
    score_feed.decode_score_labels,
    score_feed.scale_score_by_class_range,
    model_runs.roc_curve_by_run,
    model_runs.roc_auc_by_run,
    model_runs.roc_auc_binned,
    model_runs.accuracy_by_run,
    models.naive_bayes_fit_contact,
    models.contact_predictions_for_feed,
    model_runs.roc_auc_intervals,
    drift.feature_drift_by_month,
    contact_maps.predicted_contact_maps,
    contact_maps.top_contact_precision,
    training_sets.clean_class_file,
    training_sets.family_training_set,
    model_selection.backtest_by_release_year,
    streams.stream_latest_pair_features,
    quality.pair_label_conflicts,
    quality.pairs_outside_chain,
    streams.stream_score_ingest,
    streams.stream_hourly_target_counts,
    streams.stream_contact_scoring,
    streams.stream_null_monitor,
    streams.stream_late_rows_daily,
]


@pytest.mark.parametrize("query", EMPTY_RESULTS, ids=[q.__name__ for q in EMPTY_RESULTS])
def test_empty_in_empty_out(spark, empty, query):
    assert query(spark, empty).count() == 0


def test_flagship_and_naive_bayes_jobs_report_nothing_scored(spark, empty):
    r = contact_accuracy.entry_contact_accuracy(spark, empty).first()
    assert (r.n_train, r.n_test, r.n_correct, r.accuracy) == (0, 0, 0, None)
    rep = {(x.item, x.detail): x.value for x in jobs.naive_bayes_class_job(spark, empty).collect()}
    assert rep[("rows_in", "")] == 0 and rep[("n_test", "")] == 0


def test_model_fits_refuse_empty_input(spark, empty):
    with pytest.raises(ValueError):
        models.logistic_fit_contact(spark, empty)
    with pytest.raises(ValueError):
        models.forest_fit_contact(spark, empty)
    with pytest.raises(ValueError):
        model_selection.tune_logistic_penalty(spark, empty)
