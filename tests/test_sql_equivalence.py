"""Every query with a SQL statement beside it returns the same rows as DuckDB running it."""

from __future__ import annotations

import math
import os

import pytest

from contactlab.plans import class_file, contact_maps, drift, model_runs, models, quality, score_feed, training_sets, wide_export
from contactlab.streaming import queries as streams
from tests.conftest import duck_for
from tests.helpers import bag

CASES = [
    (class_file.write_class_csv, class_file.WRITE_CLASS_CSV_SQL),
    (class_file.preview_class_rows, class_file.PREVIEW_CLASS_ROWS_SQL),
    (class_file.filter_contacts, class_file.FILTER_CONTACTS_SQL),
    (class_file.union_pair_features, class_file.UNION_PAIR_FEATURES_SQL),
    (class_file.table_row_counts, class_file.TABLE_ROW_COUNTS_SQL),
    (class_file.assemble_class_examples, class_file.ASSEMBLE_CLASS_EXAMPLES_SQL),
    (class_file.null_counts_class, class_file.NULL_COUNTS_CLASS_SQL),
    (class_file.distinct_counts_class, class_file.DISTINCT_COUNTS_CLASS_SQL),
    (class_file.class_distribution, class_file.CLASS_DISTRIBUTION_SQL),
    (class_file.class_share, class_file.CLASS_SHARE_SQL),
    (class_file.summary_stats_class, class_file.SUMMARY_STATS_CLASS_SQL),
    (class_file.class_balance_by_protein, class_file.CLASS_BALANCE_BY_PROTEIN_SQL),
    (class_file.contact_share_by_family, class_file.CONTACT_SHARE_BY_FAMILY_SQL),
    (score_feed.assemble_score_examples, score_feed.ASSEMBLE_SCORE_EXAMPLES_SQL),
    (score_feed.score_distribution, score_feed.SCORE_DISTRIBUTION_SQL),
    (score_feed.binarize_score, score_feed.BINARIZE_SCORE_SQL),
    (score_feed.band_score, score_feed.BAND_SCORE_SQL),
    (score_feed.index_score_labels, score_feed.INDEX_SCORE_LABELS_SQL),
    (score_feed.band_distribution, score_feed.BAND_DISTRIBUTION_SQL),
    (model_runs.roc_curve_by_run, model_runs.ROC_CURVE_BY_RUN_SQL),
    (model_runs.roc_auc_by_run, model_runs.ROC_AUC_BY_RUN_SQL),
    (model_runs.accuracy_by_run, model_runs.ACCURACY_BY_RUN_SQL),
    (model_runs.test_error_by_run, model_runs.TEST_ERROR_BY_RUN_SQL),
    (model_runs.confusion_counts_by_run, model_runs.CONFUSION_COUNTS_BY_RUN_SQL),
    (model_runs.band_recall_by_run, model_runs.BAND_RECALL_BY_RUN_SQL),
    (model_runs.accuracy_by_run_month, model_runs.ACCURACY_BY_RUN_MONTH_SQL),
    (wide_export.extract_class_columns, wide_export.EXTRACT_CLASS_COLUMNS_SQL),
    (wide_export.extract_score_columns, wide_export.EXTRACT_SCORE_COLUMNS_SQL),
    (wide_export.null_counts_wide, wide_export.NULL_COUNTS_WIDE_SQL),
    (wide_export.distinct_counts_wide, wide_export.DISTINCT_COUNTS_WIDE_SQL),
    (models.naive_bayes_fit_contact, models.NAIVE_BAYES_FIT_CONTACT_SQL),
    (streams.stream_score_ingest, streams.STREAM_SCORE_INGEST_SQL),
    (streams.stream_hourly_target_counts, streams.STREAM_HOURLY_TARGET_COUNTS_SQL),
    (streams.stream_null_monitor, streams.STREAM_NULL_MONITOR_SQL),
    (streams.stream_late_rows_daily, streams.STREAM_LATE_ROWS_DAILY_SQL),
    (quality.pair_label_conflicts, quality.PAIR_LABEL_CONFLICTS_SQL),
    (quality.pairs_outside_chain, quality.PAIRS_OUTSIDE_CHAIN_SQL),
    (quality.chain_length_mismatches, quality.CHAIN_LENGTH_MISMATCHES_SQL),
    (wide_export.index_wide_categorical, wide_export.INDEX_WIDE_CATEGORICAL_SQL),
    (score_feed.decode_score_labels, score_feed.DECODE_SCORE_LABELS_SQL),
    (score_feed.scale_score_by_class_range, score_feed.SCALE_SCORE_BY_CLASS_RANGE_SQL),
    (class_file.minmax_scale_class, class_file.MINMAX_SCALE_CLASS_SQL),
    (models.contact_predictions_for_feed, models.CONTACT_PREDICTIONS_FOR_FEED_SQL),
    (models.naive_bayes_fit_multiclass, models.NAIVE_BAYES_FIT_MULTICLASS_SQL),
    (streams.stream_contact_scoring, streams.STREAM_CONTACT_SCORING_SQL),
    (streams.stream_latest_pair_features, streams.STREAM_LATEST_PAIR_FEATURES_SQL),
    (drift.feature_drift_by_month, drift.FEATURE_DRIFT_BY_MONTH_SQL),
    (model_runs.roc_auc_intervals, model_runs.ROC_AUC_INTERVALS_SQL),
    (contact_maps.top_contact_precision, contact_maps.TOP_CONTACT_PRECISION_SQL),
    (training_sets.clean_class_file, training_sets.CLEAN_CLASS_FILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = bag(query(spark, folder).collect())
    want = bag(duck_for(folder).sql(sql).fetchall())
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_profile_wide_within_tolerance(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got = {r[0]: r for r in wide_export.column_profile_wide(spark, folder).collect()}
    want = {r[0]: r for r in duck_for(folder).sql(wide_export.COLUMN_PROFILE_WIDE_SQL).fetchall()}
    assert got.keys() == want.keys()
    for pos, w in want.items():
        g = got[pos]
        assert tuple(g[1:5]) == tuple(w[1:5])
        for a, b in zip(g[5:], w[5:]):
            assert (a is None and b is None) or (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    nulls = {r.position: r.n_null for r in wide_export.null_counts_wide(spark, folder).collect()}
    distinct = {r.position: r.n_distinct for r in wide_export.distinct_counts_wide(spark, folder).collect()}
    assert all(got[p].n_null == nulls[p] and got[p].n_distinct == distinct[p] for p in got)
