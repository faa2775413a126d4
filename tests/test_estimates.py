"""Bounded-memory estimates stay within their stated error on the test tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from contactlab.plans import class_file, model_runs, wide_export
from tests.conftest import duck_for


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {r.position: r.approx_distinct for r in wide_export.approx_distinct_wide(spark, folder).collect()}
    exact = {}
    for r in wide_export.distinct_counts_wide(spark, folder).collect():
        exact[r.position] = r.n_distinct
    nulls = {r.position: r.n_null for r in wide_export.null_counts_wide(spark, folder).collect()}
    for p, n in exact.items():
        non_null = n - (1 if nulls[p] > 0 else 0)
        assert abs(got[p] - non_null) <= max(1, 0.05 * non_null), p


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    for r in class_file.approx_feature_quantiles(spark, folder).collect():
        col = r.column_name
        vals = [
            v[0]
            for v in con.sql(
                f"SELECT CAST({col} AS DOUBLE) FROM read_parquet('{folder}/pair_class.parquet') "
                f"WHERE {col} IS NOT NULL AND NOT isnan(CAST({col} AS DOUBLE)) ORDER BY 1"
            ).fetchall()
        ]
        n = len(vals)
        positions = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert positions, (col, r.q)
        assert min(abs(p - r.q * n) for p in positions) <= 0.01 * n, (col, r.q)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_binned_auc_within_bound(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exact = {r[0]: r for r in duck_for(folder).sql(model_runs.ROC_AUC_BY_RUN_SQL).fetchall()}
    for r in model_runs.roc_auc_binned(spark, folder).collect():
        e = exact[r.run_id]
        assert (r.n_pos, r.n_neg) == (e[1], e[2])
        if e[3] is None:
            assert r.auc_estimate is None
        else:
            assert abs(r.auc_estimate - e[3]) <= 0.005
