"""End-to-end jobs: exact counts and laws of their reports."""

from __future__ import annotations

import duckdb
import pytest

from contactlab.plans import contact_accuracy, jobs


def report(df):
    return {(r.item, r.detail): r.value for r in df.collect()}


def class_truth(folder):
    con = duckdb.connect()
    t = f"read_parquet('{folder}/pair_class.parquet')"
    rows_in = con.sql(f"SELECT count(*) FROM {t}").fetchall()[0][0]
    valid = (
        "Class IS NOT NULL AND PSSM_r2_minus1_V IS NOT NULL AND AA_freq_global_F IS NOT NULL "
        "AND NOT isnan(AA_freq_global_F) AND PSSM_r2_3_R IS NOT NULL AND PSSM_r1_0_Q IS NOT NULL "
        "AND PSSM_r1_minus1_H IS NOT NULL AND PSSM_central_1_I IS NOT NULL"
    )
    n_valid, n1 = con.sql(f"SELECT count(*), count(*) FILTER (WHERE Class = 1) FROM {t} WHERE {valid}").fetchall()[0]
    before = dict(con.sql(f"SELECT coalesce(CAST(Class AS VARCHAR), 'null'), count(*) FROM {t} GROUP BY 1").fetchall())
    return rows_in, rows_in - n_valid, n1, before


@pytest.mark.parametrize("job", [jobs.logistic_class_job, jobs.naive_bayes_class_job, jobs.forest_class_job])
def test_class_jobs(spark, odd, job):
    rep = report(job(spark, odd))
    rows_in, invalid, n1, before = class_truth(odd)
    assert rep[("rows_in", "")] == rows_in
    assert rep[("invalid", "")] == invalid
    assert {d: v for (i, d), v in rep.items() if i == "class_before"} == before
    after = {d: v for (i, d), v in rep.items() if i == "class_after"}
    assert after["1"] == n1
    assert abs(rep[("sample_fraction", "")] - n1 / (rows_in - invalid)) < 1e-12
    assert rep[("n_train", "")] + rep[("n_test", "")] == sum(after.values())
    assert ("n_null", "Class") in rep and ("n_distinct", "Class") in rep
    if ("accuracy", "") in rep:
        assert 0.0 <= rep[("accuracy", "")] <= 1.0
        assert abs(rep[("accuracy", "")] + rep[("test_error", "")] - 1.0) < 1e-12
    if ("auc", "train") in rep:
        assert 0.0 <= rep[("auc", "train")] <= 1.0
        hist = [rep[("objective", str(i))] for i in range(11) if ("objective", str(i)) in rep]
        assert all(b <= a + 1e-12 for a, b in zip(hist, hist[1:]))


@pytest.mark.parametrize("job", [jobs.logistic_threshold_job, jobs.naive_bayes_multiclass_job, jobs.forest_banded_job])
def test_score_jobs(spark, odd, job):
    rep = report(job(spark, odd))
    con = duckdb.connect()
    t = f"read_parquet('{odd}/pair_score.parquet')"
    before = dict(con.sql(f"SELECT coalesce(CAST(PSSM_central_1_I AS VARCHAR), 'null'), count(*) FROM {t} GROUP BY 1").fetchall())
    assert {d: v for (i, d), v in rep.items() if i == "target_before"} == before
    valid = (
        "PSSM_r2_minus1_V IS NOT NULL AND AA_freq_global_F IS NOT NULL AND NOT isnan(AA_freq_global_F) "
        "AND PSSM_r2_3_R IS NOT NULL AND PSSM_r1_0_Q IS NOT NULL AND PSSM_r1_minus1_H IS NOT NULL"
    )
    whole = dict(
        con.sql(
            f"SELECT CAST(PSSM_central_1_I AS VARCHAR), count(*) FROM {t} WHERE {valid} "
            "AND PSSM_central_1_I IN (-15, -13, -12, -11, -10, 8, 9) GROUP BY 1"
        ).fetchall()
    )
    after = {d: v for (i, d), v in rep.items() if i == "target_after"}
    for k, v in whole.items():
        assert after[k] == v
    assert after.get("-14", 0) == 0 and after.get("null", 0) == 0
    assert rep[("rows_in", "")] == sum(before.values())
    n_valid = con.sql(f"SELECT count(*) FROM {t} WHERE {valid}").fetchall()[0][0]
    assert rep[("invalid", "")] == sum(before.values()) - n_valid


def test_forest_report_shape(spark, small):
    rep = report(jobs.forest_banded_job(spark, small))
    assert rep[("num_trees", "")] == 10 and rep[("num_features", "")] == 5


def test_entry_beats_majority_guess(spark, medium):
    r = contact_accuracy.entry_contact_accuracy(spark, medium).first()
    con = duckdb.connect()
    share0 = con.sql(
        f"SELECT avg(CASE WHEN Class = 0 THEN 1.0 ELSE 0.0 END) FROM read_parquet('{medium}/pair_class.parquet') WHERE Class IS NOT NULL"
    ).fetchall()[0][0]
    assert 0.0 <= r.accuracy <= 1.0
    assert r.accuracy > share0
    _, invalid, _, before = class_truth(medium)
    n_valid = sum(before.values()) - invalid
    assert abs(r.n_test - 0.2 * n_valid) < 5 * (0.16 * n_valid) ** 0.5


def test_flagship_equals_brute_force_naive_bayes(spark, small):
    import numpy as np

    from contactlab.columns import CLASS, FEATURES
    from contactlab.sources.tables import read_table

    pairs = read_table(spark, small, "pair_class")
    train_df, test_df = contact_accuracy.balanced_parts(pairs)
    train = np.array([[float(r[f]) for f in FEATURES] + [r[CLASS]] for r in train_df.collect()])
    test = np.array([[float(r[f]) for f in FEATURES] + [r[CLASS]] for r in test_df.collect()])
    x, y = train[:, :-1], train[:, -1]
    lo, hi = x.min(axis=0), x.max(axis=0)
    span = np.where(hi > lo, hi - lo, 1.0)

    def scale(m):
        s = np.clip((m - lo) / span, 0.0, 1.0)
        return np.where(hi > lo, s, 0.5)

    xs = scale(x)
    log_prior, theta = [], []
    for k in (0, 1):
        rows = xs[y == k]
        log_prior.append(np.log((len(rows) + 1.3) / (len(xs) + 2 * 1.3)))
        sums = rows.sum(axis=0)
        theta.append(np.log((sums + 1.3) / (sums.sum() + len(FEATURES) * 1.3)))
    scores = np.array(log_prior)[None, :] + scale(test[:, :-1]) @ np.array(theta).T
    predicted = np.where(scores[:, 1] > scores[:, 0], 1, 0)
    expected = int((predicted == test[:, -1]).sum())
    r = contact_accuracy.entry_contact_accuracy(spark, small).first()
    assert (r.n_train, r.n_test) == (len(train), len(test))
    assert r.n_correct == expected


def test_class_job_rebalancing_options(spark, small):
    from contactlab.sources.tables import read_table

    pairs = read_table(spark, small, "pair_class")
    rows_in, invalid, n1, _ = class_truth(small)
    rep = report(jobs.run_naive_bayes_class(pairs, ratio="balanced", rebalance="train").report)
    after = {d: v for (i, d), v in rep.items() if i == "class_after"}
    # Contacts are all kept; only train non-contacts are thinned, so test keeps its mix.
    assert after["1"] == n1
    n0 = rows_in - invalid - n1
    assert rep[("sample_fraction", "")] == min(1.0, n1 / n0)
    assert after["0"] > n0 * rep[("sample_fraction", "")]
    with pytest.raises(ValueError):
        jobs.run_forest_class(pairs, rebalance="sometimes")
