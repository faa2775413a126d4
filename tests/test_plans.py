"""Physical plans: pushdown, pruning, single scans and no Python in the hot path."""

from __future__ import annotations

from contactlab.plans import class_file, contact_accuracy, model_runs, score_feed


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_reaches_the_scan(spark, small):
    p = plan(class_file.filter_contacts(spark, small))
    assert "PushedFilters: [IsNotNull(Class), EqualTo(Class,1)]" in p


def test_projection_is_pruned(spark, small):
    p = plan(class_file.class_distribution(spark, small))
    assert "ReadSchema: struct<Class:int>" in p


def test_stratified_downsample_scans_once(spark, small):
    p = plan(score_feed.stratified_downsample_score(spark, small))
    assert p.count("FileScan parquet") == 1


def test_no_python_udfs(spark, small):
    for df in [
        contact_accuracy.entry_contact_accuracy(spark, small),
        model_runs.roc_auc_by_run(spark, small),
        score_feed.decode_score_labels(spark, small),
    ]:
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_roc_windows_are_partitioned(spark, small):
    p = plan(model_runs.roc_curve_by_run(spark, small))
    assert "Window" in p
    assert "SinglePartition" not in p


SCAN_QUERIES = [
    class_file.filter_contacts,
    class_file.class_distribution,
    class_file.class_share,
    class_file.null_counts_class,
    class_file.distinct_counts_class,
    class_file.summary_stats_class,
    class_file.class_balance_by_protein,
    class_file.contact_share_by_family,
    class_file.train_test_split_class,
    class_file.assemble_class_examples,
    class_file.union_pair_features,
    score_feed.binarize_score,
    score_feed.band_score,
    score_feed.band_distribution,
    score_feed.stratified_downsample_score,
    model_runs.accuracy_by_run,
    model_runs.confusion_counts_by_run,
    model_runs.band_recall_by_run,
    model_runs.accuracy_by_run_month,
    model_runs.roc_auc_binned,
]


def test_plans_stay_in_the_jvm_and_scan_each_table_once(spark, small):
    for q in SCAN_QUERIES:
        p = plan(q(spark, small))
        assert "EvalPython" not in p and "InPandas" not in p, q.__name__
        tables = [t for t in ["pair_class.parquet", "pair_score.parquet", "model_outputs.parquet", "proteins.parquet"] if t in p]
        for t in tables:
            assert p.count(t + "]") <= 1 or p.count("ReusedExchange") > 0, q.__name__


def test_windows_over_rows_are_partitioned(spark, small):
    for q in [model_runs.roc_curve_by_run, model_runs.roc_auc_by_run, model_runs.roc_auc_binned]:
        p = plan(q(spark, small))
        for line in p.splitlines():
            if "Window [" in line:
                assert "windowspecdefinition(run_id" in line, (q.__name__, line)


def test_pairs_are_aggregated_before_they_meet_chains(spark, small):
    p = plan(class_file.contact_share_by_family(spark, small))
    join_at = min(i for i in (p.find("BroadcastHashJoin"), p.find("SortMergeJoin")) if i >= 0)
    assert "partial_count" in p[join_at:]


def test_hot_keys_are_combined_map_side(spark, small):
    p = plan(class_file.class_balance_by_protein(spark, small))
    assert "partial_count" in p and p.index("Exchange") < p.index("partial_count")


def test_dimension_join_same_rows_either_way(spark, small):
    from contactlab.operators.joins import join_dimension
    from tests.helpers import bag

    pairs = spark.read.parquet(f"{small}/pair_class.parquet").select("protein_id", "res_j")
    chains = spark.read.parquet(f"{small}/proteins.parquet").select("protein_id", "seq_length")
    broadcast = join_dimension(pairs, chains, ["protein_id"])
    shuffled = join_dimension(pairs, chains, ["protein_id"], max_rows=0)
    assert "BroadcastExchange" in plan(broadcast)
    assert bag(broadcast.collect()) == bag(shuffled.collect())
