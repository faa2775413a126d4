"""Stream jobs: final results, quarantine, and restarts that change nothing."""

from __future__ import annotations

import tempfile

import pytest

from pyspark.sql import functions as F

from contactlab.plans import models
from contactlab.sources.tables import read_table, table_schema
from contactlab.streaming import feed_jobs, latest_pairs
from contactlab.streaming import queries as streams
from contactlab.streaming.csv_ingest import ingest_csv_folder, ingested_table
from contactlab.streaming.sinks import JobFolders
from tests.helpers import bag


def folders() -> JobFolders:
    return JobFolders(tempfile.mkdtemp(prefix="contactlab-stream-"))


def test_ingest_splits_valid_and_quarantine_and_resumes(spark, odd):
    f = folders()
    valid, quarantine = streams.run_score_ingest(spark, odd, f)
    n_in = read_table(spark, odd, "pair_score").count()
    n_valid, n_bad = valid.count(), quarantine.count()
    assert n_valid + n_bad == n_in
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert None not in reasons and "computed_at is NULL" in reasons
    # A second run over the same checkpoint finds nothing new.
    valid2, quarantine2 = streams.run_score_ingest(spark, odd, f)
    assert (valid2.count(), quarantine2.count()) == (n_valid, n_bad)


def test_hourly_counts_exact_and_restart_stable(spark, odd):
    f = folders()
    counts, missing = streams.run_hourly_counts(spark, odd, f, close_input=True)
    first = bag(counts.collect())
    feed = read_table(spark, odd, "pair_score")
    assert missing.first()["n_no_event_time"] == feed.where(F.col("computed_at").isNull()).count()
    assert sum(r[2] for r in first) == feed.where(F.col("computed_at").isNotNull()).count()
    keys = [(r[0], r[1]) for r in first]
    assert len(keys) == len(set(keys))
    counts2, _ = streams.run_hourly_counts(spark, odd, f, close_input=True)
    assert bag(counts2.collect()) == first


def test_stream_scoring_equals_batch_scoring(spark, small):
    streamed = streams.run_contact_scoring(spark, small, folders())
    batch = models.contact_predictions_for_feed(spark, small)
    assert bag(streamed.collect()) == bag(batch.collect())


def test_monitors_cover_every_row(spark, odd):
    n = read_table(spark, odd, "pair_score").count()
    nulls = streams.stream_null_monitor(spark, odd)
    r = nulls.agg(F.sum("n_rows"), F.max(F.col("n_incomplete") - F.col("n_rows"))).first()
    assert r[0] == n and r[1] <= 0
    late = streams.stream_late_rows_daily(spark, odd)
    assert late.agg(F.sum("n_rows")).first()[0] == n
    null_day = late.where(F.col("day").isNull()).first()
    assert null_day.n_late == 0 and null_day.max_delay_seconds is None


def test_csv_ingest_reads_each_file_once(spark, small, tmp_path):
    schema = table_schema(spark, small, "pair_class")
    pairs = read_table(spark, small, "pair_class")
    watch = str(tmp_path / "landing")
    f = JobFolders(str(tmp_path / "job"))
    half = F.pmod(F.xxhash64(*pairs.columns), F.lit(2))
    pairs.where(half == 0).repartition(2).write.option("nanValue", "NaN").csv(watch)
    ingest_csv_folder(spark, watch, schema, f)
    first = ingested_table(spark, f, schema).count()
    pairs.where(half == 1).repartition(2).write.mode("append").option("nanValue", "NaN").csv(watch)
    ingest_csv_folder(spark, watch, schema, f)
    ingest_csv_folder(spark, watch, schema, f)
    out = ingested_table(spark, f, schema)
    assert first < out.count() == pairs.count()
    assert bag(out.collect()) == bag(pairs.collect())


def test_validity_reason_is_first_failing_check(spark):
    from contactlab.functions.predicates import first_failure

    cols = "PSSM_r2_minus1_V int, AA_freq_global_F double, PSSM_r2_3_R int, PSSM_r1_0_Q int, PSSM_r1_minus1_H int, PSSM_central_1_I int"
    df = spark.createDataFrame(
        [(None, None, 1, 1, 1, 1), (1, float("nan"), 1, 1, 1, None), (1, 0.5, 1, 1, 1, 1)], cols
    ).withColumn("computed_at", F.when(F.col("PSSM_r2_minus1_V").isNull(), F.lit(None)).otherwise(F.current_timestamp()))
    got = [r[0] for r in df.select(first_failure(df, feed_jobs.validity_checks(df))).collect()]
    assert got == ["computed_at is NULL", "AA_freq_global_F is NULL or NaN", None]


def test_feed_stored_as_folder_of_parts(spark, small, tmp_path):
    data = str(tmp_path / "data")
    read_table(spark, small, "pair_score").repartition(3).write.parquet(f"{data}/pair_score.parquet")
    valid, quarantine = streams.run_score_ingest(spark, data, folders())
    assert valid.count() + quarantine.count() == read_table(spark, small, "pair_score").count()


def test_monitors_restart_without_double_counting(spark, odd):
    f = folders()
    first = bag(streams.run_null_monitor(spark, odd, f).collect())
    again = bag(streams.run_null_monitor(spark, odd, f).collect())
    assert first == again
    g = folders()
    days = bag(streams.run_late_rows(spark, odd, g).collect())
    assert bag(streams.run_late_rows(spark, odd, g).collect()) == days


def test_monitors_pass_over_attempts_that_broke_off(spark, odd):
    f = folders()
    before = bag(streams.run_null_monitor(spark, odd, f).collect())
    # made up: the same batch, left half written by an attempt that never finished
    path = f.output("null_monitor")
    broken = spark.read.parquet(path).limit(1).withColumn("attempt", F.lit("z"))
    spark.createDataFrame(broken.collect(), broken.schema).write.mode("append").parquet(path)
    assert bag(feed_jobs.null_monitor_table(spark, f).collect()) == before


def test_scoring_counts_skipped_rows(spark, odd):
    f = folders()
    scored = streams.run_contact_scoring(spark, odd, f)
    _, skipped = feed_jobs.predictions(spark, f)
    n = read_table(spark, odd, "pair_score").count()
    assert scored.count() + skipped.first()["n_skipped"] == n


def test_csv_ingest_flags_malformed_lines(spark, small, tmp_path):
    from contactlab.streaming.csv_ingest import malformed_count

    schema = table_schema(spark, small, "pair_class")
    watch = tmp_path / "landing"
    watch.mkdir()
    # Made-up lines: one well formed, one with a field missing, one with a word for a number.
    (watch / "a.csv").write_text("1,0.5,2,3,4,5,1,7,1,9\n1,0.5,2,3,4,5,1,7,1\n1,abc,2,3,4,5,0,7,1,9\n")
    f = JobFolders(str(tmp_path / "job"))
    ingest_csv_folder(spark, str(watch), schema, f)
    assert ingested_table(spark, f, schema).count() == 3
    assert malformed_count(spark, f, schema).first()[0] == 2


@pytest.fixture(scope="module")
def feed_in_files(spark, medium, tmp_path_factory):
    """The medium feed as four files landing one after another in arrival order."""
    data = str(tmp_path_factory.mktemp("feed-files"))
    stamped = read_table(spark, medium, "pair_score").withColumn("_t", F.unix_micros("landed_at"))
    cuts = stamped.approxQuantile("_t", [0.25, 0.5, 0.75], 0.0)
    bounds = [None] + cuts + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = stamped
        if lo is not None:
            part = part.where(F.col("_t") > lo)
        if hi is not None:
            part = part.where(F.col("_t") <= hi)
        part.drop("_t").coalesce(1).write.mode("append").parquet(f"{data}/pair_score.parquet")
    return data


@pytest.mark.parametrize(
    "run,sql",
    [
        (lambda s, d, f: streams.run_hourly_counts(s, d, f, True, 1)[0], streams.STREAM_HOURLY_TARGET_COUNTS_SQL),
        (lambda s, d, f: streams.run_null_monitor(s, d, f, max_files_per_trigger=1), streams.STREAM_NULL_MONITOR_SQL),
        (lambda s, d, f: streams.run_late_rows(s, d, f, max_files_per_trigger=1), streams.STREAM_LATE_ROWS_DAILY_SQL),
    ],
    ids=["hourly", "null_monitor", "late_rows"],
)
def test_event_time_jobs_over_many_micro_batches(spark, medium, feed_in_files, run, sql):
    from tests.conftest import duck_for

    got = run(spark, feed_in_files, folders())
    want = duck_for(medium).sql(sql).fetchall()
    assert bag(got.collect()) == bag(want)


def test_ingest_resumes_as_files_land(spark, medium, tmp_path):
    from tests.conftest import duck_for

    data = str(tmp_path / "data")
    stamped = read_table(spark, medium, "pair_score").withColumn("_t", F.unix_micros("landed_at"))
    cut = stamped.approxQuantile("_t", [0.5], 0.0)[0]
    f = folders()
    stamped.where(F.col("_t") <= cut).drop("_t").write.parquet(f"{data}/pair_score.parquet")
    first, _ = streams.run_score_ingest(spark, data, f)
    n_first = first.count()
    stamped.where(F.col("_t") > cut).drop("_t").write.mode("append").parquet(f"{data}/pair_score.parquet")
    valid, quarantine = streams.run_score_ingest(spark, data, f)
    assert 0 < n_first < valid.count()
    assert bag(valid.collect()) == bag(duck_for(medium).sql(streams.STREAM_SCORE_INGEST_SQL).fetchall())
    assert valid.count() + quarantine.count() == stamped.count()


def _halves(spark, folder):
    """The feed cut in two, the later half first, and a quarter of it landing 200 days late."""
    feed = read_table(spark, folder, "pair_score")
    draw = F.pmod(F.xxhash64(*feed.columns), F.lit(4))
    late = F.when(draw == 0, F.col("landed_at") + F.expr("INTERVAL 200 DAYS")).otherwise(F.col("landed_at"))
    return feed.where(draw < 2).withColumn("landed_at", late), feed.where(draw >= 2)


def test_monitors_keep_rows_that_land_late_or_after_a_stop(spark, small, tmp_path):
    data, n = str(tmp_path / "data"), read_table(spark, small, "pair_score").count()
    first, second = _halves(spark, small)
    f, g = folders(), folders()
    for part in (first, second):
        part.coalesce(1).write.mode("append").parquet(f"{data}/pair_score.parquet")
        hours, days = streams.run_null_monitor(spark, data, f), streams.run_late_rows(spark, data, g)
    assert hours.agg(F.sum("n_rows")).first()[0] == n
    assert days.agg(F.sum("n_rows")).first()[0] == n
    assert days.agg(F.max("max_delay_seconds")).first()[0] >= 200 * 86400


def test_hourly_counts_resume_and_refuse_files_after_closing(spark, small, tmp_path):
    data, feed = str(tmp_path / "data"), read_table(spark, small, "pair_score")
    timed = feed.where(F.col("computed_at").isNotNull()).count()
    half = F.pmod(F.xxhash64(*feed.columns), F.lit(2))
    f = folders()
    cut = feed.select(F.unix_micros("landed_at").alias("t")).approxQuantile("t", [0.5], 0.0)[0]
    early = F.unix_micros("landed_at") <= cut
    feed.where(early).coalesce(1).write.parquet(f"{data}/pair_score.parquet")
    streams.run_hourly_counts(spark, data, f)
    feed.where(~early).coalesce(1).write.mode("append").parquet(f"{data}/pair_score.parquet")
    counts, _ = streams.run_hourly_counts(spark, data, f, close_input=True)
    assert counts.agg(F.sum("n_rows")).first()[0] == timed
    feed.where(half == 0).coalesce(1).write.mode("append").parquet(f"{data}/pair_score.parquet")
    with pytest.raises(ValueError, match="closed"):
        streams.run_hourly_counts(spark, data, f)


@pytest.fixture
def odd_feed_in_files(spark, odd, tmp_path):
    """The tables with a feed that lands in several files."""
    read_table(spark, odd, "pair_class").write.parquet(str(tmp_path / "pair_class.parquet"))
    read_table(spark, odd, "pair_score").repartition(7).write.parquet(str(tmp_path / "pair_score.parquet"))
    return str(tmp_path)


def test_restarted_scoring_keeps_its_model(spark, small, odd_feed_in_files):
    for run in (streams.run_forest_scoring, streams.run_contact_scoring):
        f = folders()
        before = run(spark, odd_feed_in_files, f).collect()
        # the rows that the model was fitted on change, and more of the feed lands
        changed = read_table(spark, small, "pair_class").withColumn("Class", 1 - F.col("Class")).collect()
        schema = table_schema(spark, small, "pair_class")
        spark.createDataFrame(changed, schema).write.mode("overwrite").parquet(odd_feed_in_files + "/pair_class.parquet")
        late = read_table(spark, odd_feed_in_files, "pair_score").limit(200).collect()
        spark.createDataFrame(late, table_schema(spark, small, "pair_score")).write.mode("append").parquet(odd_feed_in_files + "/pair_score.parquet")
        after = run(spark, odd_feed_in_files, f).collect()
        seen = {bag([r])[0] for r in before}
        assert len(before) < len(after) <= len(before) + 200
        assert all(bag([r])[0] in seen for r in after)


def test_forest_stream_scores_the_rows_that_naive_bayes_scores(spark, odd):
    by_forest = streams.stream_contact_scoring_forest(spark, odd)
    assert by_forest.where("(prediction = 1) <> (prob_contact > 0.5)").count() == 0
    key = ["protein_id", "res_i", "res_j", "computed_at"]
    assert bag(by_forest.select(*key).collect()) == bag(models.contact_predictions_for_feed(spark, odd).select(*key).collect())


@pytest.mark.parametrize("merge_every", [2, 16])
def test_latest_pairs_in_small_batches(spark, odd, odd_feed_in_files, merge_every):
    want = bag(streams.stream_latest_pair_features(spark, odd).collect())
    f = folders()
    feed = streams._feed_stream(spark, odd_feed_in_files, 1)
    latest_pairs.keep_latest_pairs(feed, f, merge_every=merge_every)
    schema = table_schema(spark, odd, "pair_score")
    assert bag(latest_pairs.latest_pairs(spark, f, schema).collect()) == want
    assert len(latest_pairs.live_segments(spark, f)) == (3 if merge_every == 2 else 7)
    # started again, and a batch written twice, as after a failure
    latest_pairs.keep_latest_pairs(streams._feed_stream(spark, odd_feed_in_files, 1), f, merge_every=merge_every)
    latest_pairs._add_segment(read_table(spark, odd, "pair_score").limit(100), f, 7, 7)
    assert bag(latest_pairs.latest_pairs(spark, f, schema).collect()) == want
