"""Named stream queries: each runs its job over everything that has landed and
returns the job's output table.

Each call uses a new job folder under the work root.  Calling the ``run_*``
functions again with the same folder resumes from the checkpoints.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from contactlab.plans.models import CONTACT_PREDICTIONS_FOR_FEED_SQL, contact_forest, contact_naive_bayes
from contactlab.operators.naive_bayes import NaiveBayesModel
from contactlab.runtime import fresh_path, read_output
from contactlab.sources.tables import read_table, stream_table, table_schema
from contactlab.streaming import feed_jobs, latest_pairs
from contactlab.streaming.sinks import JobFolders

log = logging.getLogger(__name__)

CLOSED_SCHEMA = StructType([StructField("file", StringType())])
MODEL_SCHEMA = StructType([StructField("model", StringType())])


def _feed_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The score feed as a file stream, in arrival order."""
    return stream_table(spark, data_dir, "pair_score", max_files_per_trigger)


def run_closed(
    spark: SparkSession,
    data_dir: str,
    folders: JobFolders,
    job: Callable[[DataFrame, JobFolders], None],
    close_input: bool = True,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run an event-time job over the feed; with ``close_input``, close the finished feed.

    A replayed feed has an end, but windows only close when later events
    arrive.  Closing appends one row timed after every real event to the
    job's own control folder, which the stream reads beside the feed; the
    watermark then passes every window and the last ones are written.  The
    closing row itself is never counted.  A live feed runs with
    ``close_input=False``.

    Rows that land after the closing row would be dropped as late, so a closed
    job accepts no new files: running it again then raises.
    """
    schema = table_schema(spark, data_dir, "pair_score")
    control = folders.output("control")
    files = sorted(read_table(spark, data_dir, "pair_score").inputFiles())
    closed = read_output(spark, folders.output("closed"), CLOSED_SCHEMA)
    if not closed.isEmpty():
        new = spark.createDataFrame([(f,) for f in files], CLOSED_SCHEMA).join(closed, "file", "left_anti")
        if not new.isEmpty():
            raise ValueError(f"{folders.root} was closed and takes no new files; start a new job folder")
        return
    spark.createDataFrame([], schema).write.mode("ignore").parquet(control)

    def stream() -> DataFrame:
        feed = _feed_stream(spark, data_dir, max_files_per_trigger)
        return feed.unionByName(spark.readStream.schema(schema).parquet(control))

    job(stream(), folders)
    if close_input:
        feed_jobs.closing_rows(spark, schema).write.mode("append").parquet(control)
        job(stream(), folders)
        spark.createDataFrame([(f,) for f in files], CLOSED_SCHEMA).write.parquet(folders.output("closed"))


def run_score_ingest(spark: SparkSession, data_dir: str, folders: JobFolders) -> tuple[DataFrame, DataFrame]:
    feed_jobs.ingest_feed(_feed_stream(spark, data_dir), folders)
    return feed_jobs.ingested(spark, folders, table_schema(spark, data_dir, "pair_score"))


def stream_score_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed rows, appended by the checked ingest stream."""
    valid, _ = run_score_ingest(spark, data_dir, JobFolders(fresh_path(spark, "score-ingest")))
    return valid


def run_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    folders: JobFolders,
    close_input: bool = False,
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Event-hour target counts, and the number of rows without an event time.

    ``close_input`` ends the feed for good and writes its last hours too.
    """
    run_closed(spark, data_dir, folders, feed_jobs.hourly_target_counts, close_input, max_files_per_trigger)
    return feed_jobs.hourly_table(spark, folders), feed_jobs.missing_time_count(spark, folders)


def stream_hourly_target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per event hour and target value, each hour emitted once it is final."""
    counts, _ = run_hourly_counts(spark, data_dir, JobFolders(fresh_path(spark, "hourly-counts")), close_input=True)
    return counts


def fitted_once(spark: SparkSession, folders: JobFolders, fit: Callable[[], str]) -> str:
    """What ``fit`` returned when the job first started: a model as text, or the path where it is saved.

    It is written to the job's folder before the first row is scored, so a job
    that starts again scores with the same model, whatever has become of the
    rows it was fitted on.
    """
    stored = read_output(spark, folders.output("model"), MODEL_SCHEMA)
    if stored.isEmpty():
        spark.createDataFrame([(fit(),)], MODEL_SCHEMA).write.mode("append").parquet(folders.output("model"))
        stored = read_output(spark, folders.output("model"), MODEL_SCHEMA)
    return stored.first().model


def _scored(spark: SparkSession, folders: JobFolders) -> DataFrame:
    scored, skipped = feed_jobs.predictions(spark, folders)
    log.info("contact scoring: %d rows left unscored", skipped.first().n_skipped)
    return scored


def run_contact_scoring(spark: SparkSession, data_dir: str, folders: JobFolders) -> DataFrame:
    """Run (or resume) contact scoring in ``folders``; its predictions so far."""
    stored = fitted_once(spark, folders, lambda: contact_naive_bayes(spark, data_dir).to_json())
    feed_jobs.score_contacts(_feed_stream(spark, data_dir), NaiveBayesModel.from_json(stored), folders)
    return _scored(spark, folders)


def stream_contact_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes contact predictions appended as the feed streams in."""
    return run_contact_scoring(spark, data_dir, JobFolders(fresh_path(spark, "contact-scoring")))


def run_forest_scoring(
    spark: SparkSession, data_dir: str, folders: JobFolders, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run (or resume) contact scoring by the forest in ``folders``; its predictions so far."""

    def fit() -> str:
        path = folders.output(f"forests/{uuid.uuid4().hex[:16]}")
        contact_forest(spark, data_dir).write().save(path)
        return path

    model = PipelineModel.load(fitted_once(spark, folders, fit))
    feed_jobs.score_contacts_by_forest(_feed_stream(spark, data_dir, max_files_per_trigger), model, folders)
    return _scored(spark, folders)


def stream_contact_scoring_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest contact predictions appended as the feed streams in."""
    return run_forest_scoring(spark, data_dir, JobFolders(fresh_path(spark, "forest-scoring")))


def run_null_monitor(
    spark: SparkSession,
    data_dir: str,
    folders: JobFolders,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run (or resume) the arrival-hour NULL monitor in ``folders``; all hours so far."""
    feed_jobs.null_monitor(_feed_stream(spark, data_dir, max_files_per_trigger), folders)
    return feed_jobs.null_monitor_table(spark, folders)


def stream_null_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of the feed per arrival hour."""
    return run_null_monitor(spark, data_dir, JobFolders(fresh_path(spark, "null-monitor")))


def run_late_rows(
    spark: SparkSession,
    data_dir: str,
    folders: JobFolders,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run (or resume) the late-row report in ``folders``; all days so far."""
    feed_jobs.late_rows_daily(_feed_stream(spark, data_dir, max_files_per_trigger), folders)
    return feed_jobs.late_rows_table(spark, folders)


def stream_late_rows_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: rows, rows more than an hour late, and the worst delay in seconds."""
    return run_late_rows(spark, data_dir, JobFolders(fresh_path(spark, "late-rows")))


def run_latest_pairs(
    spark: SparkSession, data_dir: str, folders: JobFolders, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Bring (or go on bringing) the table of newest pair features in ``folders`` up to date; the table so far."""
    latest_pairs.keep_latest_pairs(_feed_stream(spark, data_dir, max_files_per_trigger), folders)
    return latest_pairs.latest_pairs(spark, folders, table_schema(spark, data_dir, "pair_score"))


def stream_latest_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest feed row of each residue pair, whatever order rows arrive in."""
    return run_latest_pairs(spark, data_dir, JobFolders(fresh_path(spark, "latest-pairs")))


STREAM_LATEST_PAIR_FEATURES_SQL = """
SELECT * FROM pair_score
QUALIFY row_number() OVER (
  PARTITION BY protein_id, res_i, res_j
  ORDER BY computed_at DESC NULLS LAST, landed_at DESC NULLS LAST, PSSM_r2_minus1_V DESC NULLS LAST,
           AA_freq_global_F DESC NULLS LAST, PSSM_r2_3_R DESC NULLS LAST, PSSM_r1_0_Q DESC NULLS LAST,
           PSSM_r1_minus1_H DESC NULLS LAST, PSSM_central_1_I DESC NULLS LAST) = 1
"""

STREAM_SCORE_INGEST_SQL = """
SELECT * FROM pair_score
WHERE computed_at IS NOT NULL AND PSSM_r2_minus1_V IS NOT NULL AND AA_freq_global_F IS NOT NULL
  AND NOT isnan(AA_freq_global_F) AND PSSM_r2_3_R IS NOT NULL AND PSSM_r1_0_Q IS NOT NULL
  AND PSSM_r1_minus1_H IS NOT NULL AND PSSM_central_1_I IS NOT NULL
"""

STREAM_HOURLY_TARGET_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, computed_at) AS hour, PSSM_central_1_I AS target_value, count(*) AS n_rows
FROM pair_score WHERE computed_at IS NOT NULL GROUP BY ALL
"""

STREAM_NULL_MONITOR_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, landed_at) AS arrival_hour, count(*) AS n_rows,
       count(*) FILTER (WHERE PSSM_r2_minus1_V IS NULL OR AA_freq_global_F IS NULL OR isnan(AA_freq_global_F)
                          OR PSSM_r2_3_R IS NULL OR PSSM_r1_0_Q IS NULL OR PSSM_r1_minus1_H IS NULL
                          OR PSSM_central_1_I IS NULL) AS n_incomplete,
       count(*) FILTER (WHERE PSSM_central_1_I IS NULL) AS n_no_target,
       count(*) FILTER (WHERE computed_at IS NULL) AS n_no_event_time
FROM pair_score GROUP BY ALL
"""

STREAM_LATE_ROWS_DAILY_SQL = """
SELECT CAST(timezone('UTC', computed_at) AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE floor((epoch_us(landed_at) - epoch_us(computed_at)) / 1e6) > 3600) AS n_late,
       CAST(max(floor((epoch_us(landed_at) - epoch_us(computed_at)) / 1e6)) AS BIGINT) AS max_delay_seconds
FROM pair_score GROUP BY ALL
"""

STREAM_CONTACT_SCORING_SQL = CONTACT_PREDICTIONS_FOR_FEED_SQL
