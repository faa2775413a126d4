"""Stream jobs over the score feed: ingest, event-hour counts, scoring, monitors.

The feed is read as a file stream in arrival order.  ``once=True`` processes
everything that has landed and stops (``availableNow``); a long-running
deployment passes ``once=False`` for a processing-time trigger instead.

Outputs are only ever appended to, and each micro-batch counts exactly once.
Event-hour counts use a watermark and write an hour when it is final; the
monitors write the counts of each micro-batch and add them up when read, so
they keep every row however late it lands.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from contactlab.columns import FEATURES, PAIR_KEY, SCORE_TARGET
from contactlab.functions.calendar import seconds_between, utc_date
from contactlab.functions.predicates import all_usable, first_failure, usable
from contactlab.operators import forest
from contactlab.operators.naive_bayes import NaiveBayesModel
from contactlab.runtime import read_output
from contactlab.streaming.sinks import JobFolders, finish

# Time past any real one; a row carrying it closes the event-time windows of a
# replayed, finished feed and is never counted.
END_OF_INPUT = "9999-12-31 00:00:00"


def _end() -> F.Column:
    return F.to_timestamp(F.lit(END_OF_INPUT))


def _append(df: DataFrame, folders: JobFolders, name: str, once: bool, partition_by: list[str] | None = None):
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", folders.output(name))
        .option("checkpointLocation", folders.checkpoint(name))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def closing_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row whose event and arrival times lie after every real one."""
    df = spark.createDataFrame([tuple(None for _ in schema.fields)], schema)
    return df.withColumn("computed_at", _end()).withColumn("landed_at", _end())


# --------------------------------------------------------------------------- ingest


def validity_checks(df: DataFrame) -> list[tuple[str, object]]:
    """Checks in the order they are reported: event time, then each feature."""
    checks = [("computed_at is NULL", F.col("computed_at").isNotNull())]
    checks += [(f"{f} is NULL or NaN", usable(df, f)) for f in FEATURES]
    return checks


def ingest_feed(feed: DataFrame, folders: JobFolders, once: bool = True) -> list:
    """Append every feed row to ``checked``, under ``outcome=valid`` or ``outcome=quarantine``.

    A row is valid when ``computed_at`` is set and no feature is NULL or NaN;
    a quarantined row carries the first failing check in ``reason``.
    """
    reason = first_failure(feed, validity_checks(feed))
    checked = feed.withColumn("reason", reason).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    )
    return finish([_append(checked, folders, "checked", once, ["outcome"])], once)


def ingested(spark: SparkSession, folders: JobFolders, feed_schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Valid rows (the feed's columns) and quarantined rows (plus ``reason``)."""
    schema = T.StructType(
        list(feed_schema.fields) + [T.StructField("reason", T.StringType()), T.StructField("outcome", T.StringType())]
    )
    checked = read_output(spark, folders.output("checked"), schema)
    valid = checked.where(F.col("outcome") == "valid").select(*feed_schema.fieldNames())
    quarantine = checked.where(F.col("outcome") == "quarantine").select(*feed_schema.fieldNames(), "reason")
    return valid, quarantine


# --------------------------------------------------------------------------- event-hour counts


def hourly_target_counts(feed: DataFrame, folders: JobFolders, lateness: str = "4 days", once: bool = True) -> list:
    """Rows per event hour and target, each hour written once after it is final.

    The watermark trails the latest event time by ``lateness``; an hour is
    written when the watermark passes its end, and its state is dropped.  Rows
    without an event time go, as their pair key, to ``no_event_time``.
    """
    counted = (
        feed.withWatermark("computed_at", lateness)
        .where(F.col("computed_at") < _end())
        .groupBy(F.window("computed_at", "1 hour").alias("w"), F.col(SCORE_TARGET).alias("target_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.col("w.start").alias("hour"), "target_value", "n_rows")
    )
    missing = feed.where(F.col("computed_at").isNull()).select(*PAIR_KEY, "landed_at")
    return finish([_append(counted, folders, "hourly", once), _append(missing, folders, "no_event_time", once)], once)


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("target_value", T.IntegerType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


# --------------------------------------------------------------------------- scoring


def score_contacts(feed: DataFrame, model: NaiveBayesModel, folders: JobFolders, once: bool = True) -> list:
    """Append naive Bayes contact predictions of every scorable feed row.

    Rows with a NULL or NaN feature are not scored; they are written with
    ``outcome=skipped`` and no prediction, so they can be counted.
    """
    ok = all_usable(feed, FEATURES)
    return _append_scores(feed, ok, model.probability_of_label(1), model.predicted_label().cast("int"), folders, once)


def _append_scores(rows: DataFrame, ok: Column, probability: Column, prediction: Column, folders: JobFolders, once: bool) -> list:
    scored = rows.select(
        *PAIR_KEY,
        "computed_at",
        F.when(ok, probability).alias("prob_contact"),
        F.when(ok, prediction).alias("prediction"),
        F.when(ok, F.lit("scored")).otherwise(F.lit("skipped")).alias("outcome"),
    )
    return finish([_append(scored, folders, "scored", once, ["outcome"])], once)


def score_contacts_by_forest(feed: DataFrame, model: PipelineModel, folders: JobFolders, once: bool = True) -> list:
    """Append forest contact predictions of every scorable feed row; others are written as in ``score_contacts``."""
    ok = all_usable(feed, FEATURES)
    # the forest takes no missing values; rows that have any pass through it as zeros and lose their score
    filled = [F.when(ok, F.col(f)).otherwise(F.lit(0)).alias(f) for f in FEATURES]
    passed = model.transform(feed.select(*PAIR_KEY, "computed_at", ok.alias("_ok"), *filled))
    probability = forest.probability_of_class_1()
    return _append_scores(passed, F.col("_ok"), probability, (probability > 0.5).cast("int"), folders, once)


PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("protein_id", T.LongType()),
        T.StructField("res_i", T.IntegerType()),
        T.StructField("res_j", T.IntegerType()),
        T.StructField("computed_at", T.TimestampType()),
        T.StructField("prob_contact", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
    ]
)


def predictions(spark: SparkSession, folders: JobFolders) -> tuple[DataFrame, DataFrame]:
    """Scored rows, and the count of rows left unscored."""
    schema = T.StructType(list(PREDICTION_SCHEMA.fields) + [T.StructField("outcome", T.StringType())])
    out = read_output(spark, folders.output("scored"), schema)
    scored = out.where(F.col("outcome") == "scored").select(*PREDICTION_SCHEMA.fieldNames())
    skipped = out.where(F.col("outcome") == "skipped").agg(F.count(F.lit(1)).alias("n_skipped"))
    return scored, skipped


# --------------------------------------------------------------------------- monitors


def _count_batches(
    feed: DataFrame, folders: JobFolders, name: str, counts: Callable[[DataFrame], DataFrame], once: bool
) -> StreamingQuery:
    """Append each micro-batch's own counts; readers add them up, so no row is ever too late.

    A batch that is run again after a failure is written once more under a new
    attempt.  An attempt is noted as finished once all its counts are in place,
    and readers take one finished attempt of each batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        marks = {"batch_id": F.lit(batch_id).cast("bigint"), "attempt": F.lit(uuid.uuid4().hex)}
        counts(batch).withColumns(marks).write.mode("append").parquet(folders.output(name))
        finished = batch.sparkSession.range(0, 1, 1, 1).withColumns(marks).drop("id")
        finished.write.mode("append").parquet(folders.output(f"{name}_finished"))

    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", folders.checkpoint(name))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def _batch_counts(spark: SparkSession, folders: JobFolders, name: str, schema: T.StructType) -> DataFrame:
    marks = [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]
    written = read_output(spark, folders.output(name), T.StructType(list(schema.fields) + marks))
    finished = read_output(spark, folders.output(f"{name}_finished"), T.StructType(marks))
    chosen = finished.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return written.join(chosen, ["batch_id", "attempt"]).select(*schema.fieldNames())


def null_monitor(feed: DataFrame, folders: JobFolders, once: bool = True) -> list:
    """Per arrival hour: rows, rows missing a feature, missing target, missing event time."""

    def counts(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.window("landed_at", "1 hour").start.alias("arrival_hour")).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(~all_usable(batch, FEATURES)).alias("n_incomplete"),
            F.count_if(F.col(SCORE_TARGET).isNull()).alias("n_no_target"),
            F.count_if(F.col("computed_at").isNull()).alias("n_no_event_time"),
        )

    return finish([_count_batches(feed, folders, "null_monitor", counts, once)], once)


def late_rows_daily(feed: DataFrame, folders: JobFolders, late_after_seconds: int = 3600, once: bool = True) -> list:
    """Per event day: rows, rows landing more than an hour late, and the worst delay.

    Rows without an event time form the NULL day.
    """
    delay = seconds_between(F.col("landed_at"), F.col("computed_at"))

    def counts(batch: DataFrame) -> DataFrame:
        return batch.groupBy(utc_date(F.col("computed_at")).alias("day")).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(delay > F.lit(late_after_seconds)).alias("n_late"),
            F.max(delay).cast("bigint").alias("max_delay_seconds"),
        )

    return finish([_count_batches(feed, folders, "late_rows", counts, once)], once)


MISSING_TIME_SCHEMA = T.StructType(
    [
        T.StructField("protein_id", T.LongType()),
        T.StructField("res_i", T.IntegerType()),
        T.StructField("res_j", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

LATE_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_late", T.LongType()),
        T.StructField("max_delay_seconds", T.LongType()),
    ]
)

NULL_MONITOR_SCHEMA = T.StructType(
    [
        T.StructField("arrival_hour", T.TimestampType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_incomplete", T.LongType()),
        T.StructField("n_no_target", T.LongType()),
        T.StructField("n_no_event_time", T.LongType()),
    ]
)


def missing_time_count(spark: SparkSession, folders: JobFolders) -> DataFrame:
    """Rows without an event time seen so far."""
    missing = read_output(spark, folders.output("no_event_time"), MISSING_TIME_SCHEMA)
    return missing.agg(F.count(F.lit(1)).alias("n_no_event_time"))


def hourly_table(spark: SparkSession, folders: JobFolders) -> DataFrame:
    return read_output(spark, folders.output("hourly"), HOURLY_SCHEMA)


def null_monitor_table(spark: SparkSession, folders: JobFolders) -> DataFrame:
    """Totals of each arrival hour over all batches so far."""
    counts = _batch_counts(spark, folders, "null_monitor", NULL_MONITOR_SCHEMA)
    return counts.groupBy("arrival_hour").agg(*[F.sum(c).alias(c) for c in NULL_MONITOR_SCHEMA.fieldNames()[1:]])


def late_rows_table(spark: SparkSession, folders: JobFolders) -> DataFrame:
    """Totals of each event day over all batches so far; the NULL day has the rows without an event time."""
    counts = _batch_counts(spark, folders, "late_rows", LATE_ROWS_SCHEMA)
    return counts.groupBy("day").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_late").alias("n_late"), F.max("max_delay_seconds").alias("max_delay_seconds")
    )
