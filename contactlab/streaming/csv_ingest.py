"""Ingest headerless CSV files as they land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactlab.sources.csv_files import MALFORMED

from contactlab.runtime import read_output
from contactlab.streaming.sinks import JobFolders, finish


def ingest_csv_folder(
    spark: SparkSession,
    watch_dir: str,
    schema: T.StructType,
    folders: JobFolders,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> list:
    """Append every line of every CSV file landing in ``watch_dir`` to ``table``.

    Files are parsed with the declared ``schema`` (no inference); empty
    fields read as NULL and ``NaN`` as NaN.  A line with the wrong number of
    fields or an unparsable number keeps its row, with the bad fields NULL,
    under ``well_formed=false``, so it is never lost or silently mixed in.
    The file source remembers which files it has read, and the file sink
    commits each batch once, so after a stop the next run reads only the
    files that landed since.
    """
    flagged = T.StructType(list(schema.fields) + [T.StructField(MALFORMED, T.StringType(), True)])
    reader = (
        spark.readStream.schema(flagged)
        .option("header", "false")
        .option("sep", ",")
        .option("nanValue", "NaN")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", MALFORMED)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.csv(watch_dir)
    rows = raw.select(*schema.fieldNames(), F.col(MALFORMED).isNull().alias("well_formed"))
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("well_formed")
        .option("path", folders.output("table"))
        .option("checkpointLocation", folders.checkpoint("csv_ingest"))
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return finish([writer.start()], once)


def _committed(spark: SparkSession, folders: JobFolders, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("well_formed", T.BooleanType())])
    return read_output(spark, folders.output("table"), full)


def ingested_table(spark: SparkSession, folders: JobFolders, schema: T.StructType) -> DataFrame:
    """Every line the ingest job has committed so far, malformed ones included."""
    return _committed(spark, folders, schema).select(*schema.fieldNames())


def malformed_count(spark: SparkSession, folders: JobFolders, schema: T.StructType) -> DataFrame:
    """Committed lines whose fields did not all parse."""
    return _committed(spark, folders, schema).agg(F.count_if(~F.col("well_formed")).alias("n_malformed"))
