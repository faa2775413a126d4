"""The input tables, read from a folder holding one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TABLES = ["pair_wide", "pair_class", "pair_score", "proteins", "model_outputs"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def table_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    return read_table(spark, data_dir, name).schema


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table.

    A table stored as a folder of part files is watched as that folder; a
    table stored as one file is watched through its parent folder, picking up
    files named like the table.  Either way each file is read exactly once,
    in the order files arrive, and ``max_files_per_trigger`` bounds the size
    of a micro-batch.  The schema is declared from the existing table, never
    inferred per batch.
    """
    path = table_path(data_dir, name)
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
    return reader.parquet(path)
