"""Headerless comma-separated files: declared-schema reads, inference, writes.

The class and score extracts are written without a header, so every reader
names the fields again by position.  Reads take a declared schema (no
inference pass); malformed lines are never dropped silently: their fields are
set to NULL and the lines are counted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactlab.runtime import written

MALFORMED = "_malformed_line"

_TYPE_NAMES = {
    T.IntegerType: "int",
    T.LongType: "bigint",
    T.DoubleType: "double",
    T.StringType: "string",
}


def positional_schema(types: list[T.DataType]) -> T.StructType:
    """Schema naming fields ``_c0.._cN`` as Spark does for headerless files."""
    return T.StructType([T.StructField(f"_c{i}", t, True) for i, t in enumerate(types)])


def name_by_position(df: DataFrame, names: list[str]) -> DataFrame:
    """Give the first ``len(names)`` fields new names, in order."""
    cols = df.columns
    return df.select(*[F.col(cols[i]).alias(n) for i, n in enumerate(names)])


def select_by_position(df: DataFrame, positions: dict[str, int]) -> DataFrame:
    """Pick, reorder and name columns by zero-based ordinal."""
    cols = df.columns
    return df.select(*[F.col(cols[p]).alias(name) for name, p in positions.items()])


@dataclass
class CsvRead:
    """Rows of a headerless CSV read and what the read found."""

    rows: DataFrame
    raw_schema: T.StructType
    named_schema: T.StructType
    with_flags: DataFrame


def read_headerless_csv(
    spark: SparkSession,
    path: str,
    types: list[T.DataType],
    names: list[str],
) -> CsvRead:
    """Read a headerless CSV file or folder with a declared schema.

    Fields are typed by ``types`` and named by ``names`` in position order.
    Empty fields read as NULL and the text ``NaN`` as NaN.  A line with the
    wrong number of fields or an unparsable number keeps its row, with the bad
    fields NULL, and is flagged so that it can be counted.
    """
    raw = positional_schema(types)
    flagged = T.StructType(list(raw.fields) + [T.StructField(MALFORMED, T.StringType(), True)])
    df = (
        spark.read.schema(flagged)
        .option("header", "false")
        .option("sep", ",")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", MALFORMED)
        .option("enforceSchema", "true")
        .csv(path)
    )
    with_flags = df.select(
        *[F.col(f"_c{i}").alias(n) for i, n in enumerate(names)],
        F.col(MALFORMED).isNotNull().alias(MALFORMED),
    )
    rows = with_flags.drop(MALFORMED)
    return CsvRead(rows=rows, raw_schema=raw, named_schema=rows.schema, with_flags=with_flags)


def _inferred_name(kind: T.DataType) -> str:
    """Whole numbers beyond bigint are inferred as decimals and fit a double; all else that is no number is text."""
    return "double" if isinstance(kind, T.DecimalType) else _TYPE_NAMES.get(type(kind), "string")


def infer_csv_schema(spark: SparkSession, path: str) -> DataFrame:
    """Type every column of a headerless CSV with one full scan.

    A column gets the narrowest of int, bigint and double that holds every
    non-empty field, else string (also when it is empty everywhere).  The
    result has one row per column: ``position``, ``name`` (``_cN``) and
    ``type``.  Spark's inference merges per-partition types, so the answer
    does not depend on how the file is split.
    """
    inferred = (
        spark.read.option("header", "false")
        .option("sep", ",")
        .option("inferSchema", "true")
        .option("samplingRatio", 1.0)
        .option("prefersDecimal", "false")
        .csv(path)
        .schema
    )
    rows = [
        (i, f.name, _inferred_name(f.dataType))
        for i, f in enumerate(inferred.fields)
    ]
    return spark.createDataFrame(rows, "position int, name string, type string")


def gathered(df: DataFrame) -> DataFrame:
    """All rows in one partition, for a task that has to take them all.

    They are first written in parallel as a sorted, compressed table, of which
    that task reads a fraction of the bytes that a shuffle would hand it.
    """
    return written(df.sortWithinPartitions(*df.columns), "gathered", compression="zstd").coalesce(1)


def write_headerless_csv(df: DataFrame, path: str, n_files: int | None = 1) -> None:
    """Write a headerless CSV folder, refusing to touch an existing one.

    NULL is written as an empty field and NaN as ``NaN``.  ``n_files`` sets
    the number of data files after the scan and projection, which stay fully
    parallel; ``None`` keeps one file per input split.  One file is written by
    one task, whose time grows with the table.
    """
    if n_files == 1:
        out = gathered(df)
    else:
        out = df if n_files is None else df.repartition(n_files)
    (
        out.write.mode("errorifexists")
        .option("header", "false")
        .option("sep", ",")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("nanValue", "NaN")
        .csv(path)
    )
