"""Reading the headerless class and score files by position.

The extract jobs write these files without a header, so a reader declares
the types and names the fields by position.  No inference pass is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactlab.columns import CLASS_FILE_COLUMNS, FEATURES
from contactlab.sources.csv_files import CsvRead, infer_csv_schema, read_headerless_csv

_I, _D = T.IntegerType(), T.DoubleType()

# Declared types of the class file (six features and the class) and of the score file.
CLASS_FILE_TYPES = [_I, _D, _I, _I, _I, _I, _I]
SCORE_FILE_TYPES = [_I, _D, _I, _I, _I, _I]


def read_class_csv(spark: SparkSession, path: str) -> CsvRead:
    return read_headerless_csv(spark, path, CLASS_FILE_TYPES, CLASS_FILE_COLUMNS)


def read_score_csv(spark: SparkSession, path: str) -> CsvRead:
    return read_headerless_csv(spark, path, SCORE_FILE_TYPES, FEATURES)


def read_report(read: CsvRead) -> DataFrame:
    """NULLs per column and malformed lines of a read, from one pass.

    Columns: item ('n_null' or 'n_malformed'), detail (the column), value.
    """
    names = read.rows.columns
    agg = read.with_flags.agg(
        *[F.count_if(F.col(n).isNull()).alias(f"n{i}") for i, n in enumerate(names)],
        F.count_if(F.col("_malformed_line")).alias("bad"),
    )
    items = [F.struct(F.lit("n_null").alias("item"), F.lit(n).alias("detail"), F.col(f"n{i}").alias("value")) for i, n in enumerate(names)]
    items.append(F.struct(F.lit("n_malformed").alias("item"), F.lit("").alias("detail"), F.col("bad").alias("value")))
    return agg.select(F.inline(F.array(*items)))


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A schema as (position, name, type) rows."""
    return spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)], "position int, name string, type string"
    )


def infer_file_schema(spark: SparkSession, path: str) -> DataFrame:
    """Inferred type of every positional column of a headerless CSV, one scan."""
    return infer_csv_schema(spark, path)

