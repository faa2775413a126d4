"""Profiling: row, NULL and distinct counts, class balance, summary statistics.

Per-column results come back as one row per column.  Every profile runs as one
Spark aggregation, so a table is scanned once however many columns it has:

- NULL counts and summary statistics are a single global aggregate with
  partial (map-side) aggregation.
- Exact distinct counts use a *value histogram*: each row is unpivoted into
  (position, value) pairs which are counted with map-side partial
  aggregation, so only distinct pairs per task cross the shuffle.  NULL is a
  value of its own, NaN is one value and 0.0 equals -0.0 (Spark normalizes
  floating-point grouping keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_list(spark: SparkSession, names: list[str]) -> DataFrame:
    """(position, column_name) for each name, in order."""
    return spark.createDataFrame(list(enumerate(names)), "position int, column_name string")


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def stack_expr(rows: list[list[str]], aliases: list[str]) -> str:
    """SQL text of ``stack`` emitting one row per entry of ``rows``.

    Wide tables are unpivoted through one SQL expression parsed in the JVM,
    instead of thousands of Column objects built one remote call at a time.
    """
    args = ", ".join(x for row in rows for x in row)
    return f"stack({len(rows)}, {args}) AS ({', '.join(aliases)})"


def null_counts(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """NULLs per column in one pass: (position, column_name, n_null).

    Each row is unpivoted with ``stack`` into one (position, is NULL) pair
    per column and counted per position; map-side partial aggregation leaves
    one row per column per task.  NaN is a value, not NULL.  An empty table
    gives 0 for every column.
    """
    names = names or df.columns
    rows = [[str(i), f"{quoted(n)} IS NULL"] for i, n in enumerate(names)]
    pairs = df.selectExpr(stack_expr(rows, ["position", "is_null"]))
    counts = pairs.groupBy("position").agg(F.count_if("is_null").alias("n_null"))
    return (
        column_list(df.sparkSession, names)
        .join(F.broadcast(counts), "position", "left")
        .select("position", "column_name", F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"))
    )


NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType, T.FloatType, T.DoubleType)
INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType)


def _value_parts(df: DataFrame, name: str, with_text: bool) -> list[str]:
    """SQL of the value as (integral, fractional[, other]) parts, at most one filled."""
    dt = df.schema[name].dataType
    c = quoted(name)
    none_l, none_d, none_s = "CAST(NULL AS BIGINT)", "CAST(NULL AS DOUBLE)", "CAST(NULL AS STRING)"
    if isinstance(dt, INTEGRAL):
        parts = [f"CAST({c} AS BIGINT)", none_d, none_s]
    elif isinstance(dt, (T.FloatType, T.DoubleType)):
        parts = [none_l, f"CAST({c} AS DOUBLE)", none_s]
    else:
        parts = [none_l, none_d, f"CAST({c} AS STRING)"]
    return parts if with_text else parts[:2]


def unpivot_values(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """One row per input row and column: position, vl (integral), vd (fractional)[, vs].

    ``vs`` (the value as text) is present only when some column is neither
    integral nor fractional.  Integral values keep all 64 bits.  ``stack``
    emits narrow rows inside the scan's stage, so the unpivot costs one small
    row per cell and nothing wide is materialized.
    """
    names = names or df.columns
    with_text = any(not isinstance(df.schema[n].dataType, NUMERIC) for n in names)
    rows = [[str(i)] + _value_parts(df, n, with_text) for i, n in enumerate(names)]
    out = ["position", "vl", "vd"] + (["vs"] if with_text else [])
    return df.selectExpr(stack_expr(rows, out))


def value_histogram(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Rows per (column, distinct value), NULL included as a value.

    Columns: position, vl, vd[, vs], n, is_null.  Numeric comparisons are
    exact: integral columns keep 64-bit integers, fractional ones doubles.
    """
    values = unpivot_values(df, names)
    keys = list(values.columns)
    hist = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    is_null = F.col("vl").isNull() & F.col("vd").isNull()
    if "vs" in keys:
        is_null = is_null & F.col("vs").isNull()
    return hist.withColumn("is_null", is_null)


def distinct_counts(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Exact distinct values per column, NULL counting as one value.

    Columns: position, column_name, n_distinct.  An empty table gives 0.
    """
    names = names or df.columns
    spark = df.sparkSession
    counts = value_histogram(df, names).groupBy("position").agg(F.count(F.lit(1)).alias("n_distinct"))
    return (
        column_list(spark, names)
        .join(F.broadcast(counts), "position", "left")
        .select("position", "column_name", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"))
    )


def column_profile(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """One-pass profile per column from the value histogram.

    Columns: position, column_name, n_rows, n_null, n_distinct, min_value,
    max_value, mean_value.  Minimum, maximum and mean are over non-NULL values
    as doubles; NaN ranks above every number and makes the mean NaN.
    """
    names = names or df.columns
    spark = df.sparkSession
    h = value_histogram(df, names).withColumn("x", F.coalesce(F.col("vd"), F.col("vl").cast("double")))
    per_col = h.groupBy("position").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("is_null"), F.col("n")).otherwise(F.lit(0))).alias("n_null"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.min("x").alias("min_value"),
        F.max("x").alias("max_value"),
        (F.sum(F.col("x") * F.col("n")) / F.sum(F.when(~F.col("is_null"), F.col("n")))).alias("mean_value"),
    )
    return (
        column_list(spark, names)
        .join(F.broadcast(per_col), "position", "left")
        .select(
            "position",
            "column_name",
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"),
            F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
            "min_value",
            "max_value",
            "mean_value",
        )
    )


def summary_stats(df: DataFrame, names: list[str] | None = None, by: list[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per column.

    NULLs are ignored; NaN counts in n and ranks above every number.
    ``stddev`` is NULL when n < 2, and every statistic is NULL when n = 0.
    With ``by`` (for example the split column) there is one set per group.
    """
    by = list(by or [])
    names = names or [c for c in df.columns if c not in by]
    aggs = []
    for i, n in enumerate(names):
        c = F.col(n).cast("double")
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(c).alias(f"mean{i}"),
            F.stddev_samp(c).alias(f"sd{i}"),
            F.min(c).alias(f"min{i}"),
            F.max(c).alias(f"max{i}"),
        ]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return wide.select(
        *by,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("column_name"),
                        F.col(f"n{i}").cast("bigint").alias("n"),
                        F.col(f"mean{i}").alias("mean"),
                        F.col(f"sd{i}").alias("stddev"),
                        F.col(f"min{i}").alias("min"),
                        F.col(f"max{i}").alias("max"),
                    )
                    for i, n in enumerate(names)
                ]
            )
        )
    )


def value_distribution(df: DataFrame, column: str, value_name: str) -> DataFrame:
    """Rows per value of ``column``, NULL as a group of its own."""
    return df.groupBy(F.col(column).alias(value_name)).agg(F.count(F.lit(1)).alias("n_rows"))


def value_share(df: DataFrame, column: str, value) -> DataFrame:
    """All rows, rows equal to ``value`` (NULL never matches) and their share."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(column) == F.lit(value)).alias("n_value"),
    ).select(
        "n_rows",
        "n_value",
        F.try_divide(F.col("n_value").cast("double"), F.col("n_rows").cast("double")).alias("share"),
    )
