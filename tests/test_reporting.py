"""Reports of rows left out and of class counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from contactlab.reporting import report_counts, report_left_out


def test_left_out_rows_are_counted(spark):
    df = spark.createDataFrame([(1,), (None,), (3,), (None,)], "x int")
    assert report_left_out(df, F.col("x").isNotNull(), "test rows") == 2
    # A condition that is NULL for a row counts that row as left out.
    assert report_left_out(df, F.col("x") > 1, "test rows") == 3


def test_class_counts_include_null(spark):
    df = spark.createDataFrame([(1,), (None,), (1,), (0,)], "c int")
    assert report_counts(df, "c", "test classes") == {1: 2, None: 1, 0: 1}
