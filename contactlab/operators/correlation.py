"""Correlation of many columns with one, each over its own usable rows, in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactlab.operators.profile import column_list, quoted, stack_expr


def correlations_with(df: DataFrame, target: str, names: list[str]) -> DataFrame:
    """Pearson correlation of each of ``names`` with ``target``: (position, column_name, n_used, correlation, rank).

    A column counts on the rows where it and ``target`` are finite numbers,
    whatever the other columns hold.  Means and co-moments are updated row by
    row and merged between tasks, so a large constant in a column costs no
    accuracy.  ``correlation`` is NULL where either side has fewer than two
    distinct values.  ``rank`` runs from 1 by falling strength, NULL last; it
    sorts one row per column.
    """
    y = f"CAST({quoted(target)} AS DOUBLE)"
    cells = df.selectExpr(stack_expr([[str(i), f"CAST({quoted(n)} AS DOUBLE)", y] for i, n in enumerate(names)], ["position", "x", "y"]))
    # NaN ranks above infinity, so both comparisons leave it out
    finite = [(F.col(c) > F.lit(float("-inf"))) & (F.col(c) < F.lit(float("inf"))) for c in ("x", "y")]
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    strength = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    found = (
        cells.where(finite[0] & finite[1])
        .groupBy("position")
        .agg(
            F.count(F.lit(1)).alias("n_used"),
            F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), strength))).alias("correlation"),
        )
    )
    strongest = Window.orderBy(F.abs("correlation").desc_nulls_last(), "position")
    return (
        column_list(df.sparkSession, names)
        .join(F.broadcast(found), "position", "left")
        .select("position", "column_name", F.coalesce("n_used", F.lit(0)).cast("bigint").alias("n_used"), "correlation")
        .withColumn("rank", F.row_number().over(strongest))
    )
