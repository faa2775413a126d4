"""How far a table's features have moved from a reference table: Kolmogorov-Smirnov distances per group.

The distance is the largest gap between two cumulative shares.  Both tables are
first reduced to counts per distinct value.  Running sums are then taken within
ranges of values, cut at quantiles, and each range adds the totals of the ranges
below it, so no task ever sorts a whole feature.  A group's own values are
enough to find its largest gap: between two of them its share stands still
while the reference only rises, so the gap is largest right at, or right
before, one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactlab.functions.predicates import usable
from contactlab.operators.ranges import quantile_edges, range_of

RANGES = 256


def value_counts(df: DataFrame, features: list[str], by: list[str]) -> DataFrame:
    """Rows per group, feature (``column_name``) and ``value``; NULL and NaN are one NULL value."""
    cells = [
        F.struct(F.lit(f).alias("column_name"), F.when(usable(df, f), F.col(f).cast("double")).alias("value")) for f in features
    ]
    return df.select(*by, F.inline(F.array(*cells))).groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def ks_distances(current: DataFrame, reference: DataFrame, features: list[str], by: list[str], ranges: int = RANGES) -> DataFrame:
    """Per group of ``current`` and feature: ``n_rows``, ``n_missing`` (NULL or NaN) and the distance ``ks`` to ``reference``.

    ``ks`` lies between 0 and 1; it is NULL when either side has no usable
    value.  NULL is a group of its own.
    """
    usable_n = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    own = value_counts(current, features, by).withColumns({"is_reference": F.lit(False), "n_own": usable_n, "n_ref": F.lit(0)})
    ref = value_counts(reference, features, []).withColumns({"is_reference": F.lit(True), "n_own": F.lit(0), "n_ref": usable_n})
    counts = own.unionByName(ref, allowMissingColumns=True)
    edges = counts.groupBy("column_name").agg(quantile_edges([F.col("value")], ranges).alias("edges"))
    placed = counts.join(F.broadcast(edges), "column_name").withColumn("range", range_of("edges", F.col("value"))).drop("edges")

    in_range = Window.partitionBy("column_name", "range")
    of_group = ["column_name", "is_reference", *by]
    within = placed.withColumns(
        {
            "ref_to_here": F.sum("n_ref").over(in_range.orderBy("value")),
            "ref_here": F.sum("n_ref").over(Window.partitionBy("column_name", "range", "value")),
            "own_to_here": F.sum("n_own").over(Window.partitionBy(*of_group, "range").orderBy("value")),
        }
    )
    totals = placed.groupBy(*of_group, "range").agg(F.sum("n_own").alias("own"), F.sum("n_ref").alias("ref"))
    ref_totals = totals.groupBy("column_name", "range").agg(F.sum("ref").alias("ref"))
    upwards, whole = Window.partitionBy("column_name").orderBy("range"), Window.partitionBy("column_name")
    ref_below = ref_totals.select(
        "column_name", "range", (F.sum("ref").over(upwards) - F.col("ref")).alias("ref_below"), F.sum("ref").over(whole).alias("ref_all")
    )
    own_upwards, own_whole = Window.partitionBy(*of_group).orderBy("range"), Window.partitionBy(*of_group)
    own_below = totals.where(~F.col("is_reference")).select(
        *[F.col(c).alias(f"_{c}") for c in ["column_name", *by, "range"]],
        (F.sum("own").over(own_upwards) - F.col("own")).alias("own_below"),
        F.sum("own").over(own_whole).alias("own_all"),
    )
    same = F.lit(True)
    for c in ["column_name", *by, "range"]:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    joined = within.where(~F.col("is_reference")).join(ref_below, ["column_name", "range"]).join(own_below, same)

    def gap(own_count, ref_count):
        return F.abs(F.try_divide(own_count, F.col("own_all")) - F.try_divide(ref_count, F.col("ref_all")))

    own_at, ref_at = F.col("own_below") + F.col("own_to_here"), F.col("ref_below") + F.col("ref_to_here")
    largest = F.greatest(gap(own_at, ref_at), gap(own_at - F.col("n_own"), ref_at - F.col("ref_here")))
    return joined.groupBy(*by, "column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.col("n") - F.col("n_own")).alias("n_missing"),
        F.max(F.when(F.col("value").isNotNull(), largest)).alias("ks"),
    )
