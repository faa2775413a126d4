"""Bounded-memory estimates: distinct counts (HyperLogLog++) and quantiles.

Each estimate keeps a fixed-size sketch per column and merges sketches across
tasks, so memory does not grow with the number of rows and all columns are
estimated in the same single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactlab.functions.predicates import is_fractional
from contactlab.operators.profile import column_list, unpivot_values

# Relative standard deviation of the distinct-count sketch.  At 0.01 the
# sketch has 2^14 registers (about 12 KB per column) and stays well inside a
# 5% error band; small counts are corrected exactly by linear counting.
DISTINCT_RSD = 0.01

# Accuracy of the quantile sketch: the rank error is at most 1/accuracy of n.
QUANTILE_ACCURACY = 1000


def approx_distinct(df: DataFrame, names: list[str], rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL values per column: (position, column_name, approx_distinct).

    Rows are unpivoted into (position, value) pairs and one sketch is kept
    per position, so the aggregation buffer is one sketch wide however many
    columns there are; map-side partial aggregation sends one sketch per
    column per task through the shuffle.  Integral values keep 64 bits;
    NaN counts as one value and 0.0 equals -0.0.
    """
    values = unpivot_values(df, names)
    if _fits_in_double(df, names) and "vs" not in values.columns:
        # Every integral value converts to a double exactly: one sketch per column.
        merged = F.coalesce(F.col("vd"), F.col("vl").cast("double"))
        total = F.approx_count_distinct(merged, rsd)
    else:
        parts = [F.approx_count_distinct(c, rsd) for c in values.columns if c != "position"]
        total = parts[0]
        for p in parts[1:]:
            total = total + p
    est = values.groupBy("position").agg(total.alias("approx_distinct"))
    return (
        column_list(df.sparkSession, names)
        .join(F.broadcast(est), "position", "left")
        .select("position", "column_name", F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct"))
    )


def _fits_in_double(df: DataFrame, names: list[str]) -> bool:
    return not any(isinstance(df.schema[n].dataType, T.LongType) for n in names)


def approx_quantiles(
    df: DataFrame, names: list[str], probabilities: list[float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of each column, NULL and NaN ignored.

    Columns: column_name, q, value (a value of the column, as a double).
    A column without values gives NULL values.
    """
    aggs = []
    for i, n in enumerate(names):
        x = F.col(n).cast("double")
        if is_fractional(df, n):
            x = F.when(~F.isnan(x), x)
        aggs.append(F.percentile_approx(x, probabilities, accuracy).alias(f"q{i}"))
    wide = df.agg(*aggs)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("column_name"),
                        F.lit(float(q)).alias("q"),
                        F.col(f"q{i}")[k].alias("value"),
                    )
                    for i, n in enumerate(names)
                    for k, q in enumerate(probabilities)
                ]
            )
        )
    )
