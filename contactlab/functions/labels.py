"""Label rules derived from the score target."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contactlab.columns import BAND_EDGES, BINARY_THRESHOLD


def binarize(target: Column, threshold: float = BINARY_THRESHOLD) -> Column:
    """0 when ``target <= threshold``, else 1; a NULL target also gives 1."""
    return F.when(target <= F.lit(threshold), F.lit(0)).otherwise(F.lit(1)).cast("int")


def band(target: Column, edges: list[float] = BAND_EDGES) -> Column:
    """Ordered band index: 0 below ``edges[0]``, i when ``edges[i-1] <= t < edges[i]``.

    Bands are half-open, so any number falls in exactly one; NULL stays NULL.
    """
    expr = F.when(target.isNull(), F.lit(None).cast("int"))
    expr = expr.when(target < F.lit(edges[0]), F.lit(0))
    for i in range(1, len(edges)):
        expr = expr.when(target < F.lit(edges[i]), F.lit(i))
    return expr.otherwise(F.lit(len(edges))).cast("int")
