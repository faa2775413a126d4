"""Cutting values into ranges at quantiles, so that sorted work spreads over many tasks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Edges are searched in blocks of this many.
_BLOCK = 32


def quantile_edges(values: list[Column], ranges: int, accuracy: int = 10_000) -> Column:
    """Aggregate: edges at the ``ranges``-quantiles of each of ``values`` (a sketch of bounded size), NULLs ignored."""
    probabilities = [i / ranges for i in range(1, ranges)]
    found = [F.coalesce(F.percentile_approx(v, probabilities, accuracy), F.array().cast("array<double>")) for v in values]
    edges = F.sort_array(F.array_distinct(F.concat(*found)))
    return F.struct(edges.alias("all"), F.filter(edges, lambda e, i: i % _BLOCK == _BLOCK - 1).alias("block_ends"))


def range_of(edges: str, value: Column) -> Column:
    """How many of the edges in the column ``edges`` lie below ``value``: the number of its range."""
    blocks = F.size(F.filter(F.col(f"{edges}.block_ends"), lambda e: e < value))
    rest = F.slice(F.col(f"{edges}.all"), blocks * _BLOCK + 1, F.lit(_BLOCK))
    return blocks * _BLOCK + F.size(F.filter(rest, lambda e: e < value))
