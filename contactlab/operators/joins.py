"""Joins of a large, possibly skewed table to a smaller dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension table up to this many rows is broadcast.  Its rows are a key and
# a few narrow columns, so this bounds the broadcast to some tens of MB.
BROADCAST_MAX_ROWS = 2_000_000


def join_dimension(fact: DataFrame, dim: DataFrame, on: list[str], how: str = "left", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` only when its size is checked.

    ``dim`` is counted first.  Within the bound, every task of ``fact`` joins
    locally and a hot key costs nothing extra.  Beyond it the join shuffles
    both sides; adaptive execution then splits skewed partitions of ``fact``
    (``spark.sql.adaptive.skewJoin.enabled``), so one hot key does not end up
    in a single task.
    """
    if dim.count() <= max_rows:
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)
