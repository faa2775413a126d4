"""Validity checks on feature columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_fractional(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def usable(df: DataFrame, name: str) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = F.col(name)
    if is_fractional(df, name):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def all_usable(df: DataFrame, names: list[str]) -> Column:
    """True when none of ``names`` is NULL or NaN."""
    return reduce(lambda a, b: a & b, [usable(df, n) for n in names])


def first_failure(df: DataFrame, checks: list[tuple[str, Column]]) -> Column:
    """Name of the first failing check, NULL when every check passes."""
    expr = F.lit(None).cast("string")
    for reason, ok in reversed(checks):
        expr = F.when(~ok, F.lit(reason)).otherwise(expr)
    return expr
