"""Sampling and splitting: Bernoulli, undersampling, stratified, train/test.

All samplers make one pass over the input: a seeded uniform draw per row is
compared with the fraction of that row's stratum, written as one CASE
expression, so any number of strata costs a single scan and no union.  Class
counts that decide a fraction are found with one small aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactlab.functions.draws import DRAW_BITS, keyed_uniform, uniform

SAMPLE_DRAW = "_sample_u"
SPLIT_DRAW = "_split_u"


def with_draw(df: DataFrame, name: str, seed: int, purpose: str, key: list[str] | None = None) -> DataFrame:
    """Attach a seeded uniform draw.

    Without ``key`` the draw follows from the row's place in its file (see
    ``functions.draws``), to be attached before any shuffle.  With a unique ``key`` it is a hash of the key, identical
    under any partitioning.
    """
    return df.withColumn(name, keyed_uniform(key, seed, purpose) if key else uniform(df, seed, purpose))


def fraction_of(column: Column, fractions: dict, default: float = 0.0) -> Column:
    """The sampling fraction of each row's stratum; NULL and unlisted values get ``default``."""
    expr = None
    for value, p in fractions.items():
        cond = column == F.lit(value)
        expr = F.when(cond, F.lit(float(p))) if expr is None else expr.when(cond, F.lit(float(p)))
    if expr is None:
        return F.lit(float(default))
    return expr.otherwise(F.lit(float(default)))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, without replacement."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def stratified_sample(
    df: DataFrame,
    column: str,
    fractions: dict,
    seed: int,
    default: float = 0.0,
    purpose: str = "sample",
    key: list[str] | None = None,
) -> DataFrame:
    """Keep each row with the fraction of its stratum, in one scan."""
    drawn = with_draw(df, SAMPLE_DRAW, seed, purpose, key)
    return drawn.where(F.col(SAMPLE_DRAW) < fraction_of(F.col(column), fractions, default)).drop(SAMPLE_DRAW)


def class_counts(df: DataFrame, column: str) -> dict:
    """Rows per value of ``column`` (NULL included), collected to the driver.

    Only meant for class columns, whose number of values is small.
    """
    return {r[0]: r[1] for r in df.groupBy(column).agg(F.count(F.lit(1))).collect()}


def undersample_fraction(counts: dict, minority, majority, ratio: str) -> float:
    """Fraction of majority rows to keep.

    ``share``: minority rows over all rows (NULL class included), the
    fraction used when sampling at the contact share.  ``balanced``: min(1, n_minority /
    n_majority), which leaves about as many majority rows as minority rows.
    """
    n1 = counts.get(minority, 0)
    n0 = counts.get(majority, 0)
    if ratio == "share":
        total = sum(counts.values())
        return n1 / total if total else 0.0
    if ratio == "balanced":
        return min(1.0, n1 / n0) if n0 else 1.0
    raise ValueError(f"unknown ratio {ratio!r}; use 'share' or 'balanced'")


@dataclass
class Undersample:
    rows: DataFrame
    fraction: float
    counts_before: dict

    def counts_after(self, column: str) -> DataFrame:
        return self.rows.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))


def undersample(
    df: DataFrame,
    column: str,
    minority=1,
    majority=0,
    ratio: str = "balanced",
    seed: int = 13,
    counts: dict | None = None,
) -> Undersample:
    """Keep every minority row and a seeded Bernoulli share of majority rows.

    Rows of any other class value, NULL included, are dropped.  ``counts``
    may pass class counts already known; otherwise one aggregate finds them.
    """
    counts = counts if counts is not None else class_counts(df, column)
    p = undersample_fraction(counts, minority, majority, ratio)
    rows = stratified_sample(df, column, {minority: 1.0, majority: p}, seed)
    return Undersample(rows=rows, fraction=p, counts_before=counts)


def split_column(draw: Column, weights: list[float], names: list[str]) -> Column:
    """Name of the part each row falls in, from a uniform draw and part weights."""
    total = float(sum(weights))
    expr = None
    edge = 0.0
    for w, n in zip(weights[:-1], names[:-1]):
        edge += w / total
        expr = F.when(draw < F.lit(edge), F.lit(n)) if expr is None else expr.when(draw < F.lit(edge), F.lit(n))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def random_split(
    df: DataFrame,
    weights: list[float] = (0.8, 0.2),
    seed: int = 13,
    names: list[str] = ("train", "test"),
    purpose: str = "split",
    key: list[str] | None = None,
) -> DataFrame:
    """Tag every row with exactly one part name, chosen by a seeded draw.

    Unlike two complementary samples, this is one pass and the parts are
    disjoint and exhaustive by construction.  The ``split`` column comes first.
    """
    drawn = with_draw(df, SPLIT_DRAW, seed, purpose, key)
    tagged = drawn.withColumn("split", split_column(F.col(SPLIT_DRAW), list(weights), list(names)))
    return tagged.select("split", *df.columns)


def among_smallest(df: DataFrame, draws: list[str], n: int) -> Column:
    """Condition that holds for exactly ``n`` rows of ``df``: those with the smallest draws.

    ``draws`` names columns of whole random numbers below ``2**DRAW_BITS``; each
    decides between rows that the ones before it leave equal.  The ``n``-th
    smallest draw is found by counting rows by the leading 16 bits, then by the
    next 16 within the slot it fell in, and so on: a few passes that return
    at most 65,536 counts each, whatever the number of rows.
    """
    if n <= 0:
        return F.lit(False)
    if not draws:
        raise ValueError("the draws leave rows equal, so no exact number of them can be chosen")
    draw, low, bits = F.col(draws[0]), 0, DRAW_BITS
    while True:
        step = max(bits - 16, 0)
        inside = df.where((draw >= low) & (draw < low + (1 << bits)))
        slots = inside.groupBy(F.shiftright(draw - low, step).alias("slot")).count().orderBy("slot").collect()
        for slot in slots:
            if slot["count"] > n:
                break
            n -= slot["count"]
            if n == 0:
                return draw < low + ((slot.slot + 1) << step)
        else:
            return F.lit(True)
        low, bits = low + (slot.slot << step), step
        if bits == 0:
            return (draw < low) | ((draw == low) & among_smallest(df.where(draw == low), draws[1:], n))
