"""Property tests: label rules and samplers against plain Python on generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contactlab.functions.labels import band, binarize
from contactlab.operators.sampling import fraction_of, random_split

targets = st.lists(st.one_of(st.none(), st.integers(min_value=-20, max_value=20)), min_size=1, max_size=60)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def band_rule(t):
    if t is None:
        return None
    edges = [-10, -6, -2, 2, 6]
    return sum(1 for e in edges if t >= e)


@SETTINGS
@given(values=targets)
def test_labels_match_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t int")
    got = df.select(binarize(F.col("t")).alias("b"), band(F.col("t")).alias("k")).collect()
    assert [r.b for r in got] == [0 if v is not None and v <= -5 else 1 for v in values]
    assert [r.k for r in got] == [band_rule(v) for v in values]


@SETTINGS
@given(values=targets, fractions=st.dictionaries(st.integers(-20, 20), st.sampled_from([0.0, 0.1, 1.0]), max_size=10))
def test_fraction_map_matches_lookup(spark, values, fractions):
    df = spark.createDataFrame([(v,) for v in values], "t int")
    got = [r[0] for r in df.select(fraction_of(F.col("t"), fractions, 0.0)).collect()]
    assert got == [fractions.get(v, 0.0) if v is not None else 0.0 for v in values]


@SETTINGS
@given(n=st.integers(min_value=1, max_value=300), seed=st.integers(min_value=0, max_value=10_000))
def test_split_keeps_every_row_once(spark, n, seed):
    df = spark.range(0, n)
    parts = random_split(df, [0.8, 0.2], seed)
    rows = parts.collect()
    assert sorted(r.id for r in rows) == list(range(n))
    assert {r.split for r in rows} <= {"train", "test"}
