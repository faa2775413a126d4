"""Reports that jobs emit beside their results: counts of rows left out, class
counts around sampling.  Each is one small aggregate, logged at INFO.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("contactlab")


def report_left_out(df: DataFrame, kept: Column, what: str) -> int:
    """Count and log the rows of ``df`` that ``kept`` leaves out."""
    n = df.agg(F.count_if(~F.coalesce(kept, F.lit(False)))).first()[0]
    log.info("%s: %d rows left out", what, n)
    return n


def report_counts(df: DataFrame, column: str, what: str) -> dict:
    """Count and log the rows per value of a class-like column."""
    counts = {r[0]: r[1] for r in df.groupBy(column).agg(F.count(F.lit(1))).collect()}
    log.info("%s: %s", what, dict(sorted(counts.items(), key=lambda kv: (kv[0] is None, kv[0]))))
    return counts
