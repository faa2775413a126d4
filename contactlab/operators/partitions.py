"""Partitions of bounded size for fits that keep their rows in memory."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: MLlib keeps up to about 160 bytes of each row while it fits, and each partition as one piece.
ROWS_PER_PARTITION = 1_000_000


def fit_in_bounded_parts(pipeline: Pipeline, df: DataFrame, n_rows: int) -> PipelineModel:
    """Fit on ``df``, of ``n_rows`` rows, dealt evenly to partitions of at most about ``ROWS_PER_PARTITION`` rows.

    Files of narrow columns compress so well that one input split can hold
    tens of millions of rows.  Inputs that fit one partition stay as they are.
    Rows are put in a fixed order inside their partition, so that a seeded fit
    repeats, and are kept until the fit ends, since it passes over them often.
    """
    if n_rows <= ROWS_PER_PARTITION:
        return pipeline.fit(df)
    parts = max(math.ceil(n_rows / ROWS_PER_PARTITION), df.sparkSession.sparkContext.defaultParallelism)
    dealt = df.repartition(parts).sortWithinPartitions(F.xxhash64(*df.columns)).persist()
    try:
        return pipeline.fit(dealt)
    finally:
        dealt.unpersist()
