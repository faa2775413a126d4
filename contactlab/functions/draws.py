"""Seeded uniform draws for sampling and splitting.

A row read from Parquet gets its draw from its place: the file's path and the
row's number there.  So every pass over the files draws the same numbers, also
when executors come or go between passes and Spark cuts the files into other
tasks.  Rows from other sources get Spark's ``rand(seed)``, which repeats only
while the tasks stay the same.  Draws are attached before any shuffle.
Different purposes (sampling, splitting) use different derived seeds, so their
draws are independent of each other.
"""

from __future__ import annotations

import zlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Random bits in a draw: as many as a double holds exactly.
DRAW_BITS = 53


def derived_seed(seed: int, purpose: str) -> int:
    """A 63-bit seed specific to ``purpose``."""
    return (zlib.crc32(purpose.encode()) * 1_000_003 + seed * 7_919) % (2**63 - 1)


def uniform(df: DataFrame, seed: int, purpose: str) -> Column:
    """A uniform draw in [0, 1) for each row of ``df``."""
    place = ["_metadata.file_path", "_metadata.row_index"]
    try:
        df.select(*place)
    except AnalysisException:  # not read from Parquet files, or already aggregated or joined
        return F.rand(derived_seed(seed, purpose))
    return keyed_uniform(place, seed, purpose)


def whole_draw(df: DataFrame, seed: int, purpose: str) -> Column:
    """``uniform`` as a whole number of ``DRAW_BITS`` bits, for exact comparisons."""
    return (uniform(df, seed, purpose) * F.lit(float(1 << DRAW_BITS))).cast("long")


def keyed_uniform(key: list[str], seed: int, purpose: str) -> Column:
    """A uniform draw in [0, 1) computed from the row's key, seed and purpose.

    The same key always gets the same draw, whatever the partitioning or the
    order of rows, so a keyed sample or split is identical on any cluster
    layout and can be recomputed after any shuffle.  Rows sharing a key share
    the draw, so use it only with a unique key.
    """
    h = F.xxhash64(F.lit(purpose), F.lit(seed), *[F.col(k) for k in key])
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(float(2**53))
