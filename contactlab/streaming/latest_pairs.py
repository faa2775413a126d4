"""A table of each residue pair's newest features, kept up to date as the feed streams in.

Each micro-batch adds a segment with the newest row of every pair it touches;
no stored row is rewritten for it.  Reading takes the newest row of each pair
over all segments.  "Newest" is a fixed order on whole rows, so neither the
order of arrival, nor the size of batches, nor a batch written twice after a
failure changes the table.  Every ``MERGE_EVERY`` segments are merged into one,
and so are as many merged ones, so few segments are ever read and a row is
rewritten only a handful of times in its life.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contactlab.columns import FEATURES, PAIR_KEY
from contactlab.operators.top_pairs import newest_per_pair
from contactlab.runtime import read_output
from contactlab.streaming.sinks import JobFolders, finish

MERGE_EVERY = 16
#: A row is newer by its event time, then its arrival, then its features one by one; NULL is smallest.
NEWEST_BY = ["computed_at", "landed_at", *FEATURES]
SEGMENTS = T.StructType(
    [T.StructField("first_batch", T.LongType()), T.StructField("last_batch", T.LongType()), T.StructField("path", T.StringType())]
)


def _add_segment(rows: DataFrame, folders: JobFolders, first: int, last: int) -> None:
    """Write a segment, then list it; one that is cut off before it is whole is never listed."""
    spark, path = rows.sparkSession, folders.output(f"segments/{first}-{last}-{uuid.uuid4().hex[:16]}")
    newest_per_pair(rows, NEWEST_BY).write.parquet(path)
    spark.createDataFrame([(first, last, path)], SEGMENTS).coalesce(1).write.mode("append").parquet(folders.output("listing"))


def live_segments(spark: SparkSession, folders: JobFolders, first: int = 0, last: int | None = None) -> list[str]:
    """Paths of the segments that no other covers, of the batches from ``first`` to ``last``."""
    listed = read_output(spark, folders.output("listing"), SEGMENTS).collect()
    inside = [s for s in listed if s.first_batch >= first and (last is None or s.last_batch <= last)]
    live, covered = [], first - 1
    for s in sorted(inside, key=lambda s: (s.first_batch, -s.last_batch, s.path)):
        if s.last_batch > covered:
            live.append(s.path)
            covered = s.last_batch
    return live


def keep_latest_pairs(feed: DataFrame, folders: JobFolders, once: bool = True, merge_every: int = MERGE_EVERY) -> list:
    """Bring the table in ``folders`` up to date with ``feed``; started again, it goes on where it stopped."""

    def update(batch: DataFrame, batch_id: int) -> None:
        _add_segment(batch, folders, batch_id, batch_id)
        width = merge_every
        while (batch_id + 1) % width == 0:
            first = batch_id + 1 - width
            paths = live_segments(batch.sparkSession, folders, first, batch_id)
            _add_segment(batch.sparkSession.read.schema(batch.schema).parquet(*paths), folders, first, batch_id)
            width *= merge_every

    writer = feed.writeStream.foreachBatch(update).option("checkpointLocation", folders.checkpoint("latest_pairs"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return finish([writer.start()], once)


def latest_pairs(spark: SparkSession, folders: JobFolders, schema: T.StructType) -> DataFrame:
    """The newest row of each pair so far, with the feed's columns."""
    paths = live_segments(spark, folders)
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return newest_per_pair(rows, NEWEST_BY).select(*FEATURES, *PAIR_KEY, "computed_at", "landed_at")
