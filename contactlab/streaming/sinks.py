"""Job folders and the runner shared by the stream jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery


@dataclass
class JobFolders:
    """Where a stream job keeps its outputs and its progress."""

    root: str

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def finish(queries: list[StreamingQuery], once: bool) -> list[StreamingQuery]:
    """With ``once``, wait until every query has processed all input; return the queries.

    Without ``once`` the queries keep running on their processing-time
    trigger and the caller owns them (``awaitTermination``, ``stop``).
    """
    if once:
        for q in queries:
            run_to_end(q)
    return queries
