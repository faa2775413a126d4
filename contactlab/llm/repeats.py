"""Spark steps shared by the operators that remove repeated windows of words or bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactlab.llm.texts import WordHashes, groups, utf8
from contactlab.llm.windows import mix, paths

PATHS_SCHEMA = "doc_id long, start int, count int, reach int, anchor long, path long"

_WORDS = WordHashes()
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def word_symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text starts; words are split at ASCII white space."""
    words = [x.split() for x in texts]
    starts = np.concatenate([[0], np.cumsum([len(w) for w in words], dtype=np.int64)])
    return _WORDS.of([w for own in words for w in own]), starts


def byte_symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    starts = np.concatenate([[0], np.cumsum([len(x) for x in texts], dtype=np.int64)])
    return _BYTES[np.frombuffer(b"".join(texts), np.uint8)], starts


Symbols = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def path_rows(docs: DataFrame, symbols: Symbols, length: int, gram: int) -> DataFrame:
    """One row per path of windows of ``length`` symbols (see ``windows.paths``) of ``doc_id`` and ``text``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(zero_copy_only=False), utf8(batch.column(1))
            for a, b in groups(texts):
                found = paths(*symbols(texts[a:b]), length, gram)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[a:b][found.doc], pa.int64()),
                        pa.array(found.start.astype(np.int32)),
                        pa.array(found.count.astype(np.int32)),
                        pa.array(found.reach.astype(np.int32)),
                        signed(found.anchor),
                        signed(found.path),
                    ],
                    names=["doc_id", "start", "count", "reach", "anchor", "path"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, PATHS_SCHEMA)


def spans_by_document(spans: DataFrame, *more: str) -> DataFrame:
    """The ``start`` and ``count`` (and ``more``) of each document's spans as one array ``spans``."""
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count", *more)).alias("spans"))


def expanded(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every integer of every range [start, start + count), and the range each belongs to."""
    which = np.repeat(np.arange(len(starts)), counts)
    first = np.cumsum(counts) - counts
    return np.arange(len(which)) - first[which] + starts[which], which
