"""Reading text columns inside Arrow tasks, and writing intermediate tables all executors can read."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactlab.runtime import fresh_path

#: Texts are worked on in groups of about this many bytes, so a task's arrays stay small.
GROUP_BYTES = 1 << 20


def groups(texts: list[bytes], limit: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges [from, to) of consecutive texts holding about ``limit`` bytes; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def utf8(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; NULL reads as an empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def letter_words(text: bytes) -> list[bytes]:
    """Runs of letters in lower case, as far as ASCII tells; other characters are left for the reader."""
    return text.translate(_LETTERS).split()


class WordHashes(dict):
    """64-bit hash of each word seen, computed once per distinct word; forgets all beyond ``limit`` words."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so lost executors cost no recomputation."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the rows whose id names one text; a NULL text counts as empty.

    Left out are rows without an id, and all rows of an id that has several
    texts: what is found in one of them must not be removed from another.
    """
    known = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    mark = F.xxhash64(F.coalesce("text", F.lit("")))
    unclear = known.groupBy("doc_id").agg(F.min(mark).alias("low"), F.max(mark).alias("high")).where("low < high")
    # few ids have several texts, if any; written down, their number is known when the join is planned
    return known.join(saved(unclear.select("doc_id"), "unclear-ids"), "doc_id", "left_anti")
