"""Harmonic packing of tokenized documents into training sequences of one fixed length.

Lengths fall into reciprocal classes: class ``i`` holds pieces that fit ``i``
times into a sequence, and each of its sequences takes exactly ``i`` of them.
The last class holds all shorter pieces, which fill its sequences by their tokens.
No piece needs to know any other, so workers fill sequences independently.
Documents may be cut, which is used twice: everything beyond whole sequences is
split off, and a rest that would waste more than ``SLACK`` tokens of its place
gives up a piece that fills the next smaller place exactly.
"""

from __future__ import annotations

import functools
import os
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contactlab.llm.texts import groups, saved, utf8

CAPACITY = 2048
CLASSES = 64
SLACK = 16
END_OF_DOCUMENT = 1

PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"
_PUNCTUATION = string.punctuation.encode()
_LAST_OF_WORD = frozenset((string.ascii_letters + string.digits).encode())


class WordIds(dict):
    """Token ids of white-space separated words as little-endian 32-bit bytes, encoded once per word.

    For a tokenizer that lower-cases, drops white space and never joins a
    letter or digit with punctuation; it keeps at most ``limit`` words.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = 500_000):
        super().__init__()
        self.tokenizer, self.limit = tokenizer, limit

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_PUNCTUATION)
        if stem and stem != word and stem[-1] in _LAST_OF_WORD:
            value = self[stem] + self[word[len(stem) :]]
        else:
            value = self.encode(word)
        if len(self) < self.limit:
            self[word] = value
        return value

    def encode(self, text: bytes) -> bytes:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def of(self, text: bytes) -> bytes:
        if b"<|" in text:  # may spell a special token, which must be matched before lower-casing
            return self.encode(text)
        return b"".join(map(self.__getitem__, text.lower().split()))


@functools.lru_cache(maxsize=1)
def _word_ids(vocabulary: str) -> WordIds:
    """The word cache of this Python worker, kept from task to task."""
    return WordIds(Tokenizer.from_str(vocabulary))


def cuts(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces of a document of ``tokens`` tokens, in order."""
    whole, rest = divmod(tokens, capacity)
    pieces = [capacity] * whole
    while rest:
        fits = min(CLASSES, capacity // rest)
        if fits == CLASSES or capacity // fits - rest <= SLACK:
            return [*pieces, rest]
        pieces.append(capacity // (fits + 1))
        rest -= pieces[-1]
    return pieces


def token_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Tokenize every document, close it with ``END_OF_DOCUMENT`` and cut it into pieces.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit) and ``doc_tokens``.
    NULL and empty texts are one closing token.  Other columns are ignored.
    ``tokenizer_dir`` (default: environment variable TOKENIZER_DIR) holds
    ``word_bpe_49k.json``; the file is sent to the tasks.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(vocabulary.value)
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), utf8(batch.column(1))
            for a, b in groups(texts):
                rows = []
                for doc_id, text in zip(ids[a:b], texts[a:b], strict=True):
                    tokens = words.of(text) + end
                    at, total = 0, len(tokens) // 4
                    for n in cuts(total):
                        rows.append((doc_id, at, n, tokens[4 * at : 4 * (at + n)], total))
                        at += n
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids", "doc_tokens"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        tokenize, PIECES_SCHEMA
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; offsets of a sequence have no gaps.

    ``pieces`` needs a ``length`` between 1 and ``capacity``; its other columns
    are kept.  The pieces are written to the shared work folder first, so that
    a lost executor cannot change their numbering.

    Each class numbers its pieces per writing task, and running totals of the
    tasks' counts make the numbers continuous.  The class of short pieces
    numbers their tokens instead; a sequence takes the pieces that begin in its
    range, which leaves room for the longest of them.  The last, unfilled
    sequence of each class is taken apart: those at most ``CLASSES**2 / 2 +
    capacity`` pieces are packed together, longest first, in one small task.
    """
    numbered = saved(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    numbered = numbered.withColumn(
        "_class", F.least(F.lit(CLASSES), F.floor(F.lit(capacity) / F.col("length"))).cast("int")
    ).withColumn("_task", F.shiftright("_piece", 33))
    is_short = F.col("_class") == CLASSES
    size = F.when(is_short, F.col("length")).otherwise(1)
    room = F.when(is_short, capacity - capacity // CLASSES + 1).otherwise(F.col("_class"))
    counts = numbered.groupBy("_class", "_task").agg(F.sum(size).alias("_n"))
    by_class = Window.partitionBy("_class")
    before = counts.select(
        "_class",
        "_task",
        (F.sum("_n").over(by_class.orderBy("_task")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(by_class).alias("_all"),
    )
    in_task = Window.partitionBy("_class", "_task").orderBy("_piece")
    ranked = (
        numbered.withColumn("_rank", F.sum(size).over(in_task.rowsBetween(Window.unboundedPreceding, 0)) - size)
        .join(before, ["_class", "_task"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
        .withColumn("_bin", F.floor(F.col("_rank") / room))
        .withColumn("_full", F.col("_bin") < F.floor(F.col("_all") / room))
    )
    rest = (
        ranked.where(~F.col("_full"))
        .select("_piece", "length", F.lit(0).alias("_group"))
        .groupBy("_group")
        .applyInPandas(lambda p: _first_fit(p, capacity), "_piece long, _rest_bin long")
    )
    return (
        ranked.join(rest, "_piece", "left")
        .withColumn(
            "sequence_id",
            F.when(F.col("_full"), F.col("_bin") * (CLASSES + 1) + F.col("_class")).otherwise(
                F.col("_rest_bin") * (CLASSES + 1)
            ),
        )
        .withColumn(
            "offset",
            F.sum("length").over(Window.partitionBy("sequence_id").orderBy("_piece")) - F.col("length"),
        )
        .select(*pieces.columns, "sequence_id", "offset")
    )


def _first_fit(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    free: list[int] = []
    chosen = []
    pieces = pieces.sort_values(["length", "_piece"], ascending=[False, True])
    for n in pieces["length"]:
        at = next((i for i, room in enumerate(free) if room >= n), len(free))
        if at == len(free):
            free.append(capacity)
        free[at] -= n
        chosen.append(at)
    return pd.DataFrame({"_piece": pieces["_piece"], "_rest_bin": np.array(chosen, np.int64)})
