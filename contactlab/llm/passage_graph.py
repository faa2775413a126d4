"""Removal of long passages that an earlier document already has, by paths of word windows.

Two windows of ``length`` consecutive words that overlap in all but one word
follow each other.  Consecutive windows with one anchor, the smallest run of
``ANCHOR_WORDS`` words in them by hash, form a path and travel as one row.  A path whose words
also occur in an earlier document is settled as a whole.  Only where paths with
one anchor branch are they taken apart again, and the single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactlab.llm.repeats import expanded, path_rows, signed, spans_by_document, word_symbols
from contactlab.llm.texts import groups, identified, saved, utf8
from contactlab.llm.windows import SpanHasher, covered

LENGTH = 50
ANCHOR_WORDS = 8


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Windows whose words also start in a document with a smaller id: ``doc_id``, first word ``start``, ``count``.

    ``docs`` has ``doc_id`` and ``text``.  Each row stands for ``count``
    windows that start one word apart.
    """
    known = identified(docs)
    every = saved(path_rows(known, word_symbols, length, ANCHOR_WORDS).drop("reach"), "word-paths")
    shared = every.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    candidates = every.join(shared.select("anchor"), "anchor")
    firsts = candidates.groupBy("anchor", "path").agg(F.min("doc_id").alias("first_doc"))
    branching = firsts.groupBy("anchor").agg((F.count("*") > 1).alias("branches"))
    judged = saved(candidates.join(firsts.join(branching, "anchor"), ["anchor", "path"]), "judged-word-paths")
    settled = judged.where("doc_id > first_doc").select("doc_id", "start", "count")

    open_paths = spans_by_document(judged.where("doc_id = first_doc AND branches"), "anchor")
    windows = known.join(open_paths, "doc_id").select("doc_id", "text", "spans").mapInArrow(
        lambda batches: _windows(batches, length), "doc_id long, start int, anchor long, window long"
    )
    windows = saved(windows, "word-windows")
    earliest = windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    single = windows.join(earliest.where("first_doc < last_doc"), ["anchor", "window"]).where("doc_id > first_doc")
    return settled.unionByName(single.select("doc_id", "start", F.lit(1).alias("count")))


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, spans = batch.column(0).to_numpy(), utf8(batch.column(1)), batch.column(2)
        for a, b in groups(texts):
            own = spans.slice(a, b - a)
            symbols, starts = word_symbols(texts[a:b])
            doc = np.repeat(np.arange(b - a), own.value_lengths().to_numpy())
            flat = own.flatten()
            first = flat.field("start").to_numpy().astype(np.int64)
            at, which = expanded(first + starts[doc], flat.field("count").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[a:b][doc[which]]),
                    pa.array((at - starts[doc[which]]).astype(np.int32)),
                    pa.array(flat.field("anchor").to_numpy()[which]),
                    signed(SpanHasher(symbols).spans(at, at + length)),
                ],
                names=["doc_id", "start", "anchor", "window"],
            )


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every document.

    Removed is each word covered by a window of ``length`` words that also
    starts in a document with a smaller id; windows are judged on the texts as
    they came.  Words are split at ASCII white space and kept words joined by
    one space.  A NULL text has no words.  A document without an id, or whose id
    also has another text, is kept whole and compared with none; equal ids do
    not count as earlier.  Other columns are ignored.
    """
    found = spans_by_document(repeated_spans(docs, length))
    return (
        docs.select("doc_id", "text")
        .join(found, "doc_id", "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(lambda b: _cut(b, length), "doc_id long, n_words long, n_removed long, kept_text string")
    )


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, spans = batch.column(0), utf8(batch.column(1)), batch.column(2)
        for a, b in groups(texts):
            totals, removed, kept = [], [], []
            for text, own in zip(texts[a:b], spans.slice(a, b - a), strict=True):
                words = text.split()
                total = len(words)
                if own.is_valid:
                    start = own.values.field("start").to_numpy().astype(np.int64)
                    stop = start + own.values.field("count").to_numpy()
                    for i, j in reversed(list(covered(total, start, stop, length))):
                        del words[i:j]
                totals.append(total)
                removed.append(total - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [ids.slice(a, b - a), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )
