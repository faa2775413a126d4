"""Removal of long byte strings that occur twice, by groups of suffixes that hashes refine.

Only suffixes that agree for ``length`` bytes matter, so they are grouped and
never ordered.  Each pass splits groups by hashes of more of their bytes, and
suffixes left alone drop out:

1. by anchor, the smallest 32-gram of a suffix's first ``length`` bytes;
   consecutive suffixes with one anchor travel as one row, a path;
2. by all bytes a path spans: equal paths are repeated as a whole;
3. by the bytes that ``BLOCK`` consecutive suffixes of a path have in common;
4. suffix by suffix, to the full depth, where a block is still mixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactlab.llm.repeats import byte_symbols, expanded, path_rows, signed, spans_by_document
from contactlab.llm.texts import groups, identified, saved, utf8
from contactlab.llm.windows import SpanHasher, covered, mix

LENGTH = 400
ANCHOR_BYTES = 32
BLOCK = 16

_PATH = "doc_id long, start int, count int, reach int, anchor long, copies int"


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Places whose next ``length`` bytes also start elsewhere: ``doc_id``, first byte ``start`` and ``count``.

    ``docs`` has ``doc_id`` and ``text``.  Each row stands for ``count``
    consecutive places.
    """
    known = identified(docs)
    every = saved(path_rows(known, byte_symbols, length, ANCHOR_BYTES), "byte-paths")
    shared = every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    candidates = every.join(shared, "anchor")
    kinds = candidates.groupBy("anchor", "path").agg(
        F.least(F.count("*"), F.lit(2)).cast("int").alias("copies"), F.min(F.struct("doc_id", "start")).alias("witness")
    )
    branching = kinds.groupBy("anchor").agg((F.count("*") > 1).alias("branches"))
    judged = saved(candidates.join(kinds.join(branching, "anchor"), ["anchor", "path"]), "judged-byte-paths")
    whole = judged.where("copies > 1").select("doc_id", "start", "count")

    # one witness of each repeated path stays, for single paths to be compared with
    compared = judged.where(F.col("branches") & (F.struct("doc_id", "start") == F.col("witness")))
    wanted = spans_by_document(compared, "reach", "anchor", "copies")
    regions = known.join(wanted, "doc_id").select("doc_id", "text", "spans")
    regions = saved(regions.mapInArrow(lambda b: _regions(b, length), f"{_PATH}, bytes binary"), "byte-regions")

    blocks = regions.mapInArrow(
        lambda b: _blocks(b, length),
        "doc_id long, start int, block int, first int, count int, copies int, anchor long, core long, span long",
    )
    blocks = saved(blocks, "byte-blocks")
    cores = (
        blocks.groupBy("anchor", "core")
        .agg(F.sum("copies").alias("n"), (F.min("span") != F.max("span")).alias("mixed"))
        .where("n > 1")
    )
    split = blocks.join(cores, ["anchor", "core"])
    agreed = split.where("NOT mixed AND copies = 1").select("doc_id", F.col("first").alias("start"), "count")

    mixed = split.where("mixed").groupBy("doc_id", "start").agg(F.collect_list(F.struct("first", "count")).alias("parts"))
    suffixes = regions.join(mixed, ["doc_id", "start"]).select("doc_id", "start", "anchor", "copies", "bytes", "parts")
    suffixes = saved(
        suffixes.mapInArrow(lambda b: _suffixes(b, length), "doc_id long, start int, copies int, anchor long, window long"),
        "byte-suffixes",
    )
    twice = suffixes.groupBy("anchor", "window").agg(F.sum("copies").alias("n")).where("n > 1")
    single = suffixes.where("copies = 1").join(twice, ["anchor", "window"]).select("doc_id", "start", F.lit(1).alias("count"))
    return whole.unionByName(agreed).unionByName(single)


def _regions(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes that each wanted path spans."""
    for batch in batches:
        texts, spans = utf8(batch.column(1)), batch.column(2)
        for a, b in groups(texts):
            own = spans.slice(a, b - a)
            flat, doc = own.flatten(), np.repeat(np.arange(a, b), own.value_lengths().to_numpy())
            starts, counts = flat.field("start").to_pylist(), flat.field("count").to_pylist()
            cut = [texts[d][i : i + n - 1 + length] for d, i, n in zip(doc.tolist(), starts, counts, strict=True)]
            fields = [flat.field(x) for x in ("start", "count", "reach", "anchor", "copies")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), *fields, pa.array(cut, pa.binary())],
                names=["doc_id", "start", "count", "reach", "anchor", "copies", "bytes"],
            )


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of at most ``BLOCK`` places, cut at fixed distances from the anchor, so equal texts have equal runs."""
    for batch in batches:
        start, count, reach = (batch.column(i).to_numpy().astype(np.int64) for i in (1, 2, 3))
        texts = utf8(batch.column(6))
        for a, b in groups(texts):
            symbols, at = byte_symbols(texts[a:b])
            farthest, nearest = reach[a:b], reach[a:b] - count[a:b] + 1
            block, row = expanded(nearest // BLOCK, farthest // BLOCK - nearest // BLOCK + 1)
            first = np.maximum(0, farthest[row] - (block * BLOCK + BLOCK - 1))
            last = np.minimum(count[a:b][row] - 1, farthest[row] - block * BLOCK)
            common = at[row] + farthest[row] - block * BLOCK
            hasher = SpanHasher(symbols)
            core = hasher.spans(common, common + length - BLOCK + 1) ^ mix(block.astype(np.uint64))
            span = hasher.spans(at[row] + first, at[row] + last + length) ^ mix((last - first).astype(np.uint64))
            whose = pa.array(row + a)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(whose),
                    batch.column(1).take(whose),
                    pa.array(block.astype(np.int32)),
                    pa.array((start[a:b][row] + first).astype(np.int32)),
                    pa.array((last - first + 1).astype(np.int32)),
                    batch.column(5).take(whose),
                    batch.column(4).take(whose),
                    signed(core),
                    signed(span),
                ],
                names=["doc_id", "start", "block", "first", "count", "copies", "anchor", "core", "span"],
            )


def _suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """One row per place of the given parts of each path, with the hash of its next ``length`` bytes."""
    for batch in batches:
        start, texts, parts = batch.column(1).to_numpy().astype(np.int64), utf8(batch.column(4)), batch.column(5)
        for a, b in groups(texts):
            own = parts.slice(a, b - a)
            symbols, at = byte_symbols(texts[a:b])
            row = np.repeat(np.arange(b - a), own.value_lengths().to_numpy())
            flat = own.flatten()
            place, part = expanded(flat.field("first").to_numpy().astype(np.int64), flat.field("count").to_numpy())
            row = row[part]
            here = place - start[a:b][row] + at[row]
            whose = pa.array(row + a)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(whose),
                    pa.array(place.astype(np.int32)),
                    batch.column(3).take(whose),
                    batch.column(2).take(whose),
                    signed(SpanHasher(symbols).spans(here, here + length)),
                ],
                names=["doc_id", "start", "copies", "anchor", "window"],
            )


def drop_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept`` of every document.

    Removed is each byte of the UTF-8 text covered by a string of ``length``
    bytes that also starts anywhere else, in the same document too; overlaps
    count, and strings are judged on the texts as they came.  No copy stays.  A
    NULL text is empty.  A document without an id, or whose id also has another
    text, is kept whole and compared with none.  Other columns are ignored.
    """
    found = spans_by_document(repeated_spans(docs, length))
    return (
        docs.select("doc_id", "text")
        .join(found, "doc_id", "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(lambda b: _cut(b, length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, spans = batch.column(0), utf8(batch.column(1)), batch.column(2)
        for a, b in groups(texts):
            rows = []
            for text, own in zip(texts[a:b], spans.slice(a, b - a), strict=True):
                runs, kept, at = [], [], 0
                if own.is_valid:
                    start = own.values.field("start").to_numpy().astype(np.int64)
                    runs = list(covered(len(text), start, start + own.values.field("count").to_numpy(), length))
                for i, j in runs:
                    kept.append(text[at:i])
                    at = j
                kept = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(kept), len(runs), kept))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (*(pa.int64(),) * 3, pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [ids.slice(a, b - a), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )
