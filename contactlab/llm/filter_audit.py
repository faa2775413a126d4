"""How text filters interact: what each one removes in every order they could run in.

A filter's failures are one bit of a document.  From them follows a 32-bit word
that says, for each of the 32 sets of filters, whether the document survives
that set.  Counting documents is then counting set bits by position: words are
added up with carry-save adders, which keep sums in bit planes instead of one
counter per document and position.  Every order, step and contribution is a
difference of these 32 survivor counts, so one pass over the documents answers
for all 120 orders.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactlab.llm.texts import utf8

#: Filters in the order of their bits: short, repetitive, shouting, symbols, copy of an earlier text.
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = re.compile(rb"[#$%&*|]")
COPY = FILTERS.index("E")
SETS = 1 << len(FILTERS)

_NO_CAPITALS = bytes(range(65, 91))
_NO_FOLLOWERS = bytes(range(0x80, 0xC0))
GROUPS = ("all", "good", "toxic")


def own_failures(text: bytes) -> int:
    """Bits of the filters that a UTF-8 text fails by itself (all but the copy filter)."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _NO_CAPITALS))
    chars = len(text.translate(None, _NO_FOLLOWERS))
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
        | (100 * capitals > MAX_CAPITALS_PERCENT * chars) << 2
        | bool(SYMBOLS.search(text)) << 3
    )


#: For each combination of failures, the word whose bit s is set if none of them is in set s.
SURVIVAL_WORDS = np.array([sum(1 << s for s in range(SETS) if not s & fails) for fails in range(SETS)], np.uint32)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set.

    A carry-save adder turns three words of one weight into a sum of the same
    weight and a carry of twice the weight, so the words of each weight shrink
    to at most two before their bits are read.
    """
    counts, weight = np.zeros(32, np.int64), 0
    while len(words):
        carries = []
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n : 2 * n], words[2 * n : 3 * n]
            half = a ^ b
            carries.append((a & b) | (half & c))
            words = np.concatenate([half ^ c, words[3 * n :]])
        for word in words:
            counts += (int(word) >> np.arange(32) & 1) << weight
        words = np.concatenate(carries) if carries else words[:0]
        weight += 1
    return counts


def failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``digest`` of the text and ``fails``, the bits of the filters it fails by itself."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([xxhash.xxh3_128_digest(x) for x in texts], pa.binary()),
                    pa.array([own_failures(x) for x in texts], pa.int32()),
                ],
                names=["doc_id", "part", "digest", "fails"],
            )

    read = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), F.col("text").cast("string"))
    return read.mapInArrow(judge, "doc_id long, part string, digest binary, fails int")


def survivors(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``part``, the documents that survive each set of filters: arrays ``all``, ``good`` and ``toxic`` of 32 counts.

    The first document of each text is found by grouping 128-bit digests, with
    partial results per task, and goes back to its own id, so a text that fills
    a third of the table never meets in one task.
    """
    judged = failures(docs)
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").agg(F.collect_list("digest").alias("first_of"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    is_copy = F.col("doc_id").isNotNull() & ~F.coalesce(F.array_contains("first_of", F.col("digest")), F.lit(False))
    words = (
        judged.join(firsts, "doc_id", "left")
        .join(marks, "doc_id", "left")
        .select(
            "part",
            F.col("fails").bitwiseOR(is_copy.cast("int") * (1 << COPY)).alias("fails"),
            (F.coalesce("good", F.lit(0)) + 2 * F.coalesce("toxic", F.lit(0))).alias("marks"),
        )
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            part = batch.column(0).dictionary_encode()
            codes, marked = part.indices.to_numpy(), batch.column(2).to_numpy()
            survived = SURVIVAL_WORDS[batch.column(1).to_numpy()]
            for code, name in enumerate(part.dictionary.to_pylist()):
                own = codes == code
                counts = [positional_counts(survived[own & chosen]) for chosen in (marked >= 0, marked & 1 > 0, marked & 2 > 0)]
                totals[name] = totals.get(name, 0) + np.stack(counts)
        if totals:
            arrays = [pa.array([x[i] for x in totals.values()], pa.list_(pa.int64())) for i in range(len(GROUPS))]
            yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), *arrays], names=["part", *GROUPS])

    per_task = words.mapInArrow(count, "part string, " + ", ".join(f"{g} array<long>" for g in GROUPS))
    sums = [F.array(*[F.sum(F.get(g, F.lit(s))) for s in range(SETS)]).alias(g) for g in GROUPS]
    return per_task.groupBy("part").agg(*sums)


def order_report(alive: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> Iterator[tuple]:
    """One tuple per order and step from the survivor counts of the 32 sets."""
    n, every = len(FILTERS), SETS - 1
    shapley = []
    for own in range(n):
        before = [s for s in range(SETS) if not s >> own & 1]
        shapley.append(sum(factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()) * int(alive[s] - alive[s | 1 << own]) for s in before))
    for order in permutations(range(n)):
        done = 0
        for step, own in enumerate(order, 1):
            now = done | 1 << own
            removed = int(alive[done] - alive[now])
            yield (
                "".join(FILTERS[i] for i in order),
                step,
                int(alive[now]),
                removed,
                int(alive[0] - alive[1 << own]) - removed,
                int(alive[every ^ 1 << own] - alive[every]),
                int(good[done] - good[now]),
                int(toxic[done] - toxic[now]),
                shapley[own],
            )
            done = now


REPORT = "filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What the five filters remove from ``docs``, per ``part`` (the language), order and step.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``.  Other columns of either are ignored.  A NULL text
    is empty and a NULL language is the part ``''``.  A text fails the copy
    filter if a smaller id has the same one; rows that share id and text are no
    copies of each other, and rows without an id are never copies.  A document
    counts as good or toxic if any of its labels says so.  A table without
    rows gives no rows.

    Columns: ``part``, ``filter_order``, ``step`` (from 1), ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing its filter but gone before),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost``
    (removed documents with that label), and ``shapley``: what the step's filter
    removes, summed over all orders.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, *counts in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                rows = list(order_report(*[np.array(c) for c in counts]))
                columns = [pa.array(x, pa.string() if i == 0 else pa.int32() if i == 1 else pa.int64()) for i, x in enumerate(zip(*rows, strict=True))]
                names = [x.split()[0] for x in REPORT.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(rows), pa.string()), *columns], names=["part", *names])

    return survivors(docs, labels).mapInArrow(report, f"part string, {REPORT}")
