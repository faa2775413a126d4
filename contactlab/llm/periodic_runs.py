"""Stretches of text that repeat with a period, such as a sentence generated over and over.

A run is a longest possible stretch of words in which words one period apart are
equal, at least twice as long as its period.  Periods are searched octave by
octave.  In the octave from p to 2p a document is laid out in overlapping tiles
around boundaries half of p apart: whatever run there is, one of the boundaries
lies in it with as much text behind it.  Each tile is solved by itself from the
Z-function at its boundary, that is how far the text there equals the text one
period later.  The fragments found go to Spark by document and period, which
joins those that touch into whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactlab.llm.repeats import expanded
from contactlab.llm.texts import groups, utf8
from contactlab.llm.windows import mix

#: Shortest run in words.
MIN_LENGTH = 12
#: Periods below this are found by comparing the whole text with itself, moved by the period.
FIRST_OCTAVE = 8
#: Boundaries whose tiles are joined before they leave the task.
BOUNDARIES_PER_TILE = 32

_NEXT = np.uint64(0x9E3779B97F4A7C15)
KEY = ["_key", "_check"]
FRAGMENT = "_key long, _check long, period int, start int, stop int"


@lru_cache(1 << 16)
def prime_factors(n: int) -> tuple[int, ...]:
    found, d = [], 2
    while d * d <= n:
        if n % d == 0:
            found.append(d)
            while n % d == 0:
                n //= d
        d += 1
    return (*found, n) if n > 1 else tuple(found)


class Grams:
    """Hashes of all stretches of 1, 2, 4, ... symbols, to compare any two stretches in two steps."""

    def __init__(self, symbols: np.ndarray):
        self.levels = [mix(symbols.view(np.uint64))]

    def at(self, level: int) -> np.ndarray:
        """Hashes of the stretches of ``2**level`` symbols, by their start."""
        while len(self.levels) <= level:
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(mix(last[:-half] * _NEXT + last[half:]) if len(last) > half else last[:0])
        return self.levels[level]

    def equal(self, a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
        """Whether the stretches of ``2**level`` symbols at ``a`` and ``b`` (with a < b) are equal; past the ends they are not."""
        hashes = self.at(level)
        inside = (a >= 0) & (b < len(hashes))
        found = np.zeros(len(a), bool)
        found[inside] = hashes[a[inside]] == hashes[b[inside]]
        return found

    def reach(self, at: np.ndarray, period: np.ndarray, level: int, back: bool) -> np.ndarray:
        """How many symbols from ``at`` on (or before it) equal those one period later, counted up to ``2**(level + 1) - 1``."""
        n = np.zeros(len(at), np.int64)
        for step in range(level, -1, -1):
            start = at - n - (1 << step) if back else at + n
            n += self.equal(start, start + period, step).astype(np.int64) << step
        return n

    def is_power(self, start: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether the ``period`` symbols from ``start`` repeat something shorter a whole number of times."""
        factors = [prime_factors(p) for p in period.tolist()]
        which = np.repeat(np.arange(len(period)), [len(x) for x in factors])
        shorter = period[which] // np.array([f for x in factors for f in x], np.int64)
        size = period[which] - shorter
        level = np.frexp(size.astype(np.float64))[1] - 1
        found = np.zeros(len(period), bool)
        for own in np.unique(level):
            rows = level == own
            a, moved, last = start[which[rows]], shorter[rows], size[rows] - (1 << int(own))
            same = self.equal(a, a + moved, int(own)) & self.equal(a + last, a + last + moved, int(own))
            found[which[rows][same]] = True
        return found


def _short_periods(symbols: np.ndarray, grams: Grams) -> Iterator[tuple[np.ndarray, ...]]:
    """Whole stretches equal to the text ``period`` later, for each period below the first octave."""
    for period in range(1, min(FIRST_OCTAVE, len(symbols))):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], symbols[:-period] == symbols[period:], [False]]).astype(np.int8)))
        start, stop = edges[::2], edges[1::2]
        long = stop - start >= max(period, MIN_LENGTH - period)
        start, stop = start[long], stop[long]
        periods = np.full(len(start), period)
        if period > 1 and len(start):
            own = ~grams.is_power(start, periods)
            start, stop, periods = start[own], stop[own], periods[own]
        yield periods, start, stop


def _octave(grams: Grams, size: int, first: int) -> tuple[np.ndarray, ...]:
    """Fragments with periods from ``first`` to twice that among the first ``size`` symbols."""
    half, level = first // 2, first.bit_length() - 2
    hashes = np.zeros(size + 2 * first, np.uint64)
    own = grams.at(level)[:size]
    hashes[: len(own)] = own
    boundaries = np.arange(0, size - first, half)
    later = np.lib.stride_tricks.sliding_window_view(hashes, first)[first + boundaries]
    at, period = np.nonzero(later == hashes[boundaries][:, None])
    period += first
    new = ~grams.is_power(at * half, period)
    at, period = at[new], period[new]
    order = np.lexsort([at, period])
    at, period = at[order], period[order]
    tile = at // BOUNDARIES_PER_TILE
    begins = np.ones(len(at), bool)
    begins[1:] = (np.diff(period) != 0) | (np.diff(at) != 1) | (np.diff(tile) != 0)
    ends = np.append(begins[1:], True)[: len(at)]
    period, start, stop = period[begins], at[begins] * half, at[ends] * half + half
    before, after = grams.reach(start, period, level, True), grams.reach(stop, period, level, False)
    start, stop = start - before, stop + after
    open_ended = np.maximum(before, after) >= first - 1
    kept = open_ended | (stop - start >= np.maximum(period, MIN_LENGTH - period))
    return period[kept], start[kept], stop[kept]


def fragments(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text, period, start and stop of stretches of words that equal those one period later.

    Texts lie end to end, the longest first, with a symbol of its own after
    each, so nothing matches across texts and longer periods read only the
    texts long enough for them.
    """
    words = [x.split() for x in texts]
    order = sorted((i for i, own in enumerate(words) if len(own) >= MIN_LENGTH), key=lambda i: -len(words[i]))
    if not order:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    codes: dict[bytes, int] = {}
    symbols: list[int] = []
    starts = []
    for i in order:
        starts.append(len(symbols))
        symbols += [codes.setdefault(w, len(codes)) for w in words[i]]
        symbols.append(-1 - i)
    line, starts, lengths = np.array(symbols, np.int64), np.array(starts), np.array([len(words[i]) for i in order])
    grams = Grams(line)
    found = list(_short_periods(line, grams))
    first = FIRST_OCTAVE
    while lengths[0] >= 2 * first:
        last = np.searchsorted(-lengths, -2 * first, "right") - 1
        found.append(_octave(grams, int(starts[last] + lengths[last] + 1), first))
        first *= 2
    period, start, stop = (np.concatenate(x) for x in zip(*found, strict=True))
    own = np.searchsorted(starts, start, "right") - 1
    return np.array(order)[own], period, start - starts[own], stop - starts[own]


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with two hashes that tell rows apart by id and text, also where ids repeat."""
    return docs.withColumns({"_key": F.xxhash64("doc_id", "text"), "_check": F.xxhash64("text", F.lit(1), "doc_id")})


def runs(docs: DataFrame) -> DataFrame:
    """``_key``, ``_check`` and the sorted array ``runs`` (start, period, length) of each text that has any."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(2))
            keys = [batch.column(i).to_numpy() for i in (0, 1)]
            for a, b in groups(texts):
                text, *found = fragments(texts[a:b])
                columns = [pa.array(k[a:b][text]) for k in keys] + [pa.array(x.astype(np.int32)) for x in found]
                yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in FRAGMENT.split(", ")])

    pieces = _keyed(docs).select(*KEY, "text").mapInArrow(search, FRAGMENT)
    in_order = Window.partitionBy(*KEY, "period").orderBy("start")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = pieces.withColumn("apart", F.coalesce((F.col("start") > reached).cast("int"), F.lit(0)))
    stitched = (
        apart.withColumn("run", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*KEY, "period", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .where(F.col("stop") - F.col("start") >= F.greatest(F.col("period"), MIN_LENGTH - F.col("period")))
    )
    run = F.struct("start", "period", (F.col("stop") - F.col("start") + F.col("period")).alias("length"))
    return stitched.groupBy(*KEY).agg(F.sort_array(F.collect_list(run)).alias("runs"))


def collapse(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed_text``: each text with one period of every run left.

    ``runs`` holds ``start`` (the number of the first word), ``period`` and
    ``length`` in words, by start, then period; a period is always the smallest
    one of its run.  Words are separated by ASCII white space and joined by one
    space.  A NULL or blank text has no runs and an empty ``collapsed_text``.
    Rows are judged one by one, also where ids are NULL or repeat.  Other
    columns are kept; columns already named like the two are replaced.
    """
    text = F.col("text").cast("string")
    keyed = _keyed(docs.drop("runs", "collapsed_text").withColumn("text", text))

    @F.arrow_udf("string")
    def shortened(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for source, own in zip(utf8(texts), found, strict=True):
            words = source.split()
            if own.is_valid:
                start, period, length = (own.values.field(i).to_numpy().astype(np.int64) for i in range(3))
                gone, _ = expanded(start + period, length - period)
                kept = np.ones(len(words), bool)
                kept[gone] = False
                words = [w for w, k in zip(words, kept.tolist(), strict=True) if k]
            out.append(b" ".join(words))
        return pa.array(out, pa.binary()).cast(pa.string())

    joined = keyed.join(runs(docs.select("doc_id", text.alias("text"))), KEY, "left")
    none = F.array().cast("array<struct<start:int,period:int,length:int>>")
    return joined.withColumns({"collapsed_text": shortened("text", "runs"), "runs": F.coalesce("runs", none)}).drop(*KEY)
