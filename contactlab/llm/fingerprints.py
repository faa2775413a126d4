"""Document fingerprints from closed syncmers.

Every run of ``K`` bytes whose smallest inner run of ``S`` bytes lies at one of
its two edges is an anchor (a closed syncmer).  Whether a run is an anchor
depends on its own bytes only, so an edit moves or breaks no anchor elsewhere,
and equal passages carry equal anchors at equal distances in any document.
A fingerprint is the ``SKETCH`` smallest distinct anchor hashes of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from contactlab.llm.texts import groups
from contactlab.llm.windows import mix, sliding_min

K = 16
S = 6
SKETCH = 64
_INNER = np.uint64((1 << 8 * S) - 1)
_EDGE = K - S


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the closed syncmers of ``data``, in order of position."""
    if len(data) < K:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    padded = np.frombuffer(data + bytes(8), np.uint8)
    eight = np.ndarray(len(data), np.dtype("<u8"), padded.data, strides=(1,))
    inner = mix((eight & _INNER) + np.uint64(1))[: len(data) - S + 1]
    least = sliding_min(inner, _EDGE + 1)
    at = np.flatnonzero((inner[:-_EDGE] == least) | (inner[_EDGE:] == least))
    return at, mix(mix(eight[at]) + eight[at + 8])


def sketches(texts: list[bytes]) -> list[np.ndarray]:
    """The fingerprint of each text: its ``SKETCH`` smallest distinct 32-bit anchor hashes, ascending.

    A text too short to hold an anchor is represented by one hash of the whole
    text, the empty text by nothing.
    """
    out: list[np.ndarray] = []
    for a, b in groups(texts):
        ends = np.cumsum([len(x) for x in texts[a:b]])
        at, hashes = anchors(b"".join(texts[a:b]))
        doc = np.searchsorted(ends, at, side="right")
        whole = at + K <= ends[doc]
        keys = np.unique(doc[whole].astype(np.uint64) << np.uint64(32) | hashes[whole] >> np.uint64(32))
        cuts = np.searchsorted(keys, np.arange(b - a + 1, dtype=np.uint64) << np.uint64(32))
        low = keys.astype(np.uint32)
        for i in range(b - a):
            own = low[cuts[i] : min(cuts[i + 1], cuts[i] + SKETCH)]
            if not len(own) and texts[a + i]:
                own = np.array([xxhash.xxh32_intdigest(texts[a + i])], np.uint32)
            out.append(own)
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of the anchors of two texts that both have; 1 for two empty texts."""
    a, b = set(one.tolist()), set(other.tolist())
    together = a | b
    if not together:
        return 1.0
    both = a & b
    least = sorted(together)[:SKETCH] if len(together) > SKETCH else together
    return sum(x in both for x in least) / len(least)


def spelled(sketch: np.ndarray) -> str:
    return sketch.astype(">u4").tobytes().hex()


EDIT_SCHEMA = (
    "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def edit_resistance(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text before and after a known edit, and compare.

    In falling order of id, each document's last third (in code points) is
    replaced by the beginning of the next document; the last document takes
    the first as its next.  One row per document: ``n_chars``, ``edited_text``,
    both fingerprints, and the likeness of the document's fingerprint to the
    edited text's (``near_edited``) and to the next document's (``near_next``).

    NULL texts count as empty.  A NULL id counts as the smallest id.  Documents
    with equal ids follow each other in order of their texts.  Other columns
    are ignored; an empty table gives an empty result.

    Documents are dealt into ranges of ids, and the first document of each
    range is also sent to the range before it, so neighbours meet without a
    global order in one task.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63))).alias("place"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    cuts = own.approxQuantile("place", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    bounds = np.unique(np.array(cuts, dtype=np.float64))

    def ranges_of(places: np.ndarray) -> np.ndarray:
        return len(bounds) - np.searchsorted(bounds, places.astype(np.float64), side="left")

    @F.arrow_udf(IntegerType())
    def range_of(places: pa.Array) -> pa.Array:
        return pa.array(ranges_of(places.to_numpy(zero_copy_only=False)), pa.int32())

    firsts = own.groupBy(range_of("place").alias("part")).agg(F.max("place").alias("first")).collect()
    heads = {r.part: r.first for r in firsts}  # one number per range
    order = sorted(heads)
    also = {heads[p]: order[i - 1] for i, p in enumerate(order)}
    kind = ArrayType(StructType([StructField("part", IntegerType()), StructField("peek", IntegerType())]))

    @F.arrow_udf(kind)
    def stops(places: pa.Array) -> pa.Array:
        values = places.to_numpy(zero_copy_only=False)
        own_part = ranges_of(values).tolist()
        rows = [
            [(p, 0), (also[v], 1)] if v in also else [(p, 0)] for p, v in zip(own_part, values.tolist(), strict=True)
        ]
        return pa.array([[{"part": a, "peek": b} for a, b in r] for r in rows], pa.list_(pa.struct({"part": pa.int32(), "peek": pa.int32()})))

    dealt = (
        own.withColumn("stop", F.explode(stops("place")))
        .select("doc_id", "text", "place", "stop.part", "stop.peek")
        .repartition(parts, "part")
        .sortWithinPartitions("part", "peek", F.desc("place"), "text")
    )
    return dealt.select("doc_id", "text", "part", "peek").mapInArrow(_compare_neighbours, EDIT_SCHEMA)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by range: its documents in order, then the first document of the next range."""
    waiting: tuple[int | None, str] | None = None
    part, done = None, False
    pairs: list[tuple[int | None, str, str]] = []
    size = 0
    for batch in batches:
        for doc_id, text, its_part, peek in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if its_part != part:
                part, waiting, done = its_part, None, False
            if waiting is not None and not done:
                pairs.append((*waiting, text))
                size += len(waiting[1]) + len(text)
            if peek:
                done = True
            else:
                waiting = (doc_id, text)
            if size > 4_000_000:
                yield _compared(pairs)
                pairs, size = [], 0
    if pairs:
        yield _compared(pairs)


def _compared(pairs: list[tuple[int | None, str, str]]) -> pa.RecordBatch:
    edited = [text[: len(text) - len(text) // 3] + after[: len(text) // 3] for _, text, after in pairs]
    own = sketches([text.encode() for _, text, _ in pairs])
    changed = sketches([x.encode() for x in edited])
    # each document's next is the following pair's own text, except where a range of ids ends
    follows = [i + 1 < len(pairs) and pairs[i + 1][1] is after for i, (_, _, after) in enumerate(pairs)]
    rest = iter(sketches([after.encode() for (_, _, after), known in zip(pairs, follows, strict=True) if not known]))
    nexts = [own[i + 1] if known else next(rest) for i, known in enumerate(follows)]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([p[0] for p in pairs], pa.int64()),
            pa.array([len(p[1]) for p in pairs], pa.int64()),
            pa.array(edited, pa.string()),
            pa.array([spelled(x) for x in own], pa.string()),
            pa.array([spelled(x) for x in changed], pa.string()),
            pa.array([likeness(a, b) for a, b in zip(own, changed, strict=True)], pa.float64()),
            pa.array([likeness(a, b) for a, b in zip(own, nexts, strict=True)], pa.float64()),
        ],
        names=["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )
