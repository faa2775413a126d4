"""Near-duplicate documents by BagMinHash signatures of their word shingles.

A text is a bag of five-word shingles; two texts are near duplicates when the
weighted Jaccard similarity of their bags is at least 0.8.  Every shingle runs
Poisson processes over its weight: the first unit, then intervals that double,
each with events at random times in random registers.  A register keeps its
earliest event, so two bags agree in a register exactly as often as they are
similar.  Registers are banded to find candidates, whose bags are then compared
in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactlab.llm.repeats import signed, word_symbols
from contactlab.llm.texts import groups, saved, utf8
from contactlab.llm.windows import mix

SHINGLE = 5
SIMILARITY = 0.8
REGISTERS = 128
#: Registers per band: 32 bands miss a pair of similarity 0.8 once in ten million times.
BAND = 4
_EVENT, _REGISTER, _LAYER = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def bags(texts: list[bytes], shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of all texts: the text's index, hash and count of each, ordered by text and hash.

    Letters' case does not matter (ASCII).  A text with fewer words than a
    shingle has one shingle of all its words, a text without words none.
    """
    symbols, starts = word_symbols([x.lower() for x in texts])
    lengths = np.diff(starts)
    counts = np.where(lengths >= shingle, lengths - shingle + 1, np.minimum(lengths, 1))
    doc = np.repeat(np.arange(len(texts)), counts)
    at = starts[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    padded = np.concatenate([symbols, np.zeros(shingle, np.uint64)])
    hashes = np.zeros(len(doc), np.uint64)
    for i in range(shingle):
        hashes = mix(hashes + np.where(i < lengths[doc], padded[at + i], np.uint64(i)))
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    return doc[first], hashes[first], np.diff(np.append(first, len(doc)))


def signatures(doc: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n_docs: int, registers: int = REGISTERS) -> np.ndarray:
    """Earliest event time in each register of each text; infinite for texts without shingles."""
    layers = np.ceil(np.log2(counts)).astype(np.int64) + 1
    row = np.repeat(np.arange(len(doc)), layers)
    layer = np.arange(len(row)) - np.repeat(np.cumsum(layers) - layers, layers)
    rate = np.where(layer > 0, 2.0 ** (layer - 1), 1.0)
    above = np.where(layer > 0, rate, 0.0)  # weight below the layer
    inside = (counts[row] - above) / rate  # share of the layer that the weight fills
    seeds = mix(hashes[row] + layer.astype(np.uint64) * _LAYER)
    doc = doc[row]
    weight = np.bincount(doc, rate * np.minimum(inside, 1), n_docs)
    horizon = registers * (np.log(registers) + 3) / np.maximum(weight, 1)
    out = np.full(n_docs * registers, np.inf)
    wanted = weight > 0
    while wanted.any():
        live = np.flatnonzero(wanted[doc])
        time = np.zeros(len(live))
        step = np.zeros(1, np.uint64)
        while len(live):
            draw = mix(seeds[live] + step * _EVENT)
            time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53) / rate[live]
            near = time <= horizon[doc[live]]
            live, time, draw = live[near], time[near], mix(draw[near] + _REGISTER)
            counted = (draw >> np.uint64(32)).astype(np.float64) / 2.0**32 < inside[live]
            register = (draw & np.uint64(0xFFFFFFFF)).astype(np.int64)[counted] % registers
            np.minimum.at(out, doc[live[counted]] * registers + register, time[counted])
            step += np.uint64(1)
        wanted = wanted & np.isinf(out.reshape(n_docs, registers)).any(1)
        horizon = np.where(wanted, horizon * 2, horizon)
    return out.reshape(n_docs, registers)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), utf8(batch.column(1))
        for a, b in groups(texts):
            doc, hashes, counts = bags(texts[a:b])
            times = signatures(doc, hashes, counts, b - a).view(np.uint64).reshape(b - a, -1, BAND)
            bands = np.zeros(times.shape[:2], np.uint64) + np.arange(times.shape[1], dtype=np.uint64)
            for i in range(BAND):
                bands = mix(bands + times[:, :, i])
            filled = np.bincount(doc, minlength=b - a) > 0
            offsets = np.concatenate([[0], np.cumsum(filled * bands.shape[1])]).astype(np.int32)
            same = [xxhash.xxh3_128_digest(b" ".join(t.lower().split())) for t in texts[a:b]]
            yield pa.RecordBatch.from_arrays(
                [ids.slice(a, b - a), pa.array(same, pa.binary()), pa.ListArray.from_arrays(offsets, signed(bands[filled].ravel()))],
                names=["doc_id", "words", "bands"],
            )


def _bag_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's bag as sorted distinct 32-bit numbers: the second of two equal shingles gets another number."""
    for batch in batches:
        ids, texts = batch.column(0), utf8(batch.column(1))
        for a, b in groups(texts):
            doc, hashes, counts = bags(texts[a:b])
            row = np.repeat(np.arange(len(doc)), counts)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            numbers = (mix(hashes[row] + nth.astype(np.uint64) * _EVENT) >> np.uint64(32)).astype(np.uint32)
            cuts = np.searchsorted(doc[row], np.arange(b - a + 1))
            own = [np.unique(numbers[i:j]).tobytes() for i, j in zip(cuts, cuts[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([ids.slice(a, b - a), pa.array(own, pa.binary())], names=["doc_id", "bag"])


def _similar(least: float):
    @F.arrow_udf("boolean")
    def similar(one: pa.Array, other: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(one, other, strict=True):
            x, y = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
            if min(len(x), len(y)) < least * max(len(x), len(y)):
                found.append(False)
                continue
            both = len(np.intersect1d(x, y, assume_unique=True))
            found.append(both >= least * (len(x) + len(y) - both))
        return pa.array(found, pa.bool_())

    return similar


def _alike(pairs: DataFrame, bag: DataFrame, similarity: float) -> DataFrame:
    """The distinct pairs ``a``, ``b`` whose whole bags are similar enough."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    one = bag.select(F.col("doc_id").alias("a"), F.col("bag").alias("bag_a"))
    other = bag.select(F.col("doc_id").alias("b"), F.col("bag").alias("bag_b"))
    return pairs.join(other, "b").join(one, "a").where(_similar(similarity)("bag_a", "bag_b")).select("a", "b")


def _numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, group_id, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            numbers = np.frombuffer(own, np.uint32).astype(np.int64)
            same = [np.full(len(numbers), x) for x in (doc_id, group_id, len(numbers))]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*same, numbers)], names=["doc_id", "group_id", "size", "number"])


def _sharing_rare_shingles(docs: DataFrame, bag: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of different groups that share one of the rarest shingles of both.

    Two bags of similarity s differ in at most a share 1 - s of either, so with
    all shingles in one order, rarest first, the first (1 - s) * size + 1 of
    each must have one in common.  What follows the first common one bounds how
    much the two can share in all; pairs that stay under the required overlap
    are left out by the join itself.  Per shingle, only documents outside its
    commonest group look for partners.

    The smaller bag of a pair needs more: a share of at least 2s / (1 + s) of it
    has to follow from the common shingle on.  Rows are ``early`` where this
    holds, and of two partners one has to be, so texts that share a template but
    are less similar than s do not meet, however many they are.
    """
    every = docs.join(bag, "doc_id").select("doc_id", "group_id", "bag")
    every = saved(every.mapInArrow(_numbers, "doc_id long, group_id long, size long, number long"), "shingles")
    often = every.groupBy("number").agg(F.count("*").alias("n"))
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("n", "number"))
    rarest = every.join(often, "number").withColumn("rank", rank)
    rarest = rarest.where(F.col("rank") <= F.col("size") - F.ceil(F.col("size") * (similarity - 1e-9)) + 1).where("n > 1")
    left = F.col("size") - F.col("rank") + 1  # shingles from this one on
    early = left * (1 + similarity) >= F.col("size") * 2 * (similarity - 1e-9)
    rarest = saved(rarest.select("doc_id", "group_id", "number", "size", left.alias("left"), early.alias("early")), "rarest-shingles")
    sizes = rarest.groupBy("number", "group_id").agg(F.count("*").alias("n"), F.max("early").alias("early"))
    main = sizes.groupBy("number").agg(
        F.max(F.struct("n", "group_id")).alias("main"), F.count("*").alias("groups"), F.max("early").alias("any_early")
    )
    looking = rarest.join(main.where("groups > 1 AND any_early"), "number").where("group_id <> main.group_id")
    looking = looking.select("number", *[F.col(c).alias(f"{c}_a") for c in ("doc_id", "group_id", "size", "left", "early")])
    enough = F.least("left", "left_a") * (1 + similarity) >= (F.col("size") + F.col("size_a")) * (similarity - 1e-9)
    met = looking.where("early_a").join(rarest, "number").union(looking.where("NOT early_a").join(rarest.where("early"), "number"))
    return met.where((F.col("group_id_a") != F.col("group_id")) & enough).select(F.col("doc_id_a").alias("a"), F.col("doc_id").alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """``doc_id`` and smallest connected id ``group_id`` of every document in the columns ``a`` and ``b``.

    Every document takes the smallest label around it, then its label's label,
    until none changes; written tables keep the lineage short.
    """
    both = saved(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.first("a")).alias("group_id"))
    while True:
        labels = saved(labels, "labels")
        around = both.join(labels, both["b"] == labels["doc_id"]).groupBy("a").agg(F.min("group_id").alias("near"))
        nearest = labels.join(around, labels["doc_id"] == around["a"]).select(
            "doc_id", F.col("group_id").alias("old"), F.least("group_id", "near").alias("next")
        )
        further = labels.select(F.col("doc_id").alias("next"), F.col("group_id").alias("further"))
        moved = saved(
            nearest.join(further, "next", "left").select("doc_id", "old", F.least("next", "further").alias("group_id")), "labels"
        )
        labels = moved.select("doc_id", "group_id")
        if moved.where("old <> group_id").isEmpty():
            return labels


def duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``group_id`` of every document: the smallest id among its near duplicates.

    Near duplicates of near duplicates share a group.  ``docs`` has ``doc_id``
    and ``text``.  A document without words, or with a NULL id, is a group of
    its own.  Texts with the same words (ASCII case and white space aside) are
    grouped at once, and only the first of them is compared with other texts.

    In each bucket of equal bands all documents are compared with the one that
    shares most buckets with most others, so the original of many edited copies
    gathers them at once.  Documents of one bucket that are still apart are
    compared when they share one of their rarest shingles, which any two texts
    of the required similarity do.  So no link between groups is lost, and a
    group of n copies costs about n comparisons.
    """
    known = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    sketched = saved(known.mapInArrow(_sketch, "doc_id long, words binary, bands array<long>"), "signatures")
    worded = sketched.where(F.size("bands") > 0)
    firsts = worded.groupBy("words").agg(F.min("doc_id").alias("first"))
    copies = saved(worded.select("doc_id", "words").join(firsts, "words").select("doc_id", "first"), "copies")
    distinct = worded.join(copies.where("doc_id = first").select("doc_id").distinct(), "doc_id", "left_semi")
    placed = distinct.select("doc_id", F.explode_outer("bands").alias("bucket"))
    crowded = placed.groupBy("bucket").agg(F.count("*").alias("n"), (F.min("doc_id") < F.max("doc_id")).alias("crowded"))
    members = saved(placed.join(crowded.where("crowded").select("bucket", "n"), "bucket").distinct(), "crowded-buckets")
    company = members.groupBy("doc_id").agg(F.sum("n").alias("company"))
    members = saved(members.join(company, "doc_id").select("bucket", "doc_id", "company"), "buckets")
    texts = known.join(members.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    bag = saved(texts.mapInArrow(_bag_column, "doc_id long, bag binary"), "bags")

    # first the best-connected document of each bucket with all others there
    leaders = members.groupBy("bucket").agg(F.max(F.struct("company", "doc_id")).alias("leader"))
    led = members.join(leaders, "bucket").select(F.col("doc_id").alias("a"), F.col("leader.doc_id").alias("b"))
    links = saved(_alike(led.where("a <> b"), bag, similarity), "similar")
    groups_so_far = components(links)
    # then what is still apart in a bucket
    now = members.join(groups_so_far, "doc_id", "left").select("bucket", "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))
    apart = now.groupBy("bucket").agg((F.min("group_id") < F.max("group_id")).alias("apart")).where("apart")
    waiting = saved(now.join(apart, "bucket", "left_semi").select("doc_id", "group_id").distinct(), "apart")
    more = saved(_alike(_sharing_rare_shingles(waiting, bag, similarity), bag, similarity), "similar")
    groups_so_far = components(links.union(more))
    nearest = groups_so_far.select(F.col("doc_id").alias("first"), "group_id")
    grouped = copies.join(nearest, "first", "left").select("doc_id", F.coalesce("group_id", "first").alias("group_id"))
    alone = docs.select("doc_id").join(grouped.distinct(), "doc_id", "left")
    return alone.select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Rows that repeat both ``doc_id`` and ``text`` count once: one of them stays.
    Rows without an id all stay.
    """
    others = saved(duplicate_groups(docs, similarity).where("doc_id <> group_id").select("doc_id").distinct(), "near-duplicates")
    kept = docs.join(others, docs["doc_id"] == others["doc_id"], "left_anti")
    # few ids repeat, if any, so only their rows are compared
    repeated = saved(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    once = kept.join(repeated, kept["doc_id"] == repeated["doc_id"], "left_anti")
    return once.union(kept.join(repeated, kept["doc_id"] == repeated["doc_id"], "left_semi").dropDuplicates(["doc_id", "text"]))
