"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its lower-cased words, the beginnings of its words and its
length class.  The machine gives each term a weight and a short vector; the
vectors' products let pairs of terms count together, so a beginning that is
harmless in a long text, or next to other words, can matter elsewhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactlab.llm.texts import groups, letter_words, utf8

BUCKETS = 1 << 24
PREFIXES = (3, 4, 5, 6, 7)
FACTORS = 4
#: Texts with this score or more are taken for toxic.
REJECT_AT = 0.7
MAX_TERMS = 4000
MAX_TRAINING_ROWS = 20_000
#: Texts per training step.
BATCH_ROWS = 2048
LETTERS = re.compile(r"[^\W\d_]+")


class Machine(NamedTuple):
    """A fitted machine; row 0 of ``weights`` and ``factors`` stands for terms it does not know."""

    terms: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def bucket(term: str) -> int:
    return xxhash.xxh32_intdigest(term.encode()) % BUCKETS


def terms_of(word: bytes) -> list[int]:
    """Hashed terms of one white-space separated word: each run of letters and its beginnings."""
    found = []
    for run in LETTERS.findall(word.decode().lower()):
        found.append(bucket(run))
        found += [bucket(run[:n] + "*") for n in PREFIXES if n < len(run)]
    return found


def length_term(n_words: int) -> int:
    return bucket(f"#{n_words.bit_length()}")


class _KnownTerms(dict):
    """Rows of the machine that each word touches, as an index into ``sets``; 0 is none."""

    def __init__(self, terms: dict[int, int], limit: int = 500_000):
        super().__init__()
        self.terms, self.limit = terms, limit
        self.sets: list[tuple[int, ...]] = [()]
        self.codes: dict[tuple[int, ...], int] = {(): 0}

    def __missing__(self, word: bytes) -> int:
        known = tuple(sorted(self.terms[t] for t in terms_of(word) if t in self.terms))
        code = self.codes.setdefault(known, len(self.sets))
        if code == len(self.sets):
            self.sets.append(known)
        if len(self) < self.limit:
            self[word] = code
        return code

    def counts(self, text: bytes) -> dict[int, int]:
        """How often the text has each known term."""
        words = letter_words(text)
        found: dict[int, int] = {}
        for code in filter(None, map(self.__getitem__, words)):
            for term in self.sets[code]:
                found[term] = found.get(term, 0) + 1
        size = self.terms.get(length_term(len(words)))
        if size:
            found[size] = 1
        return found


def fit(labelled: DataFrame, max_terms: int = MAX_TERMS, text_column: str = "text", label_column: str = "toxic") -> Machine:
    """Fit a machine on labelled texts; pass a bounded sample, as ``training_rows`` draws it.

    Rows with a NULL label are left out; NULL texts are empty.  Spark counts in
    how many texts of either class each term occurs and keeps the ``max_terms``
    terms that tell the classes apart best.  The driver then sees only those
    terms of each sampled text.  Without both classes every text gets the share
    of class 1 as its score (0 without any row).
    """
    rows = labelled.where(F.col(label_column).isNotNull()).select(
        F.col(text_column).cast("string").alias("text"), (F.col(label_column) > 0).cast("int").alias("label")
    )

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, labels = utf8(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False)
            for a, b in groups(texts):
                own = []
                for text, label in zip(texts[a:b], labels[a:b], strict=True):
                    words = letter_words(text)
                    found = {t for w in set(words) for t in terms_of(w)} | {length_term(len(words))}
                    own.append(np.fromiter(found, np.int64, len(found)) * 2 + label)
                term, n = np.unique(np.concatenate(own), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(term >> 1), pa.array(n * (1 - (term & 1))), pa.array(n * (term & 1))], names=["term", "clean", "toxic"]
                )

    totals = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    none = np.zeros(1), np.zeros((1, FACTORS))
    if not clean or not toxic:
        return Machine({}, 8.0 if toxic else -8.0, *none)
    per_term = rows.mapInArrow(count_terms, "term long, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    odds = F.log((F.col("toxic") + 0.5) / (toxic - F.col("toxic") + 0.5)) - F.log(
        (F.col("clean") + 0.5) / (clean - F.col("clean") + 0.5)
    )
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    best = (
        per_term.where(F.col("toxic") + F.col("clean") > 1)
        .select("term", (odds / error).alias("z"))
        .where(F.abs("z") > 2)
        .orderBy(F.desc(F.abs("z")), "term")
        .limit(max_terms)
        .collect()
    )
    terms = {r.term: i + 1 for i, r in enumerate(best)}

    def known_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _KnownTerms(terms)
        for batch in batches:
            found = [sorted(known.counts(x).items()) for x in utf8(batch.column(0))]
            pairs = [np.array(x, np.int32).reshape(-1, 2) for x in found]
            keys = [xxhash.xxh3_64_intdigest(x.tobytes()) >> 1 for x in pairs]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys, pa.int64()),
                    pa.array([x[:, 0] for x in pairs], pa.list_(pa.int32())),
                    pa.array([x[:, 1] for x in pairs], pa.list_(pa.int32())),
                    batch.column(1),
                ],
                names=["key", "terms", "counts", "label"],
            )

    seen = rows.mapInArrow(known_terms, "key long, terms array<int>, counts array<int>, label int").toArrow().sort_by("key")
    parts = max(1, -(-len(seen) // BATCH_ROWS))
    return Machine(terms, *_train([seen.take(np.arange(i, len(seen), parts)) for i in range(parts)], len(terms) + 1))


def _values(counts: np.ndarray) -> np.ndarray:
    return np.log2(1.0 + counts)


def _entries(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text and term of each entry with its value, and the texts' labels."""
    own, counts = (texts[c].combine_chunks() for c in ("terms", "counts"))
    row = np.repeat(np.arange(len(own)), pc.list_value_length(own).to_numpy(zero_copy_only=False))
    return row, own.flatten().to_numpy().astype(np.int64), _values(counts.flatten().to_numpy()), texts["label"].to_numpy()


def _train(batches: list[pa.Table], size: int, steps: int = 400) -> tuple[float, np.ndarray, np.ndarray]:
    """Adam on the logistic loss with L2 penalties, one batch of texts a step, in turn.

    One factor at a time is spread over the entries of a batch, so memory stays
    at a few numbers per entry.
    """
    batches = [_entries(b) for b in batches]
    share = np.concatenate([b[3] for b in batches]).mean()
    params = np.zeros((1 + FACTORS, size))
    params[1:, 1:] = np.random.default_rng(7).normal(0, 0.05, (size - 1, FACTORS)).T
    bias, first, second = np.log(share / (1 - share)), np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        row, term, x, y = batches[step % len(batches)]
        n = len(y)
        own = params[0][term] - 0.5 * (params[1:] ** 2).sum(0)[term] * x  # a term's pair with itself does not count
        totals = [np.bincount(row, p[term] * x, n) for p in params[1:]]
        margin = bias + np.bincount(row, own * x, n) + 0.5 * sum(t * t for t in totals)
        slope = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y
        each = slope[row] * x
        itself = np.bincount(term, each * x, size)
        pulls = (np.bincount(term, each * t[row], size) - itself * p for t, p in zip(totals, params[1:], strict=True))
        grad = np.stack([np.bincount(term, each, size), *pulls]) / n + 1e-4 * params
        first += 0.1 * (grad - first)
        second += 0.001 * (grad * grad - second)
        params -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        bias -= 0.5 * slope.mean()
    params[:, 0] = 0
    return float(bias), params[0].copy(), params[1:].T.copy()


def score(docs: DataFrame, machine: Machine, text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``score`` between 0 and 1, higher for likelier toxic texts.

    NULL texts score as empty ones.  All columns are kept; a column already
    named ``score`` is replaced.
    """

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        known = _scorer(machine)
        return pa.array([_score(machine, known.counts(t)) for t in utf8(texts)], pa.float64())

    return docs.withColumn("score", scores(F.col(text_column).cast("string")))


_SCORER: list[tuple[Machine, _KnownTerms]] = []


def _scorer(machine: Machine) -> _KnownTerms:
    """The word cache of this Python worker, kept between batches of one machine."""
    if not _SCORER or _SCORER[0][0].terms != machine.terms:
        _SCORER[:] = [(machine, _KnownTerms(machine.terms))]
    return _SCORER[0][1]


def _score(machine: Machine, found: dict[int, int]) -> float:
    margin = machine.bias
    if found:
        at = np.fromiter(found, np.int64, len(found))
        x = _values(np.fromiter(found.values(), np.float64, len(found)))
        vx = machine.factors[at] * x[:, None]
        margin += machine.weights[at] @ x + 0.5 * float((vx.sum(0) ** 2 - (vx * vx).sum(0)).sum())
    return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, label_column: str = "toxic") -> DataFrame:
    """At most ``max_rows`` labelled documents, drawn by a hash of their id: columns ``text`` and the label.

    Both tables are matched on ``doc_id``; documents without a label and labels
    without a document, a NULL id or a NULL value are left out.
    """
    drawn = (
        labels.where(F.col(label_column).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", label_column)
        .orderBy(F.xxhash64("doc_id"), label_column)
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", label_column)
