"""Language identification with error-correcting output codes.

Every language has a codeword of plus and minus ones.  For each position of
the code, a binary classifier over character n-grams says which of the two
halves of the languages a text belongs to.  The language whose codeword loses
least against all answers, weighted by how sure they are, is the prediction; a
wrong answer at one position is outvoted by the others.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactlab.llm.texts import groups, letter_words, utf8

SIZES = (2, 3)
MAX_ROWS_PER_LANGUAGE = 5_000
MIN_COUNT = 5
MAX_GRAMS = 60_000
UNKNOWN = "und"
RUN = re.compile(r"[^\W\d_]+")


class Coder(NamedTuple):
    """Languages, their codewords (language x position) and, per n-gram, a weight for each position."""

    languages: list[str]
    code: np.ndarray
    grams: dict[str, int]
    weights: np.ndarray


def codewords(n: int) -> np.ndarray:
    """One codeword of plus and minus ones per language, any two well apart.

    Up to six languages get every way to split them in two; more languages get
    random splits, 15 positions per doubling of their number.
    """
    if n <= 1:
        return np.ones((n, 1))
    if n <= 6:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(splits, np.float64).T
    rng = np.random.default_rng(11)
    drawn = [rng.permutation(np.arange(n) % 2 * 2 - 1) for _ in range(15 * (n - 1).bit_length())]
    return np.array(drawn, np.float64).T


def grams_of(word: str) -> list[str]:
    """The character n-grams of every run of letters, with its ends marked."""
    found = []
    for run in RUN.findall(word.lower()):
        # fractions and raised digits count as word characters, yet are no letters
        for letters in [run] if run.isalpha() else "".join(c if c.isalpha() else " " for c in run).split():
            marked = f" {letters} "
            found += [marked[i : i + n] for n in SIZES for i in range(len(marked) - n + 1)]
    return found


def fit(
    docs: DataFrame, max_rows: int = MAX_ROWS_PER_LANGUAGE, text_column: str = "text", lang_column: str = "lang", id_column: str = "doc_id"
) -> Coder:
    """Learn from texts with a known language; rows with a NULL language or text are left out.

    About ``max_rows`` texts of each language are drawn by a hash of their id,
    so rare languages are learned from all their texts.  Spark counts the
    n-grams per language; the most frequent ``MAX_GRAMS`` come to the driver.
    """
    known = docs.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    sizes = {r[0]: r.n for r in known.groupBy(lang_column).agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return Coder([], codewords(0), {}, np.zeros((1, 1)))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, max_rows / sizes[lang]))])
    draw = F.pmod(F.xxhash64(F.lit("language"), id_column), F.lit(1_000_000)) / 1_000_000
    drawn = known.where(draw < share[F.col(lang_column)]).select(
        F.col(text_column).cast("string"), (F.array_position(F.lit(languages), F.col(lang_column)) - 1).cast("int")
    )

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = utf8(batch.column(0)), batch.column(1).to_pylist()
            for a, b in groups(texts):
                words: dict[tuple[int, bytes], int] = {}
                for text, lang in zip(texts[a:b], langs[a:b], strict=True):
                    for word in letter_words(text):
                        words[lang, word] = words.get((lang, word), 0) + 1
                counts: dict[tuple[str, int], int] = {}
                for (lang, word), n in words.items():
                    for gram in grams_of(word.decode()):
                        counts[gram, lang] = counts.get((gram, lang), 0) + n
                yield pa.RecordBatch.from_arrays(
                    [pa.array([g for g, _ in counts], pa.string()), pa.array([x for _, x in counts], pa.int32()), pa.array(list(counts.values()), pa.int64())],
                    names=["gram", "lang", "n"],
                )

    frequent = (
        drawn.mapInArrow(count_grams, "gram string, lang int, n long")
        .groupBy("gram")
        .pivot("lang", list(range(len(languages))))
        .agg(F.sum("n"))
        .na.fill(0)
        .withColumn("n", sum((F.col(str(i)) for i in range(len(languages))), F.lit(0)))
        .where(F.col("n") >= MIN_COUNT)
        .orderBy(F.desc("n"), "gram")
        .limit(MAX_GRAMS)
        .collect()
    )
    code = codewords(len(languages))
    if not frequent:
        return Coder(languages, code, {}, np.zeros((1, code.shape[1])))
    counts = np.array([r[1 : 1 + len(languages)] for r in frequent], np.float64)
    rates = (counts + 0.5) / (counts.sum(0) + 0.5 * len(counts))
    plus, minus = code > 0, code < 0
    weights = np.log(rates @ plus / np.maximum(plus.sum(0), 1)) - np.log(
        np.maximum(rates @ minus / np.maximum(minus.sum(0), 1), 1e-9)
    )
    return Coder(languages, code, {r.gram: i + 1 for i, r in enumerate(frequent)}, np.vstack([np.zeros(code.shape[1]), weights]))


class _WordAnswers(dict):
    """Row in ``answers`` of each word: its n-grams' summed weights per position, then their number."""

    def __init__(self, coder: Coder, limit: int = 600_000):
        super().__init__()
        self.coder, self.limit = coder, limit
        self.answers = np.zeros((1024, coder.weights.shape[1] + 1), np.float32)
        self.used = 0

    def __missing__(self, word: bytes) -> int:
        if self.used >= self.limit:
            self.clear()
            self.used = 0
        if self.used == len(self.answers):
            self.answers = np.concatenate([self.answers, np.zeros_like(self.answers)])
        at, self.used = self.used, self.used + 1
        found = grams_of(word.decode())
        rows = [i for i in map(self.coder.grams.get, found) if i]
        self.answers[at, :-1] = np.add.reduce(self.coder.weights[rows], 0)
        self.answers[at, -1] = len(found)
        self[word] = at
        return at

    def total(self, text: bytes) -> np.ndarray:
        """Summed answers over all words of a text, a bounded number of words at a time."""
        words, total = letter_words(text), np.zeros(self.answers.shape[1])
        for i in range(0, len(words), 100_000):
            if self.used + 100_000 > self.limit:
                self.clear()
                self.used = 0
            part = words[i : i + 100_000]
            at = np.fromiter(map(self.__getitem__, part), np.int64, len(part))
            total += self.answers[at].sum(0, dtype=np.float64)
        return total


_ANSWERS: list[_WordAnswers] = []


def _answers(coder: Coder) -> _WordAnswers:
    """The word cache of this Python worker, kept between batches and tasks of one coder."""
    if not _ANSWERS or not np.array_equal(_ANSWERS[0].coder.weights, coder.weights):
        _ANSWERS[:] = [_WordAnswers(coder)]
    return _ANSWERS[0]


def decode(total: np.ndarray, coder: Coder) -> tuple[str, float]:
    """The language with the least exponential loss over all positions, and how clearly it wins (0 to 1)."""
    if not total[-1] or not coder.languages:
        return UNKNOWN, 0.0
    margins = np.clip(4 * total[:-1] / total[-1], -8, 8)
    losses = np.exp(-coder.code * margins).mean(1)
    shares = 1 / losses**2
    best = int(losses.argmin())
    return coder.languages[best], float(shares[best] / shares.sum())


def identify(docs: DataFrame, coder: Coder, text_column: str = "text", ambiguous_below: float = 0.6) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` (a score under ``ambiguous_below``).

    A text that is NULL or has no letter is ``und`` with score 0.  All columns
    are kept, except that equally named ones are replaced.
    """

    @F.arrow_udf("struct<lang:string, score:double>")
    def predicted(texts: pa.Array) -> pa.Array:
        answers = _answers(coder)
        found = [decode(answers.total(t), coder) for t in utf8(texts)]
        return pa.StructArray.from_arrays(
            [pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], names=["lang", "score"]
        )

    rest = [docs[c] for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    return docs.select(*rest, predicted(docs[text_column].cast("string")).alias("_found")).select(
        *[c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")],
        F.col("_found.lang").alias("lang_pred"),
        F.col("_found.score").alias("score"),
        (F.col("_found.score") < ambiguous_below).alias("ambiguous"),
    )
