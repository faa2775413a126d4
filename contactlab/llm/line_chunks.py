"""Removal of multi-line passages that repeat across documents.

A hash rolls over each two neighbouring lines of a document.  Two lines that
follow each other in an earlier place too are repeated, and a run of such pairs
is a repeated passage, which goes from its first line to its last.  Everything
here is DataFrame expressions; texts are compared byte by byte before anything
is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactlab.llm.texts import identified, saved

#: Repeated passages with less text than this stay: closing braces and the like follow each other everywhere.
MIN_CHARS = 40


def lines_of(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_pairs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` and ``next`` (places from 0) and ``hash`` of each two neighbouring lines of ``text``.

    Blank lines are passed over: they would make a passage of any single line
    that has one beside it.
    """
    filled = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.get("lines", i).rlike("\\S"))
    pairs = F.transform(
        "filled",
        lambda line, i: F.struct(
            line.alias("line"),
            F.get("filled", i + 1).alias("next"),
            F.xxhash64(F.get("lines", line), F.get("lines", F.get("filled", i + 1))).alias("hash"),
        ),
    )
    cut = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", lines_of(F.col("text")).alias("lines"))
    # the outer form keeps the optimizer from testing the size of the array on the raw text
    placed = cut.select("doc_id", "lines", filled.alias("filled")).select("doc_id", F.explode_outer(pairs).alias("pair"))
    return placed.select("doc_id", "pair.*").where("next IS NOT NULL")


def repeated_pairs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` and ``next`` of every two neighbouring lines whose bytes occur in an earlier place.

    Places are ordered by ``doc_id``, then by position; the first one stays, so
    a pair that shares a line with it does not count.  Hashes alone are grouped
    first; only pairs with a repeated hash travel with their texts, each to be
    compared with the first text of that hash.
    """
    hashed = line_pairs(docs)
    firsts = (
        hashed.groupBy("hash")
        .agg(F.min(F.struct("doc_id", "line", "next")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("hash", "first")
    )
    by_doc = hashed.join(firsts, "hash").groupBy("doc_id").agg(F.collect_set(F.struct("line", "next", "hash", "first")).alias("pairs"))
    read = docs.join(by_doc, "doc_id").select("doc_id", "pairs", lines_of(F.col("text")).alias("lines"))
    with_texts = F.transform(
        "pairs", lambda p: F.struct(p.alias("pair"), F.concat_ws("\n", F.get("lines", p["line"]), F.get("lines", p["next"])).alias("both"))
    )
    rows = read.select("doc_id", F.explode_outer(with_texts).alias("row")).select("doc_id", "row.pair.*", "row.both")
    repeated = saved(rows, "repeated-lines")
    in_first_doc = F.col("doc_id") == F.col("first.doc_id")
    first_texts = repeated.where(in_first_doc & (F.col("line") == F.col("first.line"))).groupBy("hash").agg(F.first("both").alias("first_both"))
    return (
        repeated.where(~(in_first_doc & (F.col("line") <= F.col("first.next"))))
        .join(first_texts, "hash")
        .where(F.col("both") == F.col("first_both"))
        .select("doc_id", "line", "next")
    )


def _runs(pairs: str) -> Column:
    """First and last line of each run of ``pairs`` (line, next) in which every pair goes on from the one before."""
    begins = F.filter(pairs, lambda p, i: ~F.coalesce(F.get(pairs, i - 1)["next"] == p["line"], F.lit(False)))
    ends = F.filter(pairs, lambda p, i: ~F.coalesce(F.get(pairs, i + 1)["line"] == p["next"], F.lit(False)))
    return F.zip_with(begins, ends, lambda a, b: F.struct(a["line"].alias("first"), b["next"].alias("last")))


def _repeated_lines(min_chars: int) -> Column:
    """Places of all lines in those ``runs`` whose ``lines`` have enough text."""
    long = F.filter("runs", lambda r: F.length(F.array_join(F.slice("lines", r["first"] + 1, r["last"] - r["first"] + 1), "")) >= min_chars)
    return F.flatten(F.transform(long, lambda r: F.sequence(r["first"], r["last"])))


def drop_repeated_chunks(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the repeated multi-line passages of ``text``, and the counts ``n_lines`` and ``n_removed``.

    A passage is two or more lines, each two neighbours of which occur in an
    earlier place, with ``min_chars`` characters in all; a single repeated line
    stays.  Every document is kept, if need be with an empty text; a NULL text
    stays NULL and has no lines.  Documents without an id, or whose id also has
    another text, are neither compared nor changed; repeated rows count as one
    document.  Other columns are kept; columns already named
    ``n_lines`` or ``n_removed`` are replaced.
    """
    found = repeated_pairs(identified(docs))
    per_doc = found.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("line", "next"))).alias("pairs"))
    cut = (
        docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
        .join(per_doc, F.col("row.doc_id") == F.col("doc_id"), "left")
        .select("row", _runs("pairs").alias("runs"), lines_of(F.col("row.text")).alias("lines"))
        .select("row", "lines", _repeated_lines(min_chars).alias("dropped"))
    )
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    kept = cut.select(
        "row",
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.transform(left, lambda i: F.get("lines", i))).alias("kept"),
    )
    others = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    return kept.select(
        *[F.array_join("kept", "\n").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in others],
        F.when(F.col("kept").isNull(), 0).otherwise(F.col("n_lines")).alias("n_lines"),
        F.when(F.col("kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept")).alias("n_removed"),
    )
