"""Named corpus queries: each reads its tables from a data folder and returns its whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlab.llm import (
    contamination,
    filter_audit,
    fingerprints,
    languages,
    line_chunks,
    near_duplicates,
    packing,
    pages,
    passage_graph,
    suffix_groups,
    toxicity,
    url_filter,
)
from contactlab.sources.tables import read_table


def syncmer_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of its text with the last third replaced, and how alike they stay."""
    found = fingerprints.edit_resistance(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every token of every document in training sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _label_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def labels_to_learn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels without the third that is held out for measuring accuracy."""
    return read_table(spark, data_dir, "labels").where(~_label_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a machine that never saw the labels of the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    machine = toxicity.fit(toxicity.training_rows(docs, labels_to_learn(spark, data_dir)))
    return toxicity.score(docs.select("doc_id", "text"), machine).select(
        "doc_id",
        _label_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.REJECT_AT).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned without the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    coder = languages.fit(docs.where(~held_out))
    return languages.identify(docs.select("doc_id", "text", held_out.alias("held_out")), coder).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = pages.extract(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the multi-line passages that an earlier document already has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_chunks.drop_repeated_chunks(docs).select("doc_id", "n_lines", "n_removed", "text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, in its own words or with other numbers, names or units."""
    return contamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the 50-word passages that an earlier document has."""
    kept = passage_graph.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the 400-byte strings that occur anywhere else."""
    kept = suffix_groups.drop_repeated_bytes(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates of every document, named by its smallest id."""
    return near_duplicates.duplicate_groups(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language's documents, step by step in each of their 120 orders."""
    return filter_audit.audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


#: Addresses with a settled verdict; where two fit, the longer one holds.
URL_RULES = {
    "net/": url_filter.BLOCK,
    "example.net/en/": url_filter.ALLOW,
    "example.com/de/": url_filter.BLOCK,
    "org/fr/": url_filter.ALLOW,
}


#: Words that mark a host as unwanted; the trees learn what addresses with such hosts look like.
UNWANTED_HOST_WORDS = [
    "ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "loans", "pharmacy",
    "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "warez", "xxx",
]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the address of every web page is allowed or blocked: by rule, else by trees learned from hosts with unwanted words."""
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    labelled = urls.select("url", url_filter.has_host_word("url", UNWANTED_HOST_WORDS).cast("int").alias("blocked"))
    judged = url_filter.judge(urls, URL_RULES, labelled)
    return judged.select("page_id", "host", "path", "rule", "verdict", "blocked_probability")
