"""From raw documents to packed training sequences: score, clean, deduplicate, decontaminate, pack.

Each stage reads what the one before it kept, written as Parquet, so a stage
can be rerun alone and a lost executor repeats only the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlab.llm import contamination, line_chunks, near_duplicates, packing, toxicity
from contactlab.llm.queries import labels_to_learn
from contactlab.llm.texts import saved
from contactlab.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under the rejection limit; the machine learns from the labelled ones."""
    machine = toxicity.fit(toxicity.training_rows(docs, labels_to_learn(spark, sf_dir)))
    return toxicity.score(docs, machine).where(F.col("score") < toxicity.REJECT_AT).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the multi-line passages that an earlier one has; ``n_chars`` follows the text.

    A document of which nothing is left was a copy and goes; one that had no text before stays.
    """
    cut = line_chunks.drop_repeated_chunks(docs)
    kept = cut.where((F.col("n_removed") == 0) | F.col("text").rlike("\\S")).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    pieces = packing.token_pieces(docs)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_near_duplicate),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
