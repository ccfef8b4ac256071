"""The named jobs on stored text tables: each takes a session and the folder of `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import (
    archive,
    decontaminate,
    hard_negatives,
    line_frequency,
    main_text,
    mixing,
    near_duplicates,
    nearest,
    phrases,
    quality,
    sentence_repeats,
    suffix_repeats,
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, and how many of their words lie in them."""
    return decontaminate.contamination_report(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def repeated_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the sentences of passages that occur earlier."""
    return sentence_repeats.remove_repeated_sentences(table(spark, tables_dir, "documents"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files and read every capture back through the index."""
    return archive.archived_captures(table(spark, tables_dir, "pages"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return line_frequency.judge_documents(table(spark, tables_dir, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_boilerplate_words")


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(table(spark, tables_dir, "pages"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters a mix with the target shares of clean, low-quality and toxic text."""
    return mixing.document_rates(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that a document is of high quality."""
    return quality.quality_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs, each under its smallest id."""
    return near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"), shingle_words=2)


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, byte for byte."""
    return suffix_repeats.repeat_digest(table(spark, tables_dir, "documents"))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of another label that score 50 to 95 per cent of an anchor's positives, the first three for each.

    Every 50th vector is an anchor. The label of every seventh is moved on by one first, so that
    the search meets neighbours with a wrong label.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.hard_negatives(vectors, F.col("id") % 50 == 0)


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words are bound most closely."""
    return phrases.collocations(table(spark, tables_dir, "documents"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors found for every 100th vector."""
    vectors = table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest.nearest_neighbours(vectors, F.col("id") % 100 == 0)
