"""Jobs of this package over a folder of input tables: each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm import (bpe, exact_dedup, language_model, main_text, near_duplicates, neighbours,
                        packing, ranked_search, secret_scan, token_counts, toxicity, warc)
from encore.sources.tables import read_table


def token_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    return bpe.encoding_digests(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    return token_counts.over_limit(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document."""
    return secret_scan.secret_report(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.toxicity_scores(read_table(spark, folder, "documents"),
                                    read_table(spark, folder, "labels"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives, normalised and read back."""
    return warc.archive_round_trip(read_table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of those with the same text."""
    return exact_dedup.copy_report(read_table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest neighbours of every twentieth embedding."""
    return neighbours.embedding_neighbours(read_table(spark, folder, "embeddings"))


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability by language models of the training part."""
    return language_model.language_scores(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"),
                                                 width=4, percent=85)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return ranked_search.search(read_table(spark, folder, "documents"),
                                read_table(spark, folder, "benchmark"))
