"""Preparing a training corpus: from raw documents to packed sequences.

Each stage takes what the one before it kept, stored as Parquet:

1. toxicity: documents that a trained classifier finds toxic are dropped;
2. exact_dedup: of equal texts one stays;
3. near_duplicates: of each group of similar texts one stays;
4. secret_scan: secrets in the texts are replaced;
5. packing: documents are tokenised and placed in sequences of 1024 tokens.

All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm import exact_dedup, near_duplicates, packing, secret_scan, toxicity
from encore.session import scratch_folder
from encore.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't find toxic."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, blanks aside."""
    return exact_dedup.drop_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts."""
    return near_duplicates.drop_similar(docs, width=5, percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their secrets replaced."""
    return secret_scan.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document, or of its pieces, in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_duplicates", drop_similar),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of an input folder through all stages; the packed pieces."""
    docs = read_table(spark, folder, "documents")
    work = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
