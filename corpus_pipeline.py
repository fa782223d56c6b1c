"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
stored as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.cleaning import drop_near_duplicates, drop_poor, drop_toxic
from tallyspark.llm.common import read_table, staged, tokenizer_file
from tallyspark.llm.exact_dedup import drop_exact_duplicates
from tallyspark.llm.packing import pack_documents


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't toxic."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def remove_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of good quality."""
    return drop_poor(docs, read_table(spark, data_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One of each group of documents that are equal but for white space."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One of each group of documents that share most of their five-word shingles."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of the remaining documents' tokens in sequences of 4096."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("exact duplicates", remove_copies),
    ("near duplicates", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), "corpus_pipeline")
    return docs
