"""From raw documents to packed training sequences, one stored table after the other."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedsync.llm.decontamination import drop_contaminated
from feedsync.llm.exact_dedup import drop_copies
from feedsync.llm.jaccard_join import drop_near_duplicates
from feedsync.llm.packing import pack
from feedsync.llm.quality_classifier import drop_low_quality
from feedsync.llm.text import documents, settle
from feedsync.session import prepare_session


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the folder's quality labels accepts."""
    prepare_session(spark)
    return drop_low_quality(docs, sf_dir)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return drop_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by four fifths of their five-word shingles."""
    prepare_session(spark)
    return drop_near_duplicates(docs, words=5, percent=80)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that quote no ten words of a test item."""
    prepare_session(spark)
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents and their places in sequences of 2048 tokens."""
    prepare_session(spark)
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", good_documents),
    ("exact_dedup", distinct_documents),
    ("near_dedup", dissimilar_documents),
    ("decontamination", clean_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored and read again by the next."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
