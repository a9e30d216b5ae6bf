"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept and writes its own
as Parquet: drop low-quality text, drop exact copies, keep one document of each
group of near copies, mix the sources by weight, pack into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm import exact_copies, mixing, near_copies, quality, sequence_bins
from canvass.llm.common import read_table
from canvass.llm.tokens import Tokenizer
from canvass.sources.storage import stage, unstage


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; all of them if it has no labels to learn from."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs if model is None else docs.where(quality.quality_score(F.col("text"), model) >= quality.GOOD)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.without_exact_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return sequence_bins.packed_documents(docs, Tokenizer.load())


STAGES = [
    ("quality", good_documents),
    ("exact_copies", distinct_documents),
    ("near_copies", dissimilar_documents),
    ("mixing", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    Each stage's result is written before the next reads it, and removed once
    the next is written. The last one stays until the session ends. An empty
    table, and documents without text, go through like any others.
    """
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), f"corpus_{name}")
        if before is not None:
            unstage(before)
        before = docs
    return docs
