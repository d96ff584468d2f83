"""Prepares a folder's documents for training, from raw texts to packed sequences.

Each stage takes the documents that the stage before it kept, written as Parquet:
texts in no language go, of equal texts and of near-duplicates one stays, and the
rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.common import stage
from strata.llm.exact_dedup import drop_exact_duplicates
from strata.llm.language_id import drop_unidentified, training_sample
from strata.llm.packing import pack_documents
from strata.llm.simhash import drop_near_duplicates
from strata.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose text is in a language."""
    return drop_unidentified(docs, training_sample(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return drop_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near-duplicates."""
    return drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences."""
    return pack_documents(docs)


STAGES = [
    ("language identification", identified),
    ("exact deduplication", distinct_texts),
    ("near-duplicate removal", distinct_contents),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is written before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
