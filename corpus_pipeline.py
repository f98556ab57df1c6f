"""From raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the folder of the other
tables. All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiopanel.llm import decontaminate, neardup, packing, quality, substring
from regiopanel.llm.scratch import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rejects documents of poor quality."""
    return quality.good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near copies, of a similarity of 0.8 or more."""
    return neardup.without_near_duplicates(docs, percent=80)


def distinct_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that an earlier document has too."""
    return substring.without_repeats(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rejects documents that hold passages of benchmark items."""
    return decontaminate.clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Says where each piece of each document lies in the training sequences."""
    return packing.packed(docs, packing.vocabulary())


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("benchmark passages", unseen_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `documents`, each one's result written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
