"""One job per corpus operator: reads its tables from a folder and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiopanel.llm import chat, decontaminate, language, linededup, neardup, outliers, packing, quality, resampling, substring, toxicity, urls


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Hosts and paths with a standing verdict.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that is no snapshot of a longer one, as text."""
    return chat.rendered_conversations(_table(spark, folder, "conversations"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics of every document, and whether it passes the quality rules."""
    return outliers.quality_rules(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language.document_languages(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, and its worst sentence."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return packing.packed(_table(spark, folder, "documents"), packing.vocabulary())


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of every page is allowed or blocked, and by which rule."""
    return urls.judged_urls(_table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items."""
    return decontaminate.contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, and the one of each group to keep."""
    return neardup.near_duplicates(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that an earlier document has too."""
    return substring.repeated_passages(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good the text of every document is."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document are repeated ones that go, and a digest of what stays."""
    cut = linededup.cut_documents(_table(spark, folder, "documents"))
    text = F.coalesce("document.text", F.lit(""))
    return cut.select("document.doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document looks like the benchmark's texts, and the quarter that is drawn by that."""
    return resampling.resampled(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
