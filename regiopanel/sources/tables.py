"""Readers for the raw inputs: fetched feed pages, staged population pages and what-if
requests, each a Parquet dataset (a single file or a folder of files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiopanel.schemas import STAGED_POPULATION_COLUMNS

FEED_PAGE_COLUMNS = ("page_id", "dataset", "entity", "skip", "http_status", "fetched_at", "body")
WHAT_IF_COLUMNS = ("request_id", "requested_at", "model_name", "wegverkeersterrein", "woonterrein",
                   "bedrijventerrein", "begraafplaats", "sportterrein", "volkstuin", "overig_agrarisch_terrein")


def read_feed_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*FEED_PAGE_COLUMNS)


def read_staged(spark: SparkSession, path: str, file_columns: bool = False) -> DataFrame:
    """Staged page files under `path`, searched recursively; files not ending in .parquet
    are skipped. Staged values stay text: every column but the staging time is cast to
    string, whatever type a page file happened to write.

    With `file_columns`, a page file that does not carry its own `page_file` and
    `staged_at` columns gets them from its file name and modification time."""
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
           .parquet(path))
    cols = [F.col(c) if c == "staged_at" else F.col(c).cast("string").alias(c) for c in raw.columns]
    if file_columns and "page_file" not in raw.columns:
        cols.append(F.col("_metadata.file_name").alias("page_file"))
    if file_columns and "staged_at" not in raw.columns:
        cols.append(F.col("_metadata.file_modification_time").alias("staged_at"))
    return raw.select(*cols)


def read_population_pages(spark: SparkSession, path: str) -> DataFrame:
    return read_staged(spark, path, file_columns=True).select(*STAGED_POPULATION_COLUMNS, "page_file", "staged_at")


def read_what_if_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*WHAT_IF_COLUMNS)


class SourceFolder:
    """The three raw inputs kept side by side in one folder as `<name>.parquet`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def feed_pages(self) -> DataFrame:
        return read_feed_pages(self.spark, self.path("feed_pages"))

    def population_pages(self) -> DataFrame:
        return read_population_pages(self.spark, self.path("population_pages"))

    def population_feed_pages(self) -> DataFrame:
        return read_feed_pages(self.spark, self.path("population_feed_pages"))

    def what_if_requests(self) -> DataFrame | None:
        """The what-if requests, or None when the folder holds none."""
        from regiopanel import storage

        path = self.path("what_if_requests")
        return read_what_if_requests(self.spark, path) if storage.exists(self.spark, path) else None
