"""Downloads paged feeds of unknown length and stages their entries.

Pages are requested in rounds that grow with what was found: the executors fetch the next pages of all
unfinished feeds side by side, and a feed ends at its first page without entries. Only page
numbers and counts come to the driver. A page that can't be had fails the job, if it lies before the end.
"""

from __future__ import annotations

import time
import uuid
import xml.etree.ElementTree as ET
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiopanel.sources.feeds import parse_entry_fields
from regiopanel.sources.paged_feed import NOT_FOUND, fetch

FIRST_ROUND = 8
#: Pages may have a MB each, so a task takes so few at once.
PAGES_AT_ONCE = 16
FETCHED = "dataset string, entity string, page long, failures long, entries long, body string"


class Feed(NamedTuple):
    dataset: str
    entity: str
    url: str  #: with `{page}` (0, 1, ...) or `{skip}`, and `{attempt}` if the address says which try it is


def entries_in(body: str | None) -> int | None:
    """The number of entries of a page; None if it is no XML document."""
    try:
        return sum(child.tag.rpartition("}")[2] == "entry" for child in ET.fromstring(body or ""))
    except ET.ParseError:
        return None


def request_page(url: str, page: int, page_size: int, retries: int, timeout: float, pause: float) -> tuple[int, int | None, str | None]:
    """Failures before the answer, its number of entries and its body. A page that does not exist has
    no entries; None stands for a page that could not be had."""
    for attempt in range(retries + 1):
        status, body = fetch(url.format(page=page, skip=page * page_size, attempt=attempt), timeout)
        if status == NOT_FOUND:
            return (attempt, None, None) if attempt else (0, 0, None)
        if status == 200 and (entries := entries_in(body)) is not None:
            return attempt, entries, body
        time.sleep(pause)
    return retries + 1, None, None


@contextmanager
def few_pages_at_once(spark: SparkSession) -> Iterator[None]:
    """Jobs that run within it read pages and hand them to Python in small batches, not by the thousand."""
    names = ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch")
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:
            spark.conf.set(name, PAGES_AT_ONCE)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def download_feeds(spark: SparkSession, feeds: Sequence[Feed], folder: str, page_size: int = 400, retries: int = 5, timeout: float = 30.0, pause: float = 1.0) -> DataFrame:
    """Fetches every feed to its end and stages its entries under `folder`, as one file of field-value
    pairs for each page. Returns one row per feed: dataset, entity, pages, failed_requests, entries and
    filled_values."""
    run = f"{folder}/{uuid.uuid4().hex[:12]}"
    known = spark.createDataFrame([tuple(f) for f in feeds], "dataset string, entity string, url string")

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield pd.DataFrame([(row.dataset, row.entity, row.page, *request_page(row.url, row.page, page_size, retries, timeout, pause))], columns=["dataset", "entity", "page", "failures", "entries", "body"])

    ends: dict[tuple[str, str], int] = {}
    begin, size = 0, FIRST_ROUND
    while open_ := [f for f in feeds if (f.dataset, f.entity) not in ends]:
        pages = spark.createDataFrame([tuple(f) for f in open_], known.schema).withColumn("page", F.explode(F.sequence(F.lit(begin).cast("long"), F.lit(begin + size - 1).cast("long"))))
        path = f"{run}/fetched/{begin:012d}"
        pages.repartition(min(len(open_) * size, 10_000)).mapInPandas(ask, FETCHED).write.parquet(path)
        last = F.min(F.when(F.coalesce("entries", F.lit(0)) == 0, F.struct("page", F.col("entries").isNull().alias("lost"))))
        for r in spark.read.schema(FETCHED).parquet(path).groupBy("dataset", "entity").agg(last.alias("end")).where("end is not null").collect():
            if r.end.lost:
                raise RuntimeError(f"page {r.end.page} of {r.dataset} {r.entity} can't be had")
            ends[r.dataset, r.entity] = r.end.page
        begin, size = begin + size, 2 * size

    until = spark.createDataFrame([(*k, v) for k, v in ends.items()], "dataset string, entity string, end long")
    fetched = spark.read.schema(FETCHED).option("recursiveFileLookup", "true").parquet(f"{run}/fetched").join(F.broadcast(until), ["dataset", "entity"]).where("page < end")
    staged = f"{run}/staged"
    by_page = ["dataset", "entity", "page"]
    with few_pages_at_once(spark):
        parse_entry_fields(fetched, by_page).repartition(*by_page).write.partitionBy(*by_page).parquet(staged)
    entries = (spark.read.schema("entry_no int, field string, value string, dataset string, entity string, page long").parquet(staged)
               .groupBy("dataset", "entity", "page").agg(F.max("entry_no").alias("entries"), F.count("value").alias("filled")))
    sums = fetched.select(*by_page, "failures").join(entries, by_page, "left").groupBy("dataset", "entity").agg(F.count("*").alias("pages"), F.sum("failures").alias("failed_requests"), F.sum("entries").alias("entries"), F.sum("filled").alias("filled_values"))
    counts = ("pages", "failed_requests", "entries", "filled_values")
    return known.drop("url").join(sums, ["dataset", "entity"], "left").select("dataset", "entity", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts))
