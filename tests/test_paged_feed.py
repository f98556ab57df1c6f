"""The paged feed source over local page files (made-up feed pages)."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from regiopanel.plans import ingest
from regiopanel.sources.paged_feed import PagedFeedDataSource
from feedkit import feed


def write_pages(folder, sizes):
    n = 0
    for i, size in enumerate(sizes):
        entries = [{"ID": str(n + j), "RegioS": "GM0001", "Perioden": "2000JJ00"} for j in range(size)]
        n += size
        with open(f"{folder}/page_{i * 3}.xml", "w", encoding="utf-8") as fh:
            fh.write(feed(entries))


def read(spark, folder, **extra):
    spark.dataSource.register(PagedFeedDataSource)
    reader = (spark.read.format("paged_feed").option("url", f"file://{folder}/page_{{skip}}.xml")
              .option("dataset", "LX8802").option("entity", "TypedDataSet").option("page_size", "3")
              .option("retry_pause", "0"))
    for k, v in extra.items():
        reader = reader.option(k, v)
    return reader.load()


def test_reads_every_page_once_until_the_empty_one(spark, scratch_dir):
    write_pages(scratch_dir, [3, 3, 1, 0])
    pages = read(spark, scratch_dir)
    assert sorted(r.skip for r in pages.collect()) == [0, 3, 6]
    rows = ingest.feed_paged_scan(pages).collect()
    assert sorted(int(r.ID) for r in rows) == list(range(7))


def test_a_page_that_always_fails_fails_the_job(spark, scratch_dir):
    write_pages(scratch_dir, [3, 3])
    with pytest.raises((Py4JJavaError, PySparkException)):
        read(spark, scratch_dir, pages="3", retries="1").collect()
