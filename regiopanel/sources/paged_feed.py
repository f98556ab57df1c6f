"""A paged Atom feed as a Spark data source: one input partition per page offset.

Each partition fetches its page on an executor from a URL template such as
`https://host/odata/{dataset}/{entity}?$skip={skip}` or `file:///data/page_{skip}.xml`.
A failed fetch is retried a bounded number of times; every attempt becomes its own row
(the same shape as the `feed_pages` table), and an offset that keeps failing fails the
job. Without a page count, the driver finds the first empty (or missing, 404) page by
doubling and bisection, a logarithmic number of small fetches.

    spark.dataSource.register(PagedFeedDataSource)
    pages = (spark.read.format("paged_feed").option("url", template).option("dataset", "LX8802")
             .option("entity", "TypedDataSet").option("page_size", "400").load())
"""

from __future__ import annotations

import datetime as dt
import os
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = ("page_id bigint, dataset string, entity string, skip bigint, http_status int, "
          "fetched_at timestamp, body string")


NOT_FOUND = 404


def fetch(url: str, timeout: float) -> tuple[int, str | None]:
    """(status, body) of one fetch; a missing local file is 404, a transport error 0."""
    if url.startswith("file:"):
        path = urllib.request.url2pathname(urllib.parse.urlparse(url).path)
        if not os.path.exists(path):
            return NOT_FOUND, None
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return int(status), resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return int(err.code), None
    except (urllib.error.URLError, OSError, TimeoutError):
        return 0, None


def entry_total(body: str | None) -> int:
    return 0 if body is None else body.count("<entry>") + body.count("<entry ")


class OffsetPartition(InputPartition):
    def __init__(self, skip: int):
        super().__init__(skip)
        self.skip = skip


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.dataset = options.get("dataset", "")
        self.entity = options.get("entity", "")
        self.page_size = int(options.get("page_size", "400"))
        self.retries = int(options.get("retries", "3"))
        self.timeout = float(options.get("timeout", "30"))
        self.pause = float(options.get("retry_pause", "1.0"))
        self.pages = int(options["pages"]) if "pages" in options else None

    def _url(self, skip: int) -> str:
        return self.url.format(skip=skip, dataset=self.dataset, entity=self.entity)

    def _has_entries(self, page: int) -> bool:
        for _ in range(self.retries + 1):
            status, body = fetch(self._url(page * self.page_size), self.timeout)
            if status == 200:
                return entry_total(body) > 0
            if status == NOT_FOUND:
                return False
            time.sleep(self.pause)
        raise RuntimeError(f"page at offset {page * self.page_size} failed {self.retries + 1} times")

    def page_count(self) -> int:
        """Number of non-empty pages: pages 0..n-1 hold entries and page n is empty."""
        if self.pages is not None:
            return self.pages
        if not self._has_entries(0):
            return 0
        hi = 1
        while self._has_entries(hi):
            hi *= 2
        lo = hi // 2
        while hi - lo > 1:
            mid = (lo + hi) // 2
            if self._has_entries(mid):
                lo = mid
            else:
                hi = mid
        return hi

    def partitions(self):
        return [OffsetPartition(i * self.page_size) for i in range(self.page_count())]

    def read(self, partition: OffsetPartition):
        skip = partition.skip
        for attempt in range(self.retries + 1):
            status, body = fetch(self._url(skip), self.timeout)
            page_id = skip * (self.retries + 1) + attempt
            yield (page_id, self.dataset, self.entity, skip, status, dt.datetime.now(dt.timezone.utc), body)
            if status == 200:
                return
            time.sleep(self.pause)
        raise RuntimeError(f"page at offset {skip} of {self.entity} failed {self.retries + 1} times")


class PagedFeedDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> PagedFeedReader:
        return PagedFeedReader(self.options)
