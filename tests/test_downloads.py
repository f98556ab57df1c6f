"""Downloads of feeds of unknown length, over local files that stand for the answers. All pages are made up."""

import pytest

from feedkit import feed
from regiopanel.sources import downloads
from regiopanel.sources.downloads import Feed, download_feeds


def answers(folder, name, pages):
    """`pages`: for each page the answers to successive requests."""
    for i, tries in enumerate(pages):
        for k, body in enumerate(tries):
            with open(f"{folder}/{name}-{i}-{k}.xml", "w", encoding="utf-8") as out:
                out.write(body)
    return Feed("D", name, f"file://{folder}/{name}-{{page}}-{{attempt}}.xml")


def entry(i, value=None):
    return {"ID": str(i), "Title": value}


def test_every_feed_is_read_to_its_first_empty_page(spark, scratch_dir):
    bad, empty = "<html><p>Service Unavailable", feed([])
    feeds = [answers(scratch_dir, "long", [[feed([entry(i, "x"), entry(-i)])] for i in range(20)] + [[empty]]),
             answers(scratch_dir, "shaky", [[bad, bad, feed([entry(1), entry(1)])], [feed([entry(2, "é ")])], [bad, empty], [bad], [feed([entry(9)])]]),
             answers(scratch_dir, "none", [[empty]]), answers(scratch_dir, "missing", [])]
    got = download_feeds(spark, feeds, f"{scratch_dir}/staged", pause=0.0)
    assert {tuple(r)[1:] for r in got.collect()} == {("long", 20, 0, 40, 60), ("shaky", 2, 2, 3, 4), ("none", 0, 0, 0, 0), ("missing", 0, 0, 0, 0)}


def test_a_page_that_cannot_be_had_fails_the_job(spark, scratch_dir):
    lost = answers(scratch_dir, "lost", [[feed([entry(1)])], ["no xml"], [feed([entry(2)])], [feed([])]])
    with pytest.raises(RuntimeError, match="page 1 of D lost"):
        download_feeds(spark, [lost], f"{scratch_dir}/staged", pause=0.0)


def test_pages_are_read_a_few_at_once(spark, scratch_dir, monkeypatch):
    setting, seen, parse = "spark.sql.parquet.columnarReaderBatchSize", [], downloads.parse_entry_fields
    monkeypatch.setattr(downloads, "parse_entry_fields", lambda *args: seen.append(int(spark.conf.get(setting))) or parse(*args))
    before = spark.conf.get(setting)
    feeds = [answers(scratch_dir, "few", [[feed([entry(1)])], [feed([])]])]
    assert download_feeds(spark, feeds, f"{scratch_dir}/staged", pause=0.0).head().entries == 1
    assert seen == [downloads.PAGES_AT_ONCE] and spark.conf.get(setting) == before
