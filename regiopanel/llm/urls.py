"""URL filters: a blocked Bloom filter passes possible hits to an exact join with the list.

The list holds canonical URLs (host and path), each with a verdict. An entry covers its host, all
its subdomains, and every path that begins with its own; the longest entry wins.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiopanel.llm import bloom


def canonical(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a URL; both empty if it is null or has no `://`."""
    at = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, ascii_uppercase, ascii_lowercase), F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)


def judged_urls(pages: DataFrame, listed: DataFrame, otherwise: str = "allow") -> DataFrame:
    """For each row of `pages` (page_id, url): page_id, host, path, rule and verdict.

    `listed` has host, path and verdict. `rule` is the longest entry that covers the URL, written as
    host and path, and null if none does; the verdict is then `otherwise`. Of entries listed twice
    the smaller verdict holds; entries without host, path or verdict are ignored. Each URL is
    looked up once, however many pages share it. Candidates are the URL's host suffixes with its
    path's beginnings, of those lengths only that occur in the list."""
    entries = (listed.groupBy(F.col("host").alias("rule_host"), F.col("path").alias("rule_path")).agg(F.min("verdict").alias("verdict"))
               .dropna())
    sizes = entries.groupBy(F.length("rule_path").alias("size")).agg(F.count("*").alias("n")).toPandas()
    host, path = canonical(F.col("url"))
    located = pages.select("page_id", host.alias("host"), path.alias("path"))
    if sizes.empty:
        return located.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    key = F.xxhash64("rule_host", "rule_path")
    table = bloom.build(entries.select(key.alias("key")), "key", int(sizes["n"].sum()))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*(F.lit(int(n)) for n in sorted(sizes["size"]))), lambda n: n <= F.length("path"))
    candidates = (located.select("host", "path").distinct()
                  .select("host", "path", F.explode(suffixes).alias("rule_host"), lengths.alias("lengths"))
                  .select("host", "path", "rule_host", F.explode("lengths").alias("size"))
                  .select("host", "path", "rule_host", F.substring("path", F.lit(1), F.col("size")).alias("rule_path")))
    possible = candidates.where(bloom.may_contain(table, key))
    rule = F.concat("rule_host", "rule_path")
    found = (possible.join(entries, ["rule_host", "rule_path"]).groupBy("host", "path")
             .agg(F.max(F.struct(F.length(rule).alias("size"), F.length("rule_host").alias("host_size"), rule.alias("rule"), "verdict")).alias("best"))
             .select("host", "path", "best.rule", "best.verdict"))
    return located.join(found, ["host", "path"], "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
