"""Atom feed pages as DataFrames.

A fetched page is one row of text (its XML body). Entries sit at
`feed/entry/content/m:properties` and their fields are `d:` elements. Pages are parsed on
the executors by Spark's own XML reader (`from_xml`): surrounding white space is kept,
character references are decoded, and elements marked `m:null="true"` or empty become
null. Each page is parsed independently, so the work spreads over all input partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiopanel.functions.expressions import empty_to_null

DATA_PREFIX = "d"
META_PREFIX = "m"
OK = 200
_XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}


def _entries_schema(properties: T.DataType, meta_prefix: str) -> T.StructType:
    return T.StructType([T.StructField("entry", T.ArrayType(T.StructType([
        T.StructField("content", T.StructType([T.StructField(f"{meta_prefix}:properties", properties)]))])))])


def entry_array(body: Column, fields: Sequence[str], data_prefix: str = DATA_PREFIX,
                meta_prefix: str = META_PREFIX) -> Column:
    """Array of entries of one page, each a struct of the listed fields as raw text."""
    props = T.StructType([T.StructField(f"{data_prefix}:{f}", T.StringType()) for f in fields])
    return F.from_xml(body, _entries_schema(props, meta_prefix), _XML_OPTIONS).getField("entry")


def entry_count(body: Column, meta_prefix: str = META_PREFIX) -> Column:
    """Number of entry elements in a page; 0 for a page without entries or that does not
    parse, null for a null body."""
    schema = T.StructType([T.StructField("entry", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType())])))])
    parsed = F.from_xml(body, schema, _XML_OPTIONS)
    return F.when(body.isNotNull(), F.coalesce(F.size(parsed.getField("entry")), F.lit(0))).cast("int")


def parse_entries(pages: DataFrame, fields: Sequence[str], keep: Sequence[str] = ("page_id",),
                  body: str = "body", data_prefix: str = DATA_PREFIX,
                  meta_prefix: str = META_PREFIX) -> DataFrame:
    """One row per entry of every page: the `keep` columns of its page, `entry_no` (1-based
    position in the page) and one string column per listed field, named as the field.

    Fields are matched by local name under the data-services prefix; unlisted fields are
    ignored and a field that is missing, empty or marked null gives null."""
    entries = entry_array(F.col(body), fields, data_prefix, meta_prefix)
    exploded = pages.select(*keep, F.posexplode(entries).alias("_pos", "_e"))
    props = F.col("_e").getField("content").getField(f"{meta_prefix}:properties")
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("entry_no"),
        *(empty_to_null(props.getField(f"{data_prefix}:{f}")).alias(f) for f in fields),
    )


def parse_entry_fields(pages: DataFrame, keep: Sequence[str] = ("page_id",), body: str = "body",
                       data_prefix: str = DATA_PREFIX, meta_prefix: str = META_PREFIX) -> DataFrame:
    """Every property of every entry as (keep..., entry_no, field, value): the field's local
    name as written and its text, null when empty or marked null. Elements outside the
    data-services prefix are left out."""
    props = T.MapType(T.StringType(), T.StringType())
    entries = F.from_xml(F.col(body), _entries_schema(props, meta_prefix), _XML_OPTIONS).getField("entry")
    per_entry = pages.select(*keep, F.posexplode(entries).alias("_pos", "_e"))
    prefix = f"{data_prefix}:"
    per_field = per_entry.select(
        *keep, (F.col("_pos") + 1).cast("int").alias("entry_no"),
        F.explode(F.col("_e").getField("content").getField(f"{meta_prefix}:properties")).alias("_k", "_v"))
    return (per_field.where(F.col("_k").startswith(prefix))
            .select(*keep, "entry_no",
                    F.substring(F.col("_k"), len(prefix) + 1, 1 << 20).alias("field"),
                    empty_to_null("_v").alias("value")))


def successful(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("http_status") == OK) & F.col("body").isNotNull())


def chosen_pages(pages: DataFrame, group: Sequence[str] = ("dataset", "entity", "skip")) -> DataFrame:
    """For each page offset, the page_id of its successful fetch with the latest fetched_at,
    ties to the lowest page_id. Offsets without a successful fetch give no row.

    Only page metadata takes part, so no page body is shuffled here."""
    best = F.max(F.when(F.col("http_status") == OK, F.struct(F.col("fetched_at"), (-F.col("page_id")).alias("neg_id"))))
    return (pages.select(*group, "page_id", "http_status", "fetched_at")
            .groupBy(*group).agg(best.alias("_best"))
            .where(F.col("_best").isNotNull())
            .select(*group, (-F.col("_best.neg_id")).alias("page_id")))
