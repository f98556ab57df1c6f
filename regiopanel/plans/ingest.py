"""Ingest: from fetched feed pages and staged population pages to typed tables.

Dimensions come from six small feeds (category groups, sex, marital status, age, period,
region); the land-use fact from the paged `TypedDataSet` feed; the population fact from
staged page files. Every version choice keeps the top-ranked row per key (limited per
map task before the shuffle), every membership test is a semi-join, and every cast is
strict, so bad text fails the job instead of turning into null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiopanel.functions.expressions import is_number_text, strict_cast
from regiopanel.operators.columns import cast_to_schema
from regiopanel.operators.versions import latest_of_few, latest_version, once_and_again
from regiopanel.schemas import (
    AREA_COLUMNS, BEVOLKING, BODEMGEBRUIK, DIMENSIONS, LAND_USE_FEED_FIELDS, LAND_USE_FIELD_TO_COLUMN,
    STAGED_POPULATION_COLUMNS, TableSpec,
)
from regiopanel.sources.feeds import chosen_pages, entry_count, parse_entries, parse_entry_fields, successful

LAND_USE_ENTITY = "TypedDataSet"
REGION_ENTITY = "RegioS"
# Fields read from the six dimension feeds: the union over all of them.
DIMENSION_FEED_FIELDS = ("Key", "ID", "Title", "Description", "CategoryGroupID", "ParentID", "DimensionKey", "Status")


# ---------------------------------------------------------------- feeds as rows

def feed_scan(feed_pages: DataFrame, entity: str = REGION_ENTITY,
              fields: Sequence[str] = ("Key", "Title", "Description", "CategoryGroupID")) -> DataFrame:
    """Every entry of every successful page of one feed entity, fields as raw text. A
    page fetched twice gives its entries twice: this is a plain scan."""
    pages = successful(feed_pages.where(F.col("entity") == entity))
    return parse_entries(pages, fields)


def xml_extract_fields(feed_pages: DataFrame) -> DataFrame:
    """Every property of every entry of every successful page, as field-value pairs; pages
    that do not parse give no rows."""
    return parse_entry_fields(successful(feed_pages))


def typed_pages(feed_pages: DataFrame) -> DataFrame:
    """The pages of a paged data feed to read: per (dataset, offset) only the chosen successful fetch,
    so an offset never counts twice and failed fetches contribute nothing."""
    pages = feed_pages.where(F.col("entity") == LAND_USE_ENTITY)
    chosen = chosen_pages(pages, ("dataset", "skip"))
    return pages.join(chosen.select("page_id"), "page_id", "left_semi")


def feed_paged_scan(feed_pages: DataFrame) -> DataFrame:
    """One row per entry of the chosen land-use pages: the 49 feed fields as raw text and
    the page offset `skip`."""
    rows = parse_entries(typed_pages(feed_pages), LAND_USE_FEED_FIELDS, keep=("skip",))
    return rows.select("skip", *LAND_USE_FEED_FIELDS)


def land_use_stage_rows(feed_pages: DataFrame) -> DataFrame:
    """Chosen land-use entries under table column names, still untyped, plus the page they
    came from (`skip`, `page_id`, `fetched_at`, `entry_no`) for later version choice."""
    rows = parse_entries(typed_pages(feed_pages), LAND_USE_FEED_FIELDS,
                         keep=("skip", "page_id", "fetched_at"))
    return rows.select(*(F.col(f"`{f}`").alias(c) for f, c in LAND_USE_FIELD_TO_COLUMN.items()),
                       "skip", "page_id", "fetched_at", "entry_no")


def feed_page_audit(feed_pages: DataFrame) -> DataFrame:
    """Per (dataset, entity, offset): fetch attempts, failures, successes, the number of
    entries in the page finally used (latest successful fetch) and the last fetch time."""
    group = ("dataset", "entity", "skip")
    ok = F.col("http_status") == 200
    stats = (feed_pages.select(*group, "http_status", "fetched_at")
             .groupBy(*group)
             .agg(F.count(F.lit(1)).alias("attempts"),
                  F.count(F.when(~ok, 1)).alias("failures"),
                  F.count(F.when(ok, 1)).alias("successes"),
                  F.max("fetched_at").alias("last_fetched_at")))
    chosen = chosen_pages(feed_pages, group)
    counts = (feed_pages.join(chosen.select("page_id"), "page_id", "left_semi")
              .select("page_id", entry_count(F.col("body")).alias("entries")))
    used = chosen.join(counts, "page_id", "left")
    return (stats.join(used, list(group), "left")
            .select(*group, "attempts", "failures", "successes", F.col("entries").cast("int").alias("entries"),
                    F.when(F.col("successes") > 0, "ok").otherwise("failed").alias("status"),
                    "last_fetched_at"))


# ---------------------------------------------------------------- dimensions

def dimension_members(feed_pages: DataFrame) -> DataFrame:
    """The six dimensions in one long table, one row per (dimension, member_key).

    `member_key` is the untrimmed Key (ID for category groups); `group_id` the category
    group (ParentID for category groups) as int; `extra` the DimensionKey of a category
    group or the Status of a period; `year` a period's Title as int. Repeated entries of a
    key collapse to the one from the latest fetch (ties: higher page_id)."""
    entities = [d.entity for d in DIMENSIONS]
    pages = successful(feed_pages.where(F.col("entity").isin(entities)))
    rows = parse_entries(pages, DIMENSION_FEED_FIELDS, keep=("entity", "page_id", "fetched_at"))
    is_group = F.col("entity") == "CategoryGroups"
    is_period = F.col("entity") == "Perioden"
    raw = rows.select(
        F.col("entity").alias("dimension"),
        F.when(is_group, F.col("ID")).otherwise(F.col("Key")).alias("member_key"),
        F.col("Title").alias("title"),
        F.col("Description").alias("description"),
        F.when(is_group, F.col("ParentID")).otherwise(F.col("CategoryGroupID")).alias("group_text"),
        F.when(is_group, F.col("DimensionKey")).when(is_period, F.col("Status")).alias("extra"),
        F.when(is_period, F.col("Title")).alias("year_text"),
        "fetched_at", "page_id", "entry_no",
    ).where(F.col("member_key").isNotNull())
    latest = latest_version(raw, ["dimension", "member_key"], ["fetched_at", "page_id", F.negative("entry_no")])
    return latest.select(
        "dimension", "member_key", "title", "description",
        strict_cast("group_text", "int", "group_id").alias("group_id"),
        "extra",
        strict_cast("year_text", "int", "period year").alias("year"),
    )


def dimension_table(members: DataFrame, spec: TableSpec) -> DataFrame:
    """One typed dimension table (columns as in `spec`) from the long member table."""
    m = members.where(F.col("dimension") == spec.entity)
    key_type = spec.schema[spec.primary_key[0]].dataType.simpleString()
    key = F.col("member_key") if key_type == "string" else strict_cast("member_key", key_type, spec.name)
    name = spec.name
    if name == "categorygroup":
        cols = [key, F.col("extra"), F.col("title"), F.col("description"), F.col("group_id")]
    elif name == "perioden":
        cols = [key, F.col("year"), F.col("description"), F.col("extra")]
    else:
        cols = [key, F.col("title"), F.col("description"), F.col("group_id")]
    return m.select(*(c.alias(n) for c, n in zip(cols, spec.columns)))


def region_keys(members: DataFrame) -> DataFrame:
    return members.where(F.col("dimension") == REGION_ENTITY).select(F.col("member_key").alias("regio_key"))


# ---------------------------------------------------------------- population fact

def population_versions(staged: DataFrame) -> DataFrame:
    """The latest staged version of each id: greatest staged_at, ties to the
    greatest page_file; exact repeats collapse. Rows equal in id and page_file are copies
    of each other, so (staged_at, page_file) decides and no further tie-break is needed."""
    return latest_of_few(staged.select(*STAGED_POPULATION_COLUMNS, "page_file", "staged_at"), "id", ["staged_at", "page_file"])


def population_fact(staged: DataFrame, regions: DataFrame) -> DataFrame:
    """Typed population fact: rows of unknown regions dropped, then the latest version per
    numeric id, values cast strictly (uncastable text fails the job), key text kept padded.
    Dropping regions first keeps their rows out of the shuffle by id."""
    known = staged.join(regions.select("regio_key"), "regio_key", "left_semi")
    return cast_to_schema(population_versions(known.withColumn("id", strict_cast("id", "bigint", "population id"))),
                          BEVOLKING.schema)


def population_history(staged: DataFrame, regions: DataFrame, key_checks: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Every version of every population row with the time in which it was current: from
    `valid_from` until before `valid_to`, which is null for the newest.

    What counts at a time is the row that a load at that time would have stored. Copies staged
    again start no new span; a value that returns after a change does. Bad text or an unknown key
    in any version that was ever current fails the job."""
    known = staged.join(regions.select("regio_key"), "regio_key", "left_semi")
    known = known.select(*STAGED_POPULATION_COLUMNS, "page_file", "staged_at").withColumn(
        "id", strict_cast("id", "bigint", "population id"))
    once, again = once_and_again(known, "id")

    def typed(rows: DataFrame) -> DataFrame:
        return validate_keys(cast_to_schema(rows, BEVOLKING.schema, keep=("staged_at",)), key_checks)

    stages = typed(latest_version(again, ["id", "staged_at"], ["page_file"], tie_break=False))
    by_time = Window.partitionBy("id").orderBy("staged_at")
    values = [c for c in BEVOLKING.columns if c != "id"]
    now = F.struct(*values)
    changes = stages.withColumn("_before", F.lag(now).over(by_time)).where(~F.col("_before").eqNullSafe(now))
    spans = changes.select("id", F.col("staged_at").alias("valid_from"),
                           F.lead("staged_at").over(by_time).alias("valid_to"), *values)
    if once is None:
        return spans
    return spans.unionByName(typed(once).select("id", F.col("staged_at").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), *values))


def population_feed_rows(feed_pages: DataFrame) -> DataFrame:
    """Entries of the chosen pages of the paged population feed under table column names, still
    untyped, with the page they came from."""
    rows = parse_entries(typed_pages(feed_pages), BEVOLKING.feed_fields, keep=("page_id", "fetched_at"))
    return rows.select(*(F.col(f).alias(c) for f, c in BEVOLKING.mapping().items()), "page_id", "fetched_at")


def population_feed_updates(rows: DataFrame, regions: DataFrame, key_checks: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """One typed population row per id from staged feed rows of known regions. If pages differ
    about an id, the one fetched last wins (ties: lowest page_id). A missing id, bad text, an
    unknown key, or a page that contradicts itself fails the job."""
    known = rows.join(regions.select("regio_key"), "regio_key", "left_semi")
    typed = require_values(cast_to_schema(known, BEVOLKING.schema, keep=("page_id", "fetched_at")), BEVOLKING.name, ["id"])
    values = F.struct(*(c for c in BEVOLKING.columns if c != "id"))
    pages = (validate_keys(typed, key_checks).groupBy("id", "page_id", "fetched_at")
             .agg(F.min(values).alias("row"), F.max(values).alias("other")))
    clash = F.when(~F.col("row").eqNullSafe(F.col("other")),
                   F.raise_error(F.concat(F.lit("one page holds different entries of id "), F.col("id").cast("string"))))
    latest = latest_version(pages.where(clash.isNull()), ["id"], ["fetched_at", F.negative("page_id")], tie_break=False)
    return latest.select("id", "row.*")


def population_load_rejects(staged: DataFrame, members: DataFrame, broadcast_fixed: bool = True, broadcast_regions: bool = False) -> DataFrame:
    """Latest versions the population load would not accept, with the first failing check:
    unknown region, period, sex, marital status or age (exact key text), or a value that
    is not a number of its type. `broadcast_fixed` and `broadcast_regions` broadcast the keys of
    the fixed dimensions and of the regions (pass the outcomes of their size checks)."""
    latest = population_versions(staged)
    flags = latest
    lookups = (("regio_key", "RegioS", "_r"), ("datum_key", "Perioden", "_p"), ("geslacht_key", "Geslacht", "_s"),
               ("burgst_key", "BurgerlijkeStaat", "_m"), ("leeftijd_key", "Leeftijd", "_a"))
    for column, entity, flag in lookups:
        keys = members.where(F.col("dimension") == entity).select(F.col("member_key").alias(column),
                                                                  F.lit(True).alias(flag))
        if broadcast_regions if entity == REGION_ENTITY else broadcast_fixed:
            keys = F.broadcast(keys)
        flags = flags.join(keys, column, "left")
    numbers_ok = (is_number_text("id", "bigint") & is_number_text("leeftijd_key", "int")
                  & is_number_text("bevolking_1_januari", "bigint") & is_number_text("gemiddelde_bevolking", "double"))
    reason = (F.when(F.col("_r").isNull(), "unknown_region")
              .when(F.col("_p").isNull(), "unknown_period")
              .when(F.col("_s").isNull(), "unknown_sex")
              .when(F.col("_m").isNull(), "unknown_marital_status")
              .when(F.col("_a").isNull(), "unknown_age")
              .when(~numbers_ok, "bad_number"))
    return (flags.select("id", "regio_key", "datum_key", reason.alias("reason"), "page_file")
            .where(F.col("reason").isNotNull()))


def staged_duplicate_ids(staged: DataFrame) -> DataFrame:
    """Ids staged more than once: copies, distinct versions (null-safe), first and last
    staging time, and whether the versions differ."""
    version = F.struct(*(c for c in STAGED_POPULATION_COLUMNS if c != "id"))
    per_version = (once_and_again(staged, "id")[1].groupBy("id", version.alias("_v"))
                   .agg(F.count(F.lit(1)).alias("_n"), F.min("staged_at").alias("_first"),
                        F.max("staged_at").alias("_last")))
    return (per_version.groupBy("id")
            .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions"),
                 F.min("_first").alias("first_staged_at"), F.max("_last").alias("last_staged_at"))
            .where(F.col("copies") > 1)
            .select("id", "copies", "versions", "first_staged_at", "last_staged_at",
                    (F.col("versions") > 1).alias("changed")))


# ---------------------------------------------------------------- land-use fact

def land_use_fact(stage_rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Typed land-use fact from staged rows: known regions only (exact key), id and areas
    cast strictly to bigint, one row per id, the entry of the latest fetch winning."""
    known = stage_rows.join(regions.select("regio_key"), "regio_key", "left_semi")
    typed = known.select(
        strict_cast("id", "bigint", "land-use id").alias("id"), "regio_key", "datum_key",
        *(strict_cast(c, "bigint", c).alias(c) for c in AREA_COLUMNS),
        "fetched_at", "page_id", "entry_no")
    latest = latest_version(typed, ["id"], ["fetched_at", "page_id", F.negative("entry_no")])
    return latest.select(*BODEMGEBRUIK.columns)


def land_use_versions_untyped(stage_rows: DataFrame) -> DataFrame:
    """One row per land-use id text before any region filter, for constraint checks."""
    return latest_version(stage_rows.select(*LAND_USE_FIELD_TO_COLUMN.values(), "fetched_at", "page_id", "entry_no"),
                          ["id"], ["fetched_at", "page_id", F.negative("entry_no")])


def require_values(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Fail the job, in the pass that writes the table, when one of the columns is null."""
    for c in columns:
        df = df.where(F.when(F.col(c).isNull(), F.raise_error(F.lit(f"{table}.{c} must not be null"))).isNull())
    return df


def validate_keys(fact: DataFrame, checks: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Fail the job when a fact key names no member: for each (column, members, label) the
    fact is left-joined to the member keys and a missing match raises inside the same
    pass that writes the table, so no separate validation job is needed."""
    out = fact
    guards: list[Column] = []
    for i, (column, keys, label) in enumerate(checks):
        flag = f"_fk{i}"
        out = out.join(keys.select(F.col(keys.columns[0]).alias(column), F.lit(True).alias(flag)).distinct(),
                       column, "left")
        guards.append(F.when(F.col(column).isNotNull() & F.col(flag).isNull(),
                             F.raise_error(F.concat(F.lit(f"foreign key violation: {label} '"),
                                                    F.col(column).cast("string"), F.lit("'")))))
    # A filter keeps the guards evaluated; unused projected columns would be pruned away.
    for g in guards:
        out = out.where(g.isNull())
    return out.select(*fact.columns)


def staged_land_use_columns() -> tuple[str, ...]:
    return tuple(LAND_USE_FIELD_TO_COLUMN.values())

