"""Load jobs that store typed tables: dimension refresh, land-use staging, the two fact
loads, point-in-time views, corrections merges and constraint checks.

Stored tables are versioned folders (see `regiopanel.storage`): a load reads the current
version, merges its updates by key and writes the next version, so re-running a load
with the same input leaves the table unchanged and a failed run leaves it untouched.
The facts are partitioned by period; a load writes only the periods in which a value changes.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiopanel import storage
from regiopanel.operators.columns import cast_to_schema
from regiopanel.operators.panel import shared
from regiopanel.operators.versions import duplicate_keys, latest_version, once_and_again, upsert_by_key, without_and_with
from regiopanel.plans import ingest
from regiopanel.plans.tables import PanelTables
from regiopanel.schemas import (
    BEVOLKING, BODEMGEBRUIK, DIMENSIONS, FOREIGN_KEYS, TABLES, TOTAL_AGE_GROUP_TITLE, TOTAL_MARITAL_TITLE, TOTAL_SEX_TITLE,
    TableSpec,
)
from regiopanel.sources.tables import read_staged

MEMBERS_TABLE = "dimension_members"
MEMBER_KEY = ("dimension", "member_key")
PERIOD = "datum_key"
MAY_REPEAT = "_may_repeat"


def warehouse_dir(spark: SparkSession, source_dir: str) -> str:
    """Folder of the tables loaded from one source folder, under the storage root; tables
    from different sources never mix."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{storage.stable_root(spark)}/warehouse/{tag}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job."""
    return f"{storage.storage_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def _merge_and_store(spark: SparkSession, root: str, name: str, updates: DataFrame, key: Sequence[str],
                     schema=None, unique: bool = False) -> DataFrame:
    table_dir = f"{root}/{name}"
    target = storage.read_table(spark, table_dir, schema)
    merged = upsert_by_key(target, updates, key, unique=unique)
    path = storage.write_table(merged, table_dir)
    return spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)


def merge_fact(spark: SparkSession, table_dir: str, spec: TableSpec, updates: DataFrame) -> DataFrame:
    """Upserts `updates`, one row per id, into a stored fact and returns the stored table.

    Only the periods in which a row is new or differs are written again; without any, nothing is.
    Of the periods that the updates leave out, just the ids are read, and only if an update has an id
    that the others lack: a row that comes from one of those, or that changes its period, makes the
    load write the whole table. So does a row without a period. The periods are a fixed dimension, so
    their keys may be collected. Stored rows are shuffled by id only where an update may have the same."""
    current = storage.current_version_path(spark, table_dir)
    if current is None:
        storage.write_partitions(updates, table_dir, PERIOD, "regio_key")
        return storage.read_table(spark, table_dir, spec.schema)
    target, updates = storage.read_version(spark, current, spec.schema), shared(updates.select(*spec.columns))
    keys = [r[0] for r in updates.select(PERIOD).distinct().collect()]
    named = F.coalesce(F.col(PERIOD).isin([k for k in keys if k is not None]), F.lit(False))
    row = F.struct(*spec.columns)
    others, known = without_and_with(target, F.col("id"), updates.select(F.col("id").alias("n")))
    changed = (updates.join(known.where(named).select("id", row.alias("_old")), "id", "left").where(~row.eqNullSafe(F.col("_old")))
               .groupBy(PERIOD).agg(F.max(F.coalesce(F.col(f"_old.{PERIOD}") != F.col(PERIOD), F.lit(False))).alias("moved"),
                                    F.max(F.col("_old").isNull()).alias("new")).collect())
    if not changed:
        return target
    whole = (None in keys or any(r.moved for r in changed) or not storage.partitions(spark, current)
             or any(r.new for r in changed) and not known.where(~named).select("id").join(updates.select("id"), "id", "left_semi").isEmpty())
    written = F.lit(True) if whole else F.col(PERIOD).isin([r[PERIOD] for r in changed])
    merged = upsert_by_key(known.where(written), updates.where(written), ["id"], unique=True)
    if others is not None:
        merged = others.where(written).unionByName(merged)
    storage.write_partitions(merged, table_dir, PERIOD, "regio_key", whole)
    return storage.read_table(spark, table_dir, spec.schema)


# ---------------------------------------------------------------- dimensions

def refresh_dimensions(t: PanelTables, root: str) -> DataFrame:
    """Read the six dimension feeds and upsert each typed table by its key (category groups
    before ages), plus the long member table; returns the stored member table."""
    members = t.members
    for spec in DIMENSIONS:
        # Members are one row per key text; only a key cast to int can merge two texts.
        text_key = spec.schema[spec.primary_key[0]].dataType.simpleString() == "string"
        _merge_and_store(t.spark, root, spec.name, ingest.dimension_table(members, spec), spec.primary_key,
                         spec.schema, unique=text_key)
    return _merge_and_store(t.spark, root, MEMBERS_TABLE, members, MEMBER_KEY, unique=True)


# ---------------------------------------------------------------- land use

def stage_land_use(t: PanelTables, stage_dir: str, rows_per_file: int = 400) -> DataFrame:
    """Write the chosen land-use entries as untyped page files (one table folder, about one
    page of entries per file) and return the staged rows as read back."""
    path = f"{stage_dir}/{uuid.uuid4().hex[:12]}"
    t.land_use_stage.write.option("maxRecordsPerFile", rows_per_file).mode("errorifexists").parquet(path)
    return read_staged(t.spark, path)


def land_use_key_checks(t: PanelTables):
    return [("datum_key", t.small(t.perioden.select("datum_key")), "period")]


def load_land_use(t: PanelTables, staged: DataFrame, root: str, complete: bool = False) -> DataFrame:
    """Typed land-use fact from staged rows: unknown regions dropped, strict casts, one row
    per id (latest fetch wins), a period that is no member fails the job; upserted by id.
    With `complete`, so does a missing value in a required column."""
    staged = staged.select(*ingest.staged_land_use_columns(), F.col("skip").cast("bigint"),
                           F.col("page_id").cast("bigint"), F.col("fetched_at").cast("timestamp"),
                           F.col("entry_no").cast("int"))
    fact = ingest.land_use_fact(staged, t.region_keys)
    fact = ingest.validate_keys(fact, land_use_key_checks(t))
    if complete:
        fact = ingest.require_values(fact, BODEMGEBRUIK.name, BODEMGEBRUIK.required)
    return merge_fact(t.spark, f"{root}/{BODEMGEBRUIK.name}", BODEMGEBRUIK, fact)


def land_use_as_of(t: PanelTables, as_of: str) -> DataFrame:
    """The land-use fact as a load at `as_of` would have made it: from the pages fetched until
    then, those of the dimensions included. A period that was no member yet fails the job."""
    then = PanelTables(t.feed_pages.where(F.col("fetched_at") <= F.lit(as_of).cast("timestamp")))
    fact = ingest.land_use_fact(then.land_use_stage, then.region_keys)
    return ingest.validate_keys(fact, land_use_key_checks(then))


# ---------------------------------------------------------------- population

def population_key_checks(t: PanelTables):
    return [
        ("geslacht_key", t.small(t.geslacht.select("geslacht_key")), "sex"),
        ("leeftijd_key", t.small(t.leeftijd.select("leeftijd_key")), "age"),
        ("burgst_key", t.small(t.burgstaat.select("burgst_key")), "marital status"),
        ("datum_key", t.small(t.perioden.select("datum_key")), "period"),
    ]


def load_population(t: PanelTables, staged: DataFrame, root: str, complete: bool = False) -> DataFrame:
    """Typed population fact from staged page rows: latest version per id, unknown regions
    dropped, strict casts, dimension keys checked (a violation fails the job), upserted
    by id. With `complete`, a missing value in a required column fails the job too."""
    fact = ingest.population_fact(staged, t.region_keys)
    fact = ingest.validate_keys(fact, population_key_checks(t))
    if complete:
        fact = ingest.require_values(fact, BEVOLKING.name, BEVOLKING.required)
    return merge_fact(t.spark, f"{root}/{BEVOLKING.name}", BEVOLKING, fact)


def update_population_from_feed(t: PanelTables, feed_pages: DataFrame, root: str) -> DataFrame:
    """Stage the rows of the paged population feed as untyped files, check them and upsert them
    into the stored population fact: known ids have all values replaced, nulls included."""
    path = f"{root}/staging/population_feed/{uuid.uuid4().hex[:12]}"
    ingest.population_feed_rows(feed_pages).write.parquet(path)
    staged = read_staged(t.spark, path).withColumns({"page_id": F.col("page_id").cast("bigint"),
                                                     "fetched_at": F.col("fetched_at").cast("timestamp")})
    updates = ingest.population_feed_updates(staged, t.region_keys, population_key_checks(t))
    return merge_fact(t.spark, f"{root}/{BEVOLKING.name}", BEVOLKING, updates)


def population_history(t: PanelTables) -> DataFrame:
    """Every version of every population row, with the time in which it was current."""
    return ingest.population_history(t.population_pages, t.region_keys, population_key_checks(t))


def population_as_of(t: PanelTables, as_of: str) -> DataFrame:
    """The population fact as loaded from the rows staged up to `as_of`, with the same checks."""
    staged = t.population_pages.where(F.col("staged_at") <= F.lit(as_of).cast("timestamp"))
    return ingest.validate_keys(ingest.population_fact(staged, t.region_keys), population_key_checks(t))


def population_changes(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Ids whose row in `updates` is absent from `target` ('insert') or differs from it in
    any column, nulls comparing equal ('update'), with old and new values."""
    cols = [c for c in BEVOLKING.columns if c != "id"]
    old = target.select("id", *(F.col(c).alias(f"_old_{c}") for c in cols), F.lit(True).alias("_present"))
    joined = updates.join(old, "id", "left")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    change = F.when(F.col("_present").isNull(), "insert").when(~same, "update")
    return (joined.select("id", change.alias("change"),
                          F.col("_old_bevolking_1_januari").alias("old_bevolking_1_januari"),
                          F.col("bevolking_1_januari").alias("new_bevolking_1_januari"),
                          F.col("_old_gemiddelde_bevolking").alias("old_gemiddelde_bevolking"),
                          F.col("gemiddelde_bevolking").alias("new_gemiddelde_bevolking"))
            .where(F.col("change").isNotNull()))


def merge_population_corrections(t: PanelTables, cutoff: str, table_dir: str) -> DataFrame:
    """Store the fact as of `cutoff`, then merge the rows staged later: changed and new ids
    are upserted (all columns replaced) into a new version. Returns the change report,
    computed against the stored table, so a second application reports and changes
    nothing. Later rows are version-chosen by staged_at, so a batch never holds an id twice.

    A table that was there before may miss earlier rows too, so it is compared with all of them."""
    spark, staged = t.spark, t.population_pages
    if storage.read_table(spark, table_dir, BEVOLKING.schema) is None:
        merge_fact(spark, table_dir, BEVOLKING, population_as_of(t, cutoff))
        staged = staged.where(F.col("staged_at") > F.lit(cutoff).cast("timestamp"))
    updates = shared(ingest.population_fact(staged, t.region_keys))
    _, stored = without_and_with(storage.read_table(spark, table_dir, BEVOLKING.schema), F.col("id"), updates.select(F.col("id").alias("n")))
    report_path = f"{table_dir}_changes/{uuid.uuid4().hex[:12]}"
    population_changes(stored, updates).write.parquet(report_path)
    report = spark.read.parquet(report_path)
    merge_fact(spark, table_dir, BEVOLKING, updates.join(report.select("id"), "id", "left_semi"))
    return report


# ---------------------------------------------------------------- constraints

def constraint_check(t: PanelTables) -> DataFrame:
    """Violations of not-null, primary-key and foreign-key rules as (table_name, rule,
    violations), zero counts included. Facts are checked after version choice and casting,
    before unknown regions are dropped."""
    members = t.members
    tables: dict[str, DataFrame] = {spec.name: ingest.dimension_table(members, spec) for spec in DIMENSIONS}
    # Every rule scans the facts again, so their versions are chosen once and stored.
    once, again = once_and_again(t.population_pages, "id")
    versions = latest_version(again, ["id"], ["staged_at", "page_file"], tie_break=False).withColumn(MAY_REPEAT, F.lit(True))
    if once is not None:
        versions = once.withColumn(MAY_REPEAT, F.lit(False)).unionByName(versions)
    typed = cast_to_schema(versions, BEVOLKING.schema, keep=(MAY_REPEAT,))
    tables[BEVOLKING.name] = t.spark.read.schema(typed.schema).parquet(storage.write_table(typed, f"{run_dir(t.spark, 'constraints')}/{BEVOLKING.name}"))
    tables[BODEMGEBRUIK.name] = cast_to_schema(ingest.land_use_versions_untyped(t.land_use_stage),
                                                BODEMGEBRUIK.schema).checkpoint(eager=True)
    return rule_violations(tables)


def rule_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per (table_name, rule) of the given tables; a foreign key counts where both of
    its tables are given. A table with a column MAY_REPEAT has unique keys in the rows where it is false."""
    parts = []
    for name, df in tables.items():
        spec = TABLES[name]
        nn = spec.required
        counts = df.agg(*(F.count(F.when(F.col(c).isNull(), 1)).alias(f"not_null:{c}") for c in nn))
        parts.append(counts.unpivot([], [f"`not_null:{c}`" for c in nn], "rule", "violations")
                     .select(F.lit(name).alias("table_name"), "rule", "violations"))
        pk = list(spec.primary_key)
        complete = F.lit(True)
        for c in pk:
            complete = complete & F.col(c).isNotNull()
        if MAY_REPEAT in df.columns:
            complete = complete & F.col(MAY_REPEAT)
        dup = duplicate_keys(df.where(complete), pk)
        parts.append(dup.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
                     .select(F.lit(name).alias("table_name"), F.lit(f"primary_key:{','.join(pk)}").alias("rule"),
                             "violations"))
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        keys = tables[parent].select(F.col(parent_column).alias(column)).distinct()
        orphans = tables[child].where(F.col(column).isNotNull()).join(keys, column, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("violations"))
                     .select(F.lit(child).alias("table_name"), F.lit(f"foreign_key:{column}").alias("rule"),
                             "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", F.col("violations").cast("bigint").alias("violations"))


def assert_constraints(violations: DataFrame) -> None:
    """Fail a load when any rule has violations."""
    bad = violations.where(F.col("violations") > 0).collect()
    if bad:
        raise ValueError("constraint violations: " + ", ".join(f"{r.table_name} {r.rule}={r.violations}" for r in bad))


def load_all(t: PanelTables, root: str) -> dict[str, str]:
    """The whole ingest in load order: dimensions, land-use staging and fact, population
    fact. Returns the folders of the stored tables; `PanelTables.from_store(spark, root)`
    then serves every analysis from them. Rows of unknown regions are dropped; any other missing
    required value, repeated key or unknown key fails the load before its table is written."""
    assert_constraints(rule_violations({s.name: ingest.dimension_table(t.members, s) for s in DIMENSIONS}))
    refresh_dimensions(t, root)
    staged = stage_land_use(t, f"{root}/staging/land_use")
    load_land_use(t, staged, root, complete=True)
    load_population(t, t.population_pages, root, complete=True)
    return {name: f"{root}/{name}" for name in (MEMBERS_TABLE, *(s.name for s in DIMENSIONS), BODEMGEBRUIK.name,
                                                BEVOLKING.name)}


def load_statistics_store(t: PanelTables, root: str) -> str:
    """Load all tables into an empty folder of their own under `root`, which becomes the current
    store once it is complete. Returns that folder."""
    folder = f"{root}/{uuid.uuid4().hex[:12]}"
    load_all(t, folder)
    storage.write_table(t.spark.createDataFrame([(folder,)], "folder string"), f"{root}/current")
    return folder


def current_statistics_store(spark: SparkSession, root: str) -> str | None:
    """The folder of the tables loaded last under `root`, by any session, or None."""
    current = storage.read_table(spark, f"{root}/current")
    return None if current is None else current.head().folder


#: Inhabitants for each square kilometre of every region, in the years with land use. The small tables come
#: first: they leave one population row for a region and year, so few rows meet the large ones.
POPULATION_DENSITY = f"""
SELECT l.regio_key, r.regio, p.jaar, b.bevolking_1_januari, l.totale_oppervlakte,
       b.bevolking_1_januari * 100 / nullif(l.totale_oppervlakte, 0) AS inhabitants_per_km2
FROM bevolking b
JOIN geslacht s ON s.geslacht_key = b.geslacht_key AND s.geslacht = :geslacht
JOIN burgstaat m ON m.burgst_key = b.burgst_key AND m.burgerlijkestaat = '{TOTAL_MARITAL_TITLE}'
JOIN leeftijd a ON a.leeftijd_key = b.leeftijd_key
JOIN categorygroup g ON g.catgroup_key = a.categorygroupid AND g.catgroup = '{TOTAL_AGE_GROUP_TITLE}'
JOIN perioden p ON p.datum_key = b.datum_key
JOIN bodemgebruik l ON l.regio_key = b.regio_key AND l.datum_key = b.datum_key
JOIN regios r ON r.regio_key = l.regio_key
"""


def query_statistics_store(spark: SparkSession, folder: str, statement: str = POPULATION_DENSITY, parameters: dict | None = None) -> DataFrame:
    """The result of any SELECT over the stored tables in `folder`, which it knows by their names.
    Values come as named parameters (`:name`), never as part of the text."""
    PanelTables.from_store(spark, folder).register_views()
    if parameters is None and statement is POPULATION_DENSITY:
        parameters = {"geslacht": TOTAL_SEX_TITLE}
    return spark.sql(statement, args=parameters or {})


def store_summary(spark: SparkSession, root: str) -> DataFrame:
    """What the stored tables hold, one row each: rows, and for the facts also how many measures
    are filled and the first and last period."""
    parts = []
    for spec in (*DIMENSIONS, BODEMGEBRUIK, BEVOLKING):
        table = storage.read_table(spark, f"{root}/{spec.name}", spec.schema)
        filled, first, last = F.lit(None).cast("bigint"), F.lit(None).cast("string"), F.lit(None).cast("string")
        if spec in (BODEMGEBRUIK, BEVOLKING):
            filled = sum((F.count(c) for c in spec.columns if c not in spec.required), F.lit(0))
            first, last = F.min("datum_key"), F.max("datum_key")
        parts.append(table.agg(F.count("*").alias("row_count"), filled.cast("bigint").alias("filled_values"),
                               first.alias("first_period"), last.alias("last_period"))
                     .select(F.lit(spec.name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)
