"""Published growth figures of municipalities, kept in step with the stored population fact.

Each stored row names the version of the fact that the figures were computed from. A refresh
compares that version with the current one and recomputes only municipalities whose facts differ,
so one that fails between storing facts and figures is made up for by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel import storage
from regiopanel.operators.panel import shared
from regiopanel.plans import analyses, star
from regiopanel.plans.tables import PanelTables
from regiopanel.schemas import BEVOLKING, MUNICIPALITY_PREFIX, POPULATION

TABLE = "growth_figures"
KEY = ("regio_key", "jaar")
VALUES = ("regio", POPULATION, "previous_moment", "absolute_growth", "percentage_growth")
REPORTED = (POPULATION, "absolute_growth", "percentage_growth")


def changed_municipalities(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys of the municipalities whose facts differ in any value between two versions.

    Each side is reduced to one digest a municipality before the shuffle, so no fact row moves."""
    columns = new.columns

    def digests(fact: DataFrame, name: str) -> DataFrame:
        row = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))  # the hash alone skips nulls
        return (fact.where(F.col("regio_key").startswith(MUNICIPALITY_PREFIX))
                .groupBy("regio_key").agg(F.struct(F.count("*"), F.bit_xor(row)).alias(name)))

    both = digests(old, "old").join(digests(new, "new"), "regio_key", "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("regio_key")


def figure_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of either side that the other lacks or has with other values, nulls being equal."""
    def side(figures: DataFrame, name: str) -> DataFrame:
        return figures.select(*KEY, F.struct(*VALUES).alias(name))

    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return (side(old, "old").join(side(new, "new"), list(KEY), "full")
            .where(~F.col("old").eqNullSafe(F.col("new")))
            .select("regio_key", F.coalesce("new.regio", "old.regio").alias("regio"), "jaar", change.alias("change"),
                    *(F.col(f"{when}.{c}").alias(f"{when}_{c}") for c in REPORTED for when in ("old", "new"))))


def refresh_growth_figures(t: PanelTables, root: str) -> DataFrame:
    """Brings the five-year growth figures stored under `root` up to date with the population fact
    stored there, and returns the figures that changed. The first call stores them all; a call
    without changed facts writes nothing."""
    spark, folder = t.spark, f"{root}/{TABLE}"
    version = storage.current_version_path(spark, f"{root}/{BEVOLKING.name}")
    fact = storage.read_version(spark, version, BEVOLKING.schema)
    published = storage.read_table(spark, folder)
    basis = published.head() if published is not None else None
    changed = shared(changed_municipalities(storage.read_version(spark, basis.fact_version, BEVOLKING.schema) if basis else fact.limit(0), fact))
    totals = star.total_slice(t, fact).select(*fact.columns)  # few rows, so the join shuffles little
    figures = analyses.five_year_growth(star.municipal_population(t, totals.join(changed, "regio_key", "left_semi")))
    figures = figures.withColumn("fact_version", F.lit(version))
    if published is None:
        published = figures.limit(0)
    if changed.isEmpty():
        return figure_changes(published.limit(0), published.limit(0))
    untouched = published.join(changed, "regio_key", "left_anti").withColumn("fact_version", F.lit(version))
    renewed = spark.read.parquet(storage.write_table(untouched.unionByName(figures), folder))
    return figure_changes(*(x.join(changed, "regio_key", "left_semi") for x in (published, renewed)))
