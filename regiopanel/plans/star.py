"""Star-schema queries over the population cube and the land-use fact.

The population fact is a pre-aggregated cube: totals are ordinary members, so queries
select the total members of the dimensions they do not break down by, and never sum. The
kept slice (total marital status, age group 'Totaal') is applied as broadcast semi-joins
with the filtered fixed dimensions, so the fact shrinks map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiopanel.functions.expressions import safe_ratio, strict_cast
from regiopanel.plans.tables import PanelTables
from regiopanel.schemas import (
    AREA_COLUMNS, COUNTRY_PREFIX, MUNICIPALITY_PREFIX, POPULATION, TOTAL_AGE_GROUP_TITLE, TOTAL_MARITAL_TITLE,
    TOTAL_SEX_TITLE,
)


def total_slice(t: PanelTables, fact: DataFrame | None = None) -> DataFrame:
    """Fact rows of the total marital status and the total age group, with the period's
    year (`jaar`) and the sex title (`geslacht`). Facts without a member drop out."""
    fact = t.population_fact if fact is None else fact
    marital = t.burgstaat.where(F.col("burgerlijkestaat") == TOTAL_MARITAL_TITLE).select("burgst_key")
    groups = t.categorygroup.where(F.col("catgroup") == TOTAL_AGE_GROUP_TITLE).select(
        F.col("catgroup_key").alias("categorygroupid"))
    ages = t.leeftijd.join(t.small(groups), "categorygroupid", "left_semi").select("leeftijd_key")
    return (fact
            .join(t.small(marital), "burgst_key", "left_semi")
            .join(t.small(ages), "leeftijd_key", "left_semi")
            .join(t.small(t.geslacht.select("geslacht_key", "geslacht")), "geslacht_key")
            .join(t.small(t.perioden.select("datum_key", "jaar")), "datum_key"))


def national_population(t: PanelTables) -> DataFrame:
    """National population on 1 January per year and sex member, total member included."""
    core = total_slice(t).where(F.col("regio_key").startswith(COUNTRY_PREFIX))
    known = core.join(t.region_keys, "regio_key", "left_semi")
    return known.select("regio_key", "jaar", "geslacht", POPULATION)


def municipal_population(t: PanelTables, fact: DataFrame | None = None) -> DataFrame:
    """Population on 1 January per municipality and year from the total members; a null
    population (municipality not active that year) is kept. Namesakes stay separate. `fact`
    takes the place of the tables' own population fact."""
    core = (total_slice(t, fact)
            .where(F.col("regio_key").startswith(MUNICIPALITY_PREFIX))
            .where(F.col("geslacht") == TOTAL_SEX_TITLE))
    regions = t.regios.select("regio_key", "regio")
    return core.join(t.regional(regions), "regio_key").select("regio_key", "regio", "jaar", POPULATION)


def population_structure(t: PanelTables) -> DataFrame:
    """Population of every region and year by sex, by marital status and by age, as a count and
    as a share of the region's total in that year.

    The cube already holds these counts: they are the rows with a detail member in exactly one
    of the three dimensions. The share is null where the total is missing, null or 0."""
    groups = t.categorygroup.select(F.col("catgroup_key").alias("group_id"), (F.col("catgroup") == TOTAL_AGE_GROUP_TITLE).alias("all_ages"))
    ages = (t.members.where(F.col("dimension") == "Leeftijd").join(t.small(groups), "group_id")
            .select(strict_cast("member_key", "int", "age").alias("leeftijd_key"), F.col("member_key").alias("age_key"),
                    F.col("title").alias("age"), "all_ages"))
    cells = (t.population_fact
             .join(t.small(t.geslacht.select("geslacht_key", "geslacht")), "geslacht_key")
             .join(t.small(t.burgstaat.select("burgst_key", "burgerlijkestaat")), "burgst_key")
             .join(t.small(ages), "leeftijd_key")
             .join(t.small(t.perioden.select("datum_key", "jaar")), "datum_key"))

    def detail(is_total, dimension: str, key: str, title: str):
        return F.when(~F.coalesce(is_total, F.lit(False)), F.struct(
            F.lit(dimension).alias("dimension"), F.col(key).alias("member_key"), F.col(title).alias("member")))

    details = F.array_compact(F.array(
        detail(F.col("geslacht") == TOTAL_SEX_TITLE, "sex", "geslacht_key", "geslacht"),
        detail(F.col("burgerlijkestaat") == TOTAL_MARITAL_TITLE, "marital", "burgst_key", "burgerlijkestaat"),
        detail(F.col("all_ages"), "age", "age_key", "age")))
    few = cells.select("regio_key", "jaar", POPULATION, details.alias("details")).where(F.size("details") <= 1)
    total = F.max(F.when(F.size("details") == 0, F.col(POPULATION))).over(Window.partitionBy("regio_key", "jaar"))
    return (few.withColumn("total", total).where(F.size("details") == 1)
            .join(t.regional(t.regios.select("regio_key", "regio")), "regio_key")
            .select("regio_key", "regio", "jaar", F.col("details")[0].alias("detail"), POPULATION, "total")
            .select("regio_key", "regio", "jaar", "detail.*", POPULATION, safe_ratio(POPULATION, "total").alias("share")))


def land_use_with_year(t: PanelTables) -> DataFrame:
    """The land-use fact with the year of its period."""
    return t.land_use_fact.join(t.small(t.perioden.select("datum_key", "jaar")), "datum_key")


def national_land_use(t: PanelTables) -> DataFrame:
    """National population rows joined to the land-use areas of the same region and
    period; only land-use years survive and the areas repeat per sex member."""
    nat = (total_slice(t).where(F.col("regio_key").startswith(COUNTRY_PREFIX))
           .join(t.region_keys, "regio_key", "left_semi"))
    land = t.land_use_fact.where(F.col("regio_key").startswith(COUNTRY_PREFIX)).select(
        "regio_key", "datum_key", *AREA_COLUMNS)
    return nat.join(land, ["regio_key", "datum_key"]).select("regio_key", "jaar", "geslacht", POPULATION,
                                                              *AREA_COLUMNS)


def municipal_land_use(t: PanelTables, population: DataFrame | None = None) -> DataFrame:
    """Municipal population panel joined to the 46 land-use areas on region and year; one
    row per (regio_key, jaar) present in both."""
    pop = municipal_population(t) if population is None else population
    land = land_use_with_year(t).where(F.col("regio_key").startswith(MUNICIPALITY_PREFIX)).select(
        "regio_key", "jaar", *AREA_COLUMNS)
    return pop.join(land, ["regio_key", "jaar"]).select("regio_key", "regio", "jaar", POPULATION, *AREA_COLUMNS)
