"""Population forecasts from how age groups changed between two counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiopanel.plans.analyses import shared
from regiopanel.plans.tables import PanelTables
from regiopanel.schemas import POPULATION, TOTAL_AGE_GROUP_TITLE, TOTAL_MARITAL_TITLE, TOTAL_SEX_TITLE

#: Years between the counts, and the width of an age class: everyone moves up by one class.
STEP = 10
WOMEN = "Vrouwen"
#: Age classes of mothers.
MOTHERS = (2, 4)


def age_classes(t: PanelTables) -> DataFrame:
    """The detail ages, numbered upwards from 0, and whether each is the open-ended last one."""
    groups = t.categorygroup.where(F.col("catgroup") != TOTAL_AGE_GROUP_TITLE).select(F.col("catgroup_key").alias("categorygroupid"))
    ages = t.leeftijd.join(t.small(groups), "categorygroupid", "left_semi").select("leeftijd_key", "leeftijd")
    every = Window.orderBy("leeftijd_key")  # a fixed handful of members
    return ages.select("*", (F.row_number().over(every) - 1).alias("k"), F.lead("leeftijd_key").over(every).isNull().alias("open_ended"))


def population_forecast(t: PanelTables) -> DataFrame:
    """The population of every region by sex and age, STEP years after the last count.

    Each class grows or shrinks as the one that reached its age in the last STEP years did (Hamilton and
    Perry, 1962). The open-ended class takes in those who reach it. Children follow the women of
    childbearing age. A missing count, or one of 0 to divide by, gives null."""
    marital = t.burgstaat.where(F.col("burgerlijkestaat") == TOTAL_MARITAL_TITLE).select("burgst_key")
    sexes = t.geslacht.where(F.col("geslacht") != TOTAL_SEX_TITLE).select("geslacht_key", "geslacht")
    cells = shared(t.population_fact.join(t.small(marital), "burgst_key", "left_semi").join(t.small(sexes), "geslacht_key")
                   .join(t.small(age_classes(t)), "leeftijd_key").join(t.small(t.perioden.select("datum_key", "jaar")), "datum_key")
                   .join(t.regional(t.regios.select("regio_key", "regio")), "regio_key")
                   .select("regio_key", "regio", "geslacht_key", "geslacht", "leeftijd_key", "leeftijd", "k", "open_ended", "jaar", POPULATION))
    last = cells.agg(F.max("jaar")).first()[0]
    if last is None:
        last = 0
    then, now = (F.max(F.when(F.col("jaar") == year, F.col(POPULATION).cast("double"))) for year in (last - STEP, last))
    classes = (cells.where(F.col("jaar").isin(last, last - STEP))
               .groupBy("regio_key", "regio", "geslacht_key", "geslacht", "leeftijd_key", "leeftijd", "k", "open_ended")
               .agg(now.alias("p"), then.alias("q"), F.max(F.col("jaar") == last).alias("counted")))
    ages = Window.partitionBy("regio_key", "geslacht_key").orderBy("k").rangeBetween(-1, -1)
    younger = classes.withColumns({"p1": F.max("p").over(ages), "q1": F.max("q").over(ages)})
    top = F.try_divide((F.col("p1") + F.col("p")) * F.col("p"), F.col("q1") + F.col("q"))
    moved = younger.withColumn("f", F.when(F.col("k") == 0, None).when(F.col("open_ended"), top).otherwise(F.try_divide(F.col("p1") * F.col("p"), F.col("q1"))))
    mother = (F.col("geslacht") == WOMEN) & F.col("k").between(*MOTHERS)
    region = Window.partitionBy("regio_key")

    def all_mothers(column: str):
        value = F.when(mother, F.col(column))
        return F.when(F.count(value).over(region) == MOTHERS[1] - MOTHERS[0] + 1, F.sum(value).over(region))

    born = F.try_divide(F.col("p") * F.col("women_then"), F.col("women"))
    return (moved.withColumns({"women_then": all_mothers("f"), "women": all_mothers("p")}).where("counted")
            .select("regio_key", "regio", F.lit(last + STEP).alias("jaar"), "geslacht_key", "geslacht", "leeftijd_key", "leeftijd", F.col("p").cast("bigint").alias(POPULATION),
                    F.when(F.col("k") == 0, born).otherwise(F.col("f")).alias("forecast")))
