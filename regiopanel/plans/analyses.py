"""Analyses of the municipal and national panels: growth, rankings, activity, land-use
composition, consistency checks and correlations between land-use and population growth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiopanel.operators.columns import all_null_columns
from regiopanel.operators.panel import (
    active_entities, desc_nulls_last, filter_latest_period, growth_all_columns, lag_growth, latest_period, shared,
    top_k_per_group,
)
from regiopanel.operators.reshape import normalized_share, ratio_to_column, unpivot_tagged
from regiopanel.operators.stats import correlation_matrix, grouped_quantiles, target_correlation
from regiopanel.plans import star
from regiopanel.plans.tables import PanelTables
from regiopanel.schemas import (
    MAIN_PREFIX, MEASURES, MODEL_LABEL, POPULATION, SHARE_AREAS, TOTAL_AGE_GROUP_TITLE,
    TOTAL_AREA, TOTAL_MARITAL_TITLE, TOTAL_SEX_TITLE, area_hierarchy,
)

GROWTH_COLUMNS: tuple[str, ...] = tuple(f"{c}_growth" for c in MEASURES)
AREA_GROWTH_COLUMNS: tuple[str, ...] = tuple(f"{c}_growth" for c in SHARE_AREAS)
#: So many population cells are sorted in one task, some 150 MB.
CELLS_PER_TASK = 500_000


def level_of(column: str) -> str:
    """'main' for the main land-use categories, 'sub' for subcategories."""
    return "main" if column.startswith(MAIN_PREFIX) else "sub"


# ---------------------------------------------------------------- growth

def national_yearly_growth(t: PanelTables) -> DataFrame:
    """Year-on-year growth of the national total: previous year, absolute growth and
    relative growth in percent."""
    nat = star.national_population(t).where(F.col("geslacht") == TOTAL_SEX_TITLE)
    out = lag_growth(nat, "regio_key", "jaar", POPULATION, 1, "previous_year", "absolute_growth",
                     "relative_growth", scale=100.0)
    return out.select("regio_key", "jaar", POPULATION, "previous_year", "absolute_growth", "relative_growth")


def national_growth_by_sex(t: PanelTables) -> DataFrame:
    """Year-on-year national growth for each sex member other than the total."""
    nat = star.national_population(t).where(F.col("geslacht") != TOTAL_SEX_TITLE)
    out = lag_growth(nat, ["regio_key", "geslacht"], "jaar", POPULATION, 1, "previous_year",
                     "absolute_growth", "relative_growth", scale=100.0)
    return out.select("regio_key", "geslacht", "jaar", POPULATION, "previous_year", "absolute_growth",
                      "relative_growth")


def municipal_yearly_growth(t: PanelTables) -> DataFrame:
    """Year-on-year growth of every municipality, in percent; its first year has no previous one."""
    out = lag_growth(star.municipal_population(t), "regio_key", "jaar", POPULATION, 1, "previous_year",
                     "absolute_growth", "relative_growth", scale=100.0)
    return out.select("regio_key", "regio", "jaar", POPULATION, "previous_year", "absolute_growth", "relative_growth")


def five_year_growth(panel: DataFrame) -> DataFrame:
    """Growth over five rows (periods) per municipality: previous_moment, absolute_growth and
    percentage_growth as a fraction."""
    out = lag_growth(panel, "regio_key", "jaar", POPULATION, 5, "previous_moment", "absolute_growth",
                     "percentage_growth")
    return out.select("regio_key", "regio", "jaar", POPULATION, "previous_moment", "absolute_growth",
                      "percentage_growth")


def municipal_five_year_growth(t: PanelTables) -> DataFrame:
    return five_year_growth(star.municipal_population(t))


def top_active_in_latest_year(growth: DataFrame, value: str, k: int) -> DataFrame:
    """The k active municipalities (non-null population) in the global latest year with the
    greatest `value` (nulls last, ties by key), ranked 1..k, in one take-ordered pass.

    Rows are ordered by year descending, then active before inactive, then by the
    ranking, and the first k kept: the first of them carries the global latest year, and
    if fewer than k municipalities are active then, the rest of the k are inactive or
    older rows, which the final filter drops. A separate pass for the latest year would
    recompute the whole panel."""
    ranking = [desc_nulls_last(value), F.col("regio_key")]
    best = growth.orderBy(F.col("jaar").desc(), F.col(POPULATION).isNull(), *ranking).limit(k)
    # The windows below see at most k rows.
    latest = F.max("jaar").over(Window.partitionBy(F.lit(0)))
    kept = best.withColumn("_latest", latest).where((F.col("jaar") == F.col("_latest")) & F.col(POPULATION).isNotNull())
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*ranking)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "regio_key", "regio", "jaar", POPULATION,
                         "previous_moment", "absolute_growth", "percentage_growth")


def top_relative_growth(t: PanelTables, k: int = 5) -> DataFrame:
    """The k active municipalities with the highest five-period relative growth in the
    latest year; nulls last, ties by key."""
    return top_active_in_latest_year(municipal_five_year_growth(t), "percentage_growth", k)


def top_absolute_growth(t: PanelTables, k: int = 5) -> DataFrame:
    """The k active municipalities with the highest five-period absolute growth."""
    return top_active_in_latest_year(municipal_five_year_growth(t), "absolute_growth", k)


def top_growth_by_year(t: PanelTables, k: int = 5) -> DataFrame:
    """For every year, the k municipalities with the highest five-period relative growth."""
    growth = municipal_five_year_growth(t).where(F.col("percentage_growth").isNotNull())
    out = top_k_per_group(growth, "jaar", [F.col("percentage_growth").desc(), F.col("regio_key")], k)
    return out.select("jaar", F.col("rank").cast("int").alias("rank"), "regio_key", "regio", "percentage_growth")


def growth_percentiles(t: PanelTables) -> DataFrame:
    """Per year: number of municipalities with a five-period growth and its approximate
    10th, 25th, 50th, 75th and 90th percentiles."""
    growth = municipal_five_year_growth(t)
    return grouped_quantiles(growth, ["jaar"], "percentage_growth",
                             {"q10": 0.10, "q25": 0.25, "q50": 0.50, "q75": 0.75, "q90": 0.90})


# ---------------------------------------------------------------- activity

def latest_period_rows(t: PanelTables) -> DataFrame:
    """Municipal rows at the latest year present anywhere in the panel.

    From facts partitioned by period, years are tried from the newest back until one has rows. That
    is normally the first, so one partition is read."""
    if not t.by_period:
        return filter_latest_period(star.municipal_population(t), "jaar")
    years = t.perioden.where(F.col("jaar").isNotNull()).groupBy("jaar").agg(F.collect_set("datum_key").alias("keys"))
    for year in sorted(years.collect(), reverse=True):
        rows = star.municipal_population(t, t.population_fact.where(F.col("datum_key").isin(year["keys"])))
        if not rows.isEmpty():
            return rows
    return star.municipal_population(t).limit(0)


def active_municipality_history(t: PanelTables) -> DataFrame:
    """All years of the municipalities with a population in the latest year."""
    if t.by_period:
        active = latest_period_rows(t).where(F.col(POPULATION).isNotNull()).select("regio_key")
        return star.municipal_population(t).join(active, "regio_key", "left_semi")
    return active_entities(star.municipal_population(t), "regio_key", "jaar", POPULATION)


def active_municipality_list(t: PanelTables) -> DataFrame:
    """Municipalities with a population in the latest land-use year, with that population."""
    latest = filter_latest_period(star.municipal_land_use(t), "jaar")
    return latest.where(F.col(POPULATION).isNotNull()).select("regio_key", "regio", POPULATION)


def inactive_municipalities(t: PanelTables) -> DataFrame:
    """Municipalities without a population in the latest year, with the first and last
    year they had one (null if never). One aggregation per municipality; a municipality is
    inactive when its last year with a population is not the global latest year."""
    has_pop = F.col(POPULATION).isNotNull()
    per_key = shared(star.municipal_population(t).groupBy("regio_key").agg(
        F.max("regio").alias("regio"), F.max("jaar").alias("_last_row"),
        F.min(F.when(has_pop, F.col("jaar"))).alias("first_active_year"),
        F.max(F.when(has_pop, F.col("jaar"))).alias("last_active_year")))
    latest = latest_period(per_key.withColumnRenamed("_last_row", "jaar"), "jaar").withColumnRenamed("jaar", "_latest")
    # The last active year never exceeds the latest year, so "inactive" is "not equal to
    # it" (or null): an anti-join with the one-row latest year.
    inactive = per_key.join(F.broadcast(latest), per_key["last_active_year"] == latest["_latest"], "left_anti")
    return inactive.select("regio_key", "regio", "first_active_year", "last_active_year")


def regions_with_land_use(t: PanelTables) -> DataFrame:
    """Distinct municipalities of the land-use panel with their number of years."""
    return (star.municipal_land_use(t).groupBy("regio_key", "regio")
            .agg(F.count(F.lit(1)).alias("n_years")))


def all_null_measure_columns(t: PanelTables) -> DataFrame:
    """Measure columns of the municipal land-use panel that are null in every row."""
    return all_null_columns(star.municipal_land_use(t), list(MEASURES))


# ---------------------------------------------------------------- land-use composition

def land_use_shares(t: PanelTables) -> DataFrame:
    """Each category's share of the municipality's total area, per year."""
    return ratio_to_column(star.municipal_land_use(t), SHARE_AREAS, TOTAL_AREA,
                           keep=("regio_key", "regio", "jaar"))


def land_use_shares_long(t: PanelTables) -> DataFrame:
    """The shares in long form, tagged main or sub, null shares kept."""
    shares = land_use_shares(t)
    cols = [f"{c}_relative" for c in SHARE_AREAS]
    return unpivot_tagged(shares, ["regio_key", "regio", "jaar"], cols, "variable", "relative_percentage",
                          tag="level", tag_of=level_of).select(
        "regio_key", "regio", "jaar", "level", "variable", "relative_percentage")


def _areas_long(df: DataFrame, ids: Sequence[str], areas: Sequence[str]) -> DataFrame:
    return unpivot_tagged(df, ids, areas, "category", "area", tag="level", tag_of=level_of)


def national_land_distribution(t: PanelTables) -> DataFrame:
    """National land-use composition at main and sub level in the latest land-use year;
    each level's shares sum to one."""
    nat = star.national_land_use(t).where(F.col("geslacht") == TOTAL_SEX_TITLE)
    latest = filter_latest_period(nat, "jaar")
    long = _areas_long(latest, ["regio_key", "jaar"], SHARE_AREAS).where(F.col("area").isNotNull())
    shares = normalized_share(long, ["regio_key", "jaar", "level"], "area", "share")
    return shares.select("regio_key", "jaar", "level", F.concat(F.col("category"), F.lit("_relative")).alias("variable"),
                         "share")


def municipal_land_distribution(t: PanelTables, regions: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Composition of each municipality in the latest land-use year, normalised per
    municipality and level. Categories null in every row of the panel (all years) are
    left out; a null area keeps its row with a null share. `regions` restricts the result
    to those exact titles: a list, or a frame with a `regio` column (semi-joined)."""
    panel = shared(star.municipal_land_use(t))
    # One aggregate over the panel gives both the latest year and the non-null count of
    # every category.
    stats = panel.agg(F.max("jaar").alias("jaar"), *(F.count(c).alias(c) for c in SHARE_AREAS))
    empty = unpivot_tagged(stats, [], list(SHARE_AREAS), "category", "n").where(F.col("n") == 0).select("category")
    latest = panel.join(F.broadcast(stats.select("jaar")), "jaar", "left_semi").select(*panel.columns)
    if isinstance(regions, DataFrame):
        latest = latest.join(regions.select("regio").distinct(), "regio", "left_semi").select(*latest.columns)
    elif regions is not None:
        latest = latest.where(F.col("regio").isin(list(regions)))
    long = (_areas_long(latest, ["regio_key", "regio", "jaar"], SHARE_AREAS)
            .join(F.broadcast(empty), "category", "left_anti"))
    shares = normalized_share(long, ["regio_key", "level"], "area", "share")
    return shares.select("regio_key", "regio", "jaar", "level",
                         F.concat(F.col("category"), F.lit("_relative")).alias("variable"), "share")


def municipal_land_comparison(t: PanelTables, regions: Sequence[str] | DataFrame | None = None,
                              level: str = "main") -> DataFrame:
    """Composition of the chosen municipalities at one level, rows without a share dropped.
    By default the municipalities compared are the five with the fastest five-year growth."""
    if regions is None:
        regions = top_relative_growth(t).select("regio")
    dist = municipal_land_distribution(t, regions)
    return dist.where((F.col("level") == level) & F.col("share").isNotNull())


# ---------------------------------------------------------------- consistency checks

def land_use_hierarchy_check(t: PanelTables) -> DataFrame:
    """Land-use rows where a parent area differs from the sum of its non-null children."""
    fact = t.land_use_fact
    cells = []
    for parent, children in area_hierarchy().items():
        child_sum = sum((F.coalesce(F.col(c), F.lit(0)) for c in children), F.lit(0)).cast("bigint")
        cells.append(F.struct(F.lit(parent).alias("parent"), F.col(parent).alias("value"),
                              child_sum.alias("children_sum")))
    out = fact.select("id", "regio_key", "datum_key", F.explode(F.array(*cells)).alias("_c")).select(
        "id", "regio_key", "datum_key", "_c.*")
    return out.where(F.col("value").isNotNull() & (F.col("value") != F.col("children_sum")))


def cube_total_check(t: PanelTables) -> DataFrame:
    """Population cells whose total member differs from the sum of its detail members, for
    sex, marital status and age. Cells with a null or missing value are skipped.

    The fact is shuffled once, by region and period, which all sums share, into parts of some
    CELLS_PER_TASK rows. There a window per dimension adds up the detail members that have the same
    four other keys. Totals are compared one by one, so a dimension may have several total
    members."""
    fact = t.population_fact
    sex = t.geslacht.select("geslacht_key", F.col("geslacht") == TOTAL_SEX_TITLE).toDF("geslacht_key", "sex_total")
    marital = t.burgstaat.select("burgst_key", F.col("burgerlijkestaat") == TOTAL_MARITAL_TITLE).toDF(
        "burgst_key", "marital_total")
    groups = t.categorygroup.select(F.col("catgroup_key").alias("categorygroupid"), "catgroup")
    ages = t.leeftijd.join(t.small(groups), "categorygroupid", "left").select("leeftijd_key", "categorygroupid",
                                                                            "catgroup")
    group_sizes = ages.groupBy("categorygroupid").agg(F.count(F.lit(1)).alias("_size"))
    detail_group = group_sizes.where(F.col("categorygroupid").isNotNull()).orderBy(
        F.col("_size").desc(), F.col("categorygroupid")).limit(1).select("categorygroupid", F.lit(True).alias("_age_detail"))
    age_roles = (ages.join(t.small(detail_group), "categorygroupid", "left")
                 .select("leeftijd_key", (F.col("catgroup") == TOTAL_AGE_GROUP_TITLE).alias("_age_total"),
                         F.coalesce(F.col("_age_detail"), F.lit(False)).alias("_age_detail")))
    expected = (sex.where(~F.col("sex_total")).agg(F.count(F.lit(1)).alias("n_expected"))
                .select(F.lit("sex").alias("dimension"), "n_expected")
                .unionByName(marital.where(~F.col("marital_total")).agg(F.count(F.lit(1)).alias("n_expected"))
                             .select(F.lit("marital").alias("dimension"), "n_expected"))
                .unionByName(age_roles.where(F.col("_age_detail")).agg(F.count(F.lit(1)).alias("n_expected"))
                             .select(F.lit("age").alias("dimension"), "n_expected")))

    # Null marks an age that is neither a total nor a detail member.
    ages = age_roles.select("leeftijd_key", F.when(F.col("_age_total"), True).when(F.col("_age_detail") & ~F.col("_age_total"), False)
                            .alias("age_total"))

    keys = ["regio_key", "datum_key", "geslacht_key", "leeftijd_key", "burgst_key"]
    cells = (fact.join(t.small(sex), "geslacht_key").join(t.small(marital), "burgst_key").join(t.small(ages), "leeftijd_key")
             .select(*keys, POPULATION, "sex_total", "marital_total", "age_total")
             .repartition(t.population_rows // CELLS_PER_TASK + 1, "regio_key", "datum_key"))
    differing = []
    for dimension, key in (("sex", "geslacht_key"), ("marital", "burgst_key"), ("age", "leeftijd_key")):
        total, details = F.col(f"{dimension}_total"), Window.partitionBy(*(k for k in keys if k != key))
        value = F.when(~total, F.col(POPULATION))
        cells = cells.withColumns({f"{dimension}_sum": F.sum(value).over(details), f"{dimension}_n": F.count(value).over(details)})
        differing.append(F.when(total & (F.col(POPULATION) != F.col(f"{dimension}_sum")), F.struct(
            F.lit(dimension).alias("dimension"), F.col(f"{dimension}_sum").alias("detail_sum"), F.col(f"{dimension}_n").alias("n"))))
    found = (cells.select(*keys, F.col(POPULATION).alias("total_value"), F.explode(F.array(*differing)).alias("_d"))
             .where(F.col("_d").isNotNull()).select(*keys, "total_value", "_d.*"))
    return (found.join(t.small(expected), "dimension").where(F.col("n") == F.col("n_expected"))
            .select("dimension", *keys, "total_value", "detail_sum"))


# ---------------------------------------------------------------- growth features

def growth_feature_table(t: PanelTables, fill_zero: bool = True) -> DataFrame:
    """The modelling base table: per municipality and land-use year, the growth since its
    previous land-use period of population and the 46 areas. Nulls become 0 first (a
    municipality whose population turns null shows -1, then 0) and 0 previous values give
    0 growth. Each municipality's first period, without a previous one, is dropped.
    All 47 lags share one window: one exchange on regio_key."""
    # Every row of the land-use panel comes from the population panel, so its regions all
    # occur there: the restriction to regions of the population panel holds by construction.
    panel = star.municipal_land_use(t)
    if fill_zero:
        panel = panel.fillna(0, subset=list(MEASURES))
    grown = growth_all_columns(panel, "regio_key", "jaar", MEASURES)
    return grown.where(F.col(MODEL_LABEL).isNotNull()).select("regio_key", "regio", "jaar", *GROWTH_COLUMNS)


def growth_correlation_matrix(t: PanelTables) -> DataFrame:
    """Pairwise Pearson correlation of all 47 growth columns, pooled over all rows."""
    return correlation_matrix(growth_feature_table(t), GROWTH_COLUMNS)


def population_growth_correlation(t: PanelTables, features: DataFrame | None = None) -> DataFrame:
    """Correlation of each area's growth (except the total area) with population growth."""
    ft = growth_feature_table(t) if features is None else features
    corr = target_correlation(ft, MODEL_LABEL, AREA_GROWTH_COLUMNS)
    return corr.select("variable", F.when(F.col("variable").startswith(MAIN_PREFIX), "main").otherwise("sub").alias("level"),
                       "value")


def select_correlated_features(t: PanelTables, threshold: float = 0.5, features: DataFrame | None = None) -> DataFrame:
    """Subcategories whose growth correlates with population growth above the threshold;
    the test is signed and nulls never qualify."""
    corr = population_growth_correlation(t, features)
    return corr.where((F.col("level") == "sub") & (F.col("value") > threshold))


def selected_feature_names(t: PanelTables, features: DataFrame | None = None) -> list[str]:
    """Names of the selected growth columns, at most the 37 subcategories: a bounded list
    of column names, used to build the per-feature aggregations."""
    names = [r.variable for r in select_correlated_features(t, features=features).select("variable").collect()]
    order = {c: i for i, c in enumerate(AREA_GROWTH_COLUMNS)}
    return sorted(names, key=order.__getitem__)


def materialized_feature_table(t: PanelTables) -> DataFrame:
    """The growth feature table written once to the shared checkpoint folder, for plans
    that read it in more than one job (feature selection, then the result)."""
    from regiopanel import storage

    storage.storage_root(t.spark)
    return growth_feature_table(t).checkpoint(eager=True)


def yearly_feature_means(t: PanelTables) -> DataFrame:
    """Unweighted yearly mean of the selected growth features and of population growth."""
    ft = materialized_feature_table(t)
    names = [*selected_feature_names(t, ft), MODEL_LABEL]
    wide = ft.groupBy("jaar").agg(*(F.avg(c).alias(c) for c in names))
    return wide.unpivot(["jaar"], names, "variable", "value").select(
        "jaar", "variable", F.col("value").cast("double").alias("value"))


def yearly_target_correlation(t: PanelTables) -> DataFrame:
    """Per land-use year, correlation across municipalities between population growth and
    each selected feature, with the year's row count."""
    ft = materialized_feature_table(t)
    names = selected_feature_names(t, ft)
    if not names:
        return t.spark.createDataFrame([], "jaar int, variable string, n bigint, value double")
    corr = target_correlation(ft, MODEL_LABEL, names, group=["jaar"], count="n")
    return corr.select("jaar", "variable", "n", "value")

