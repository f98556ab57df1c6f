"""Runnable jobs: each takes a SparkSession and the folder holding the raw inputs
(`feed_pages.parquet`, `population_pages.parquet`, `what_if_requests.parquet`) and returns
its result as a DataFrame. Jobs that store tables or models write them under the
session's checkpoint directory (see `regiopanel.storage`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiopanel.plans import analyses, forecast, growth_features, growth_figures, ingest, loads, modelling, peers, star
from regiopanel.plans.tables import PanelTables
from regiopanel.schemas import STAGED_LAND_USE_COLUMNS
from regiopanel.sources.tables import SourceFolder
from regiopanel.streaming import loads as streaming

# Default point in time for the as-of views and the corrections merge: after the first
# delivery of every page, before the revision rounds of the provisional year.
POPULATION_CUTOFF = "2024-02-01T00:00:00Z"
LAND_USE_AS_OF = "2024-01-12T00:00:00Z"


def _tables(spark: SparkSession, source_dir: str) -> PanelTables:
    return PanelTables.from_folder(spark, source_dir)


# ---- feeds and staging
def feed_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region feed entries, one string row per entry."""
    return ingest.feed_scan(_tables(spark, source_dir).feed_pages)


def xml_extract_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every field of every entry of every successful page as (page_id, entry_no, field, value)."""
    return ingest.xml_extract_fields(_tables(spark, source_dir).feed_pages)


def feed_paged_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land-use feed entries of the chosen page per offset."""
    return ingest.feed_paged_scan(_tables(spark, source_dir).feed_pages)


def feed_page_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetch attempts, failures and entries per feed page offset."""
    return ingest.feed_page_audit(_tables(spark, source_dir).feed_pages)


def load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest staged population versions the fact load would reject, with the reason."""
    t = _tables(spark, source_dir)
    return ingest.population_load_rejects(t.population_pages, t.members, t.fixed_dimensions_bounded, t.regions_bounded)


def staged_duplicate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population ids staged more than once."""
    return ingest.staged_duplicate_ids(_tables(spark, source_dir).population_pages)


def dimension_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the six dimension tables from their feeds, upserting by key."""
    return loads.refresh_dimensions(_tables(spark, source_dir), loads.warehouse_dir(spark, source_dir))


def land_use_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the chosen land-use pages as untyped page files; returns the staged rows."""
    t = _tables(spark, source_dir)
    staged = loads.stage_land_use(t, f"{loads.warehouse_dir(spark, source_dir)}/staging/land_use")
    return staged.select(*STAGED_LAND_USE_COLUMNS)


def land_use_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the land-use pages, then load them into the typed land-use fact."""
    t = _tables(spark, source_dir)
    root = loads.warehouse_dir(spark, source_dir)
    staged = loads.stage_land_use(t, f"{root}/staging/land_use")
    return loads.load_land_use(t, staged, root)


def population_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the staged population pages into the typed population fact."""
    t = _tables(spark, source_dir)
    return loads.load_population(t, t.population_pages, loads.warehouse_dir(spark, source_dir))


def population_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The population fact as it stood before the revision rounds."""
    return loads.population_as_of(_tables(spark, source_dir), POPULATION_CUTOFF)


def land_use_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The land-use fact from the pages fetched up to a point in time."""
    return loads.land_use_as_of(_tables(spark, source_dir), LAND_USE_AS_OF)


def population_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every population row, with the time in which it was current."""
    return loads.population_history(_tables(spark, source_dir))


def population_feed_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the staged population pages, then bring the fact up to date from the paged feed. Its
    tables are kept apart, as the feed may know ids that no staged page has."""
    t = _tables(spark, source_dir)
    root = f"{loads.warehouse_dir(spark, source_dir)}/with_feed"
    loads.load_population(t, t.population_pages, root)
    return loads.update_population_from_feed(t, SourceFolder(spark, source_dir).population_feed_pages(), root)


def growth_figures_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the municipal growth figures of the staged population, load the delivery of the paged
    feed, and bring the figures up to date; returns every figure that the delivery changed."""
    t = _tables(spark, source_dir)
    root = loads.run_dir(spark, "growth_figures")
    loads.load_population(t, t.population_pages, root)
    growth_figures.refresh_growth_figures(t, root)
    loads.update_population_from_feed(t, SourceFolder(spark, source_dir).population_feed_pages(), root)
    return growth_figures.refresh_growth_figures(t, root)


def growth_features_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored tables up to date with the inputs, then the stored growth features with the
    tables; returns all features. Only municipalities whose statistics changed are computed anew."""
    root = f"{loads.warehouse_dir(spark, source_dir)}/features"
    loads.load_all(_tables(spark, source_dir), root)
    return growth_features.refresh_growth_features(spark, root)


def _statistics_root(spark: SparkSession, source_dir: str) -> str:
    return f"{loads.warehouse_dir(spark, source_dir)}/statistics_store"


def statistics_store_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all dimensions and both facts into a new store; returns what it holds."""
    return loads.store_summary(spark, loads.load_statistics_store(_tables(spark, source_dir), _statistics_root(spark, source_dir)))


def stored_table_query(spark: SparkSession, source_dir: str, statement: str = loads.POPULATION_DENSITY, parameters: dict | None = None) -> DataFrame:
    """Answer a SELECT over the stored tables, by default the population density. The tables are
    loaded only if no session has stored them yet."""
    root = _statistics_root(spark, source_dir)
    folder = loads.current_statistics_store(spark, root) or loads.load_statistics_store(_tables(spark, source_dir), root)
    return loads.query_statistics_store(spark, folder, statement, parameters)


def population_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The population of every region by sex and age ten years after the last count."""
    return forecast.population_forecast(_tables(spark, source_dir))


def population_corrections_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the population rows staged after the cutoff into the fact as of the cutoff."""
    t = _tables(spark, source_dir)
    return loads.merge_population_corrections(t, POPULATION_CUTOFF, f"{loads.run_dir(spark, 'corrections')}/bevolking")


def constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Not-null, primary-key and foreign-key violation counts over the loaded tables."""
    return loads.constraint_check(_tables(spark, source_dir))


# ---- star queries
def national_population(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.national_population(_tables(spark, source_dir))


def national_land_use(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.national_land_use(_tables(spark, source_dir))


def municipal_population(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.municipal_population(_tables(spark, source_dir))


def municipal_land_use(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.municipal_land_use(_tables(spark, source_dir))


def population_structure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population of every region and year by sex, marital status and age."""
    return star.population_structure(_tables(spark, source_dir))


# ---- growth and rankings
def municipal_yearly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.municipal_yearly_growth(_tables(spark, source_dir))


def national_yearly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.national_yearly_growth(_tables(spark, source_dir))


def national_growth_by_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.national_growth_by_sex(_tables(spark, source_dir))


def municipal_five_year_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.municipal_five_year_growth(_tables(spark, source_dir))


def top_relative_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.top_relative_growth(_tables(spark, source_dir))


def top_absolute_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.top_absolute_growth(_tables(spark, source_dir))


def top_growth_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.top_growth_by_year(_tables(spark, source_dir))


def growth_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.growth_percentiles(_tables(spark, source_dir))


def latest_period_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.latest_period_rows(_tables(spark, source_dir))


def active_municipality_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.active_municipality_history(_tables(spark, source_dir))


def active_municipality_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.active_municipality_list(_tables(spark, source_dir))


def inactive_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.inactive_municipalities(_tables(spark, source_dir))


def regions_with_land_use(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.regions_with_land_use(_tables(spark, source_dir))


def all_null_measure_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.all_null_measure_columns(_tables(spark, source_dir))


# ---- land-use composition and checks
def land_use_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.land_use_shares(_tables(spark, source_dir))


def land_use_shares_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.land_use_shares_long(_tables(spark, source_dir))


def national_land_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.national_land_distribution(_tables(spark, source_dir))


def municipal_land_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.municipal_land_distribution(_tables(spark, source_dir))


def municipal_land_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main-level composition of the five fastest-growing municipalities side by side."""
    return analyses.municipal_land_comparison(_tables(spark, source_dir))


def similar_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five municipalities whose land is used most like that of each municipality."""
    return peers.similar_municipalities(_tables(spark, source_dir))


def land_use_hierarchy_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.land_use_hierarchy_check(_tables(spark, source_dir))


def cube_total_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.cube_total_check(_tables(spark, source_dir))


# ---- growth features and correlations
def growth_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.growth_feature_table(_tables(spark, source_dir))


def growth_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.growth_correlation_matrix(_tables(spark, source_dir))


def population_growth_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.population_growth_correlation(_tables(spark, source_dir))


def select_correlated_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.select_correlated_features(_tables(spark, source_dir))


def yearly_feature_means(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.yearly_feature_means(_tables(spark, source_dir))


def yearly_target_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.yearly_target_correlation(_tables(spark, source_dir))


# ---- growth models
def _models(spark: SparkSession, source_dir: str) -> modelling.GrowthModels:
    return modelling.GrowthModels(_tables(spark, source_dir))


def model_feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return modelling.model_feature_matrix(_tables(spark, source_dir))


def holdout_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return modelling.holdout_split(modelling.model_feature_matrix(_tables(spark, source_dir)))


def linear_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    return modelling.holdout_predictions(_models(spark, source_dir), "LinearRegression")


def kernel_ridge_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    return modelling.holdout_predictions(_models(spark, source_dir), "KernelRidgeRegression")


def decision_tree_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    return modelling.holdout_predictions(_models(spark, source_dir), "DecisionTreeRegressor")


def support_vector_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    return modelling.holdout_predictions(_models(spark, source_dir), "SVM")


def train_and_reload_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the four models, save each by name, reload and compare predictions."""
    return modelling.train_and_reload(_models(spark, source_dir), f"{loads.run_dir(spark, 'models')}")


def regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return modelling.regression_metrics(_models(spark, source_dir))


def best_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return modelling.best_model(modelling.regression_metrics(_models(spark, source_dir)))


def prediction_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return modelling.prediction_comparison(_models(spark, source_dir))


def score_scenarios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every what-if request under its chosen model."""
    t = _tables(spark, source_dir)
    return modelling.score_scenarios(modelling.GrowthModels(t), t.what_if_requests)


def _saved_models_root(spark: SparkSession, source_dir: str) -> str:
    return f"{loads.warehouse_dir(spark, source_dir)}/models"


def saved_model_training(spark: SparkSession, source_dir: str) -> None:
    """Train the saved growth models, if the tables hold other training rows than those they know."""
    modelling.retrain_models(_models(spark, source_dir).split, _saved_models_root(spark, source_dir))


def saved_model_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every model's answer to every what-if request, by the models that the training job saved."""
    saved_model_training(spark, source_dir)
    models = modelling.saved_models(spark, _saved_models_root(spark, source_dir))
    return modelling.score_with_every_model(models, _tables(spark, source_dir).what_if_requests)


def model_retraining(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy of the growth models before and after they learn the last land-use period."""
    return modelling.retraining_report(_models(spark, source_dir).split, f"{loads.warehouse_dir(spark, source_dir)}/retrained_models")


def growth_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors of each model on every land-use year, trained on the years before it."""
    return modelling.growth_backtest(model_feature_matrix(spark, source_dir))


def batch_growth_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    return modelling.batch_growth_predictions(_models(spark, source_dir))


# ---- continuous loads
def _stream_root(spark: SparkSession, source_dir: str) -> str:
    return f"{loads.warehouse_dir(spark, source_dir)}/streams"


def population_stream_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the staged population pages into the typed fact; resumes from its checkpoint."""
    t = _tables(spark, source_dir)
    return streaming.population_stream_load(t, SourceFolder(spark, source_dir).path("population_pages"),
                                            _stream_root(spark, source_dir))


def land_use_stream_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream fetched feed pages into the typed land-use fact; resumes from its checkpoint."""
    t = _tables(spark, source_dir)
    return streaming.land_use_stream_load(t, SourceFolder(spark, source_dir).path("feed_pages"),
                                          _stream_root(spark, source_dir))


def national_growth_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain national year-on-year growth from streamed population pages."""
    t = _tables(spark, source_dir)
    return streaming.national_growth_stream(t, SourceFolder(spark, source_dir).path("population_pages"),
                                            _stream_root(spark, source_dir))


def scenario_stream_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score streamed what-if requests once each with models trained on the feature matrix."""
    t = _tables(spark, source_dir)
    models = modelling.GrowthModels(t).models()
    return streaming.scenario_stream_scoring(
        spark, SourceFolder(spark, source_dir).path("what_if_requests"), _stream_root(spark, source_dir),
        lambda df: modelling.score_requests(models, modelling.scenario_inputs(df)), streaming.what_if_schema())
