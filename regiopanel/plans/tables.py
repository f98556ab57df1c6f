"""The typed tables of the regional statistics model, derived lazily from raw inputs.

`PanelTables` turns fetched feed pages and staged population pages into the dimension and
fact tables that every analysis starts from. Each property is built once per instance, so
one query plan refers to one copy. The facts stay lazy; the dimension members are parsed
once, on first use, and written as a reliable checkpoint that every join reads.

Join strategy. The five fixed dimensions (sex, marital status, age, category group,
period) have a bounded number of members whatever the data volume; they are broadcast
explicitly once a one-off count confirms the bound. Regions grow with the data, but far slower
than the facts. Spark's estimate of their size follows that of the feed pages, so it would soon
shuffle a whole fact on `regio_key` to find its few unknown regions. They are counted too, and
broadcast up to a bound of their own; with more of them, both sides are shuffled.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiopanel.plans import ingest
from regiopanel.schemas import BEVOLKING, BODEMGEBRUIK, BURGSTAAT, CATEGORYGROUP, GESLACHT, LEEFTIJD, PERIODEN, REGIOS
from regiopanel.sources.tables import SourceFolder


# Upper bound on the members of the five fixed dimensions together for broadcasting them;
# the feeds hold a few dozen.
FIXED_MEMBER_LIMIT = 100_000
# Upper bound on the regions for broadcasting them, some 100 bytes each with their titles.
REGION_LIMIT = 500_000


class PanelTables:
    #: Whether the facts are partitioned by period, so that a filter on it skips the others' files.
    by_period = False

    def __init__(self, feed_pages: DataFrame | None, population_pages: DataFrame | None = None,
                 what_if_requests: DataFrame | None = None, spark: SparkSession | None = None):
        self.feed_pages = feed_pages
        self.population_pages = population_pages
        self.what_if_requests = what_if_requests
        self.spark: SparkSession = spark if spark is not None else feed_pages.sparkSession

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> "PanelTables":
        src = SourceFolder(spark, source_dir)
        return cls(src.feed_pages(), src.population_pages(), src.what_if_requests())

    @classmethod
    def from_store(cls, spark: SparkSession, root: str, what_if_requests: DataFrame | None = None) -> "PanelTables":
        """Typed tables as stored by the load jobs under `root` (see `plans.loads.load_all`):
        analyses then read the loaded dimensions and facts instead of re-deriving them from
        the raw pages for every query."""
        return StoredPanelTables(spark, root, what_if_requests)

    # ---- dimensions
    @cached_property
    def members(self) -> DataFrame:
        """The six dimensions' members, parsed from their feeds once and written to the
        shared checkpoint folder: every join of a plan reads them without parsing the
        feeds again, and a lost executor does not lose them."""
        from regiopanel import storage

        storage.storage_root(self.spark)
        return ingest.dimension_members(self.feed_pages).checkpoint(eager=True)

    @cached_property
    def fixed_dimensions_bounded(self) -> bool:
        """Whether the five fixed dimensions (sex, marital status, age, category group,
        period) together hold at most FIXED_MEMBER_LIMIT members. Checked once per
        instance, in one small job that stops counting past the limit."""
        fixed = self.members.where(F.col("dimension") != ingest.REGION_ENTITY)
        return fixed.limit(FIXED_MEMBER_LIMIT + 1).count() <= FIXED_MEMBER_LIMIT

    def small(self, df: DataFrame) -> DataFrame:
        """Broadcast a frame derived from the fixed dimensions when their size check passed;
        otherwise leave the join to Spark, which broadcasts by measured size or shuffles."""
        return F.broadcast(df) if self.fixed_dimensions_bounded else df

    @cached_property
    def regions_bounded(self) -> bool:
        """Whether there are at most REGION_LIMIT regions, counted once per instance."""
        return ingest.region_keys(self.members).limit(REGION_LIMIT + 1).count() <= REGION_LIMIT

    def regional(self, df: DataFrame) -> DataFrame:
        """Broadcast a frame of at most one row a region when their size check passed."""
        return F.broadcast(df) if self.regions_bounded else df

    def _fixed(self, spec) -> DataFrame:
        # Join sites wrap these in `self.small()`: a hint placed here would not survive
        # the filters applied on top of them.
        return ingest.dimension_table(self.members, spec)

    @cached_property
    def geslacht(self) -> DataFrame:
        return self._fixed(GESLACHT)

    @cached_property
    def burgstaat(self) -> DataFrame:
        return self._fixed(BURGSTAAT)

    @cached_property
    def leeftijd(self) -> DataFrame:
        return self._fixed(LEEFTIJD)

    @cached_property
    def categorygroup(self) -> DataFrame:
        return self._fixed(CATEGORYGROUP)

    @cached_property
    def perioden(self) -> DataFrame:
        return self._fixed(PERIODEN)

    @cached_property
    def regios(self) -> DataFrame:
        return ingest.dimension_table(self.members, REGIOS)

    @cached_property
    def region_keys(self) -> DataFrame:
        return self.regional(ingest.region_keys(self.members))

    # ---- facts
    @cached_property
    def population_fact(self) -> DataFrame:
        return ingest.population_fact(self.population_pages, self.region_keys)

    @cached_property
    def population_rows(self) -> int:
        """The number of population rows before their versions are chosen. Spark takes it from the
        files' footers; it says how many tasks a shuffle of the fact needs."""
        return self.population_pages.count()

    @cached_property
    def land_use_stage(self) -> DataFrame:
        return ingest.land_use_stage_rows(self.feed_pages)

    @cached_property
    def land_use_fact(self) -> DataFrame:
        return ingest.land_use_fact(self.land_use_stage, self.region_keys)

    def register_views(self, prefix: str = "") -> list[str]:
        """Register the typed tables as temporary views (`bevolking`, `bodemgebruik`, the six
        dimensions), so any SELECT can run over them with `spark.sql`. Returns the names."""
        views = {"categorygroup": self.categorygroup, "geslacht": self.geslacht, "burgstaat": self.burgstaat,
                 "leeftijd": self.leeftijd, "perioden": self.perioden, "regios": self.regios,
                 "bevolking": self.population_fact, "bodemgebruik": self.land_use_fact}
        for name, df in views.items():
            df.createOrReplaceTempView(f"{prefix}{name}")
        return [f"{prefix}{n}" for n in views]


class StoredPanelTables(PanelTables):
    """`PanelTables` backed by the stored member table and the two stored facts."""

    by_period = True

    def __init__(self, spark: SparkSession, root: str, what_if_requests: DataFrame | None = None):
        super().__init__(None, None, what_if_requests, spark=spark)
        self.root = root

    def _stored(self, name: str, schema=None) -> DataFrame:
        from regiopanel import storage

        df = storage.read_table(self.spark, f"{self.root}/{name}", schema)
        if df is None:
            raise RuntimeError(f"table {name} has not been loaded under {self.root}")
        return df

    @cached_property
    def members(self) -> DataFrame:
        return self._stored("dimension_members")

    @cached_property
    def population_fact(self) -> DataFrame:
        return self._stored(BEVOLKING.name, BEVOLKING.schema)

    @cached_property
    def population_rows(self) -> int:
        return self.population_fact.count()

    @cached_property
    def land_use_fact(self) -> DataFrame:
        return self._stored(BODEMGEBRUIK.name, BODEMGEBRUIK.schema)
