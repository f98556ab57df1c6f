"""The growth features of municipalities, stored and kept in step with both stored facts.

Each stored row names the versions of the facts that it was computed from. A refresh looks for
municipalities whose facts differ from those versions, in the periods written since, and computes
the features of just these anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiopanel import storage
from regiopanel.operators.panel import shared
from regiopanel.plans import analyses
from regiopanel.plans.growth_figures import changed_municipalities
from regiopanel.plans.loads import PERIOD
from regiopanel.plans.tables import PanelTables
from regiopanel.schemas import BEVOLKING, BODEMGEBRUIK, TableSpec

TABLE = "growth_features"
FACTS = {"population_version": BEVOLKING, "land_use_version": BODEMGEBRUIK}


def changed_since(spark: SparkSession, spec: TableSpec, before: str | None, now: str) -> DataFrame:
    """Municipalities whose rows differ between two versions of a fact, given by their paths.
    Periods that lie in the same folder in both are not read."""
    new = storage.read_version(spark, now, spec.schema)
    if before is None:
        return changed_municipalities(new.limit(0), new)
    then, same = storage.partitions(spark, before), []
    for name, folder in storage.partitions(spark, now).items():
        if then.get(name) == folder:
            same.append(name.split("=", 1)[1])
    written = ~F.coalesce(F.col(PERIOD).isin(same), F.lit(False))
    return changed_municipalities(storage.read_version(spark, before, spec.schema).where(written), new.where(written))


def refresh_growth_features(spark: SparkSession, root: str) -> DataFrame:
    """The growth feature table of the facts stored under `root`, of which only municipalities with
    changed facts are computed anew. The first call computes all; one without changes writes
    nothing. Titles are those that the regions have now."""
    t, folder = PanelTables.from_store(spark, root), f"{root}/{TABLE}"
    stored = storage.read_table(spark, folder)
    basis = stored.head() if stored is not None else None
    now = {name: storage.current_version_path(spark, f"{root}/{spec.name}") for name, spec in FACTS.items()}
    if basis is None or any(basis[name] != version for name, version in now.items()):
        found = [changed_since(spark, spec, basis and basis[name], now[name]) for name, spec in FACTS.items()]
        changed = shared(found[0].union(found[1]).distinct())
        part = PanelTables.from_store(spark, root)
        part.population_fact = t.population_fact.join(changed, "regio_key", "left_semi")
        part.land_use_fact = t.land_use_fact.join(changed, "regio_key", "left_semi")
        features = analyses.growth_feature_table(part).drop("regio")
        if stored is not None:
            features = features.unionByName(stored.drop(*now).join(changed, "regio_key", "left_anti"))
        stored = spark.read.parquet(storage.write_table(features.withColumns({k: F.lit(v) for k, v in now.items()}), folder))
    return stored.join(t.regios.select("regio_key", "regio"), "regio_key").select("regio_key", "regio", "jaar", *analyses.GROWTH_COLUMNS)
