"""Regions are broadcast by their number, so that no fact is shuffled to find them. All rows are made up."""

import pytest

from regiopanel.plans import ingest, star
from regiopanel.plans import tables as typed
from test_loads import staged_row, tables


@pytest.fixture()
def large_by_estimate(spark):
    """Lets Spark take every table for too large to broadcast, as it does with regions from many feed pages."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    yield
    spark.conf.set(name, before)


def results(t):
    return {"fact": t.population_fact, "municipal": star.municipal_population(t), "structure": star.population_structure(t),
            "rejects": ingest.population_load_rejects(t.population_pages, t.members, t.fixed_dimensions_bounded, t.regions_bounded)}


def shuffles_for_regions(df):
    return [line for line in df._jdf.queryExecution().sparkPlan().toString().splitlines() if "SortMergeJoin [regio_key" in line]


@pytest.mark.parametrize("name", ["fact", "municipal", "structure", "rejects"])
def test_facts_are_not_shuffled_to_find_their_regions(spark, large_by_estimate, name, monkeypatch):
    rows = [staged_row(1), staged_row(2, region="GM9999"), staged_row(3, sex="3000   "), staged_row(4, region="GM0002", value=None)]
    few = results(tables(spark, rows))[name]
    assert not shuffles_for_regions(few)
    monkeypatch.setattr(typed, "REGION_LIMIT", 1)
    many = results(tables(spark, rows))[name]
    assert shuffles_for_regions(many) and sorted(many.collect(), key=str) == sorted(few.collect(), key=str) != []
