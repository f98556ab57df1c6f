"""Stored growth features follow both facts, municipality by municipality. All rows are made up."""

from feedkit import page
from regiopanel.plans import analyses, growth_features, loads
from regiopanel.plans.tables import PanelTables
from test_loads import staged_row, tables


def area(i, region, period, hectares):
    return {"ID": str(i), "RegioS": region, "Perioden": period, "TotaleOppervlakte_1": str(hectares)}


def test_only_municipalities_with_changed_facts_are_computed_anew(spark, scratch_dir, monkeypatch):
    full, computed = analyses.growth_feature_table, []

    def seen(t):
        computed.append({r.regio_key for r in t.population_fact.select("regio_key").union(t.land_use_fact.select("regio_key")).collect()})
        return full(t)
    monkeypatch.setattr(analyses, "growth_feature_table", seen)
    people = [staged_row(1), staged_row(2, period="2001JJ00", value="110"), staged_row(3, region="GM0002"), staged_row(4, region="GM0002", period="2001JJ00", value="50")]
    land = [area(1, "GM0001", "2000JJ00", 10), area(2, "GM0001", "2001JJ00", 20), area(3, "GM0002", "2000JJ00", 10), area(4, "GM0002", "2001JJ00", 10)]

    def refresh(people, land):
        loads.load_all(tables(spark, people, [page(30, "TypedDataSet", land, dataset="LX8802")]), scratch_dir)
        got = growth_features.refresh_growth_features(spark, scratch_dir)
        built = full(PanelTables.from_store(spark, scratch_dir))
        assert got.columns == built.columns and sorted(got.collect()) == sorted(built.collect())
        return {r.regio_key: (round(r.bevolking_1_januari_growth, 3), r.totale_oppervlakte_growth) for r in got.collect()}

    assert refresh(people, land) == {"GM0001": (0.1, 1.0), "GM0002": (-0.5, 0.0)}
    assert refresh(people, land) == {"GM0001": (0.1, 1.0), "GM0002": (-0.5, 0.0)}
    people[3] = staged_row(4, region="GM0002", period="2001JJ00", value="150")
    assert refresh(people, land) == {"GM0001": (0.1, 1.0), "GM0002": (0.5, 0.0)}
    land[0] = area(1, "GM0001", "2000JJ00", 20)
    assert refresh(people, land) == {"GM0001": (0.1, 0.0), "GM0002": (0.5, 0.0)}
    assert computed == [{"GM0001", "GM0002"}, {"GM0002"}, {"GM0001"}]
