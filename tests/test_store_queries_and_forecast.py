"""SQL over stored tables, retrained models and the population forecast. All figures are made up."""

import pytest
from pyspark.sql import functions as F

from feedkit import PAGE_SCHEMA, dimension_pages, page
from regiopanel.plans import forecast, loads, modelling
from regiopanel.plans.tables import PanelTables
from regiopanel.schemas import MODEL_FEATURES, MODEL_NAMES
from test_loads import STAGED, staged_row


def land(i, region, period, area):
    return {"ID": str(i), "RegioS": region, "Perioden": period, "TotaleOppervlakte_1": area}


def test_any_select_runs_over_the_current_store(spark, scratch_dir):
    areas = [land(1, "GM0001", "2000JJ00", "50"), land(2, "NL01  ", "2000JJ00", "0"), land(3, "GM0002", "2001JJ00", "10")]
    pages = spark.createDataFrame([*dimension_pages(), page(30, "TypedDataSet", areas, dataset="LX8802")], PAGE_SCHEMA)
    rows = [staged_row(1, value="200"), staged_row(2, region="NL01  ", value="900"), staged_row(3, value="90", sex="4000   ")]
    assert loads.current_statistics_store(spark, scratch_dir) is None
    for staged in ([*rows, staged_row(4, region="GM0002", period="2001JJ00", value="7")], rows):
        loads.load_statistics_store(PanelTables(pages, spark.createDataFrame(staged, STAGED)), scratch_dir)
    folder = loads.current_statistics_store(spark, scratch_dir)
    assert {tuple(r) for r in loads.query_statistics_store(spark, folder).collect()} == {("GM0001", "Aadorp", 2000, 200, 50, 400.0), ("NL01  ", "Nederland", 2000, 900, 0, None)}
    women = loads.query_statistics_store(spark, folder, parameters={"geslacht": "Vrouwen"}).collect()
    assert [r.inhabitants_per_km2 for r in women] == [180.0]
    asked = {"key": "GM0001' OR '1' = '1"}
    assert loads.query_statistics_store(spark, folder, "SELECT id FROM bevolking WHERE regio_key = :key", asked).count() == 0
    assert loads.query_statistics_store(spark, folder, "SELECT count(*) AS n FROM bevolking").first().n == 3


def test_models_are_trained_again_only_for_new_rows(spark, scratch_dir, monkeypatch):
    fitted = []

    def fit(train, features, label):
        fitted.append(train.count())
        return modelling.regression.fit_kernel_ridge(train, features, label)
    monkeypatch.setattr(modelling, "FITTERS", {n: fit for n in MODEL_NAMES})
    kinds = "regio_key string, jaar int, " + ", ".join(f"{c} double" for c in (*MODEL_FEATURES, "label")) + ", is_test boolean"
    rows = [(f"GM{i}", 2000 + i % 3, *(float((i * k) % 7) / 7 for k in range(1, 8)), i / 10, i % 4 == 0) for i in range(24)]
    split = spark.createDataFrame(rows, kinds)
    report = modelling.retraining_report(split, scratch_dir).collect()
    assert [(r.model_name, r.n_train_before, r.n_train_after, r.n_test) for r in report] == [(n, 12, 18, 6) for n in MODEL_NAMES]
    assert all(r.mse_before != r.mse_after and r.r2_after is not None for r in report) and fitted == [12] * 4 + [18] * 4
    assert modelling.retrain_models(split.orderBy(F.desc("label")), scratch_dir) == (18, False)
    assert modelling.retrain_models(split.withColumn("label", F.col("label") + 1), scratch_dir) == (18, True)
    one_year = modelling.retraining_report(split.where("jaar = 2000"), f"{scratch_dir}/new").first()
    assert one_year.n_train_before == 0 and one_year.mse_before is None and one_year.mse_after is not None


def test_forecast_follows_each_age_class(spark):
    ages = [{"Key": str(10000 + i), "Title": f"class {i}", "Description": None, "CategoryGroupID": "2"} for i in range(1, 7)]
    periods = [{"Key": f"{y}JJ00", "Title": str(y), "Description": None, "Status": "Definitief"} for y in (2000, 2005, 2010)]
    pages = [p for p in dimension_pages() if p[2] not in ("Leeftijd", "Perioden")]
    pages += [page(4, "Leeftijd", [{"Key": "10000", "Title": "all", "Description": None, "CategoryGroupID": "1"}, *ages]), page(5, "Perioden", periods)]
    then, now = (80, 100, 90, 70, 60, 40), (70, 90, 110, 80, 0, 50)
    rows = []
    for sex in ("3000   ", "4000   "):
        for period, counts in (("2000JJ00", then), ("2005JJ00", now), ("2010JJ00", now)):
            for k, n in enumerate(counts):
                row = list(staged_row(len(rows), period=period, sex=sex, value=None if (sex, k) == ("3000   ", 1) else str(n)))
                row[2] = str(10001 + k)
                rows.append(tuple(row))
    t = PanelTables(spark.createDataFrame(pages, PAGE_SCHEMA), spark.createDataFrame(rows, STAGED))
    got = {(r.geslacht, r.leeftijd_key - 10001): r for r in forecast.population_forecast(t).collect()}
    women = {k: now[k - 1] * now[k] / then[k - 1] for k in range(1, 5)}
    women |= {5: (0 + 50) * 50 / (60 + 40), 0: 70 * sum(women[k] for k in (2, 3, 4)) / (110 + 80 + 0)}
    assert len(got) == 12 and all(r.jaar == 2020 and r.regio == "Aadorp" for r in got.values())
    assert {k: got["Vrouwen", k].forecast for k in range(6)} == pytest.approx(women)
    assert got["Mannen", 0].forecast == pytest.approx(women[0]) and got["Mannen", 1].forecast is None and got["Mannen", 2].forecast is None
