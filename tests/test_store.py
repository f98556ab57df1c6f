"""Analyses over the stored tables equal the same analyses over the raw inputs."""

from regiopanel.plans import analyses, loads, star
from regiopanel.plans.tables import PanelTables
from inputs import data_dir


def test_analyses_from_store_match_raw(spark, scratch_dir):
    raw = PanelTables.from_folder(spark, f"{data_dir()}/sf0.001")
    loads.load_all(raw, scratch_dir)
    stored = PanelTables.from_store(spark, scratch_dir)
    for query in (star.municipal_population, analyses.top_relative_growth, analyses.growth_feature_table,
                  analyses.cube_total_check, analyses.national_land_distribution):
        assert sorted(query(stored).collect()) == sorted(query(raw).collect()), query.__name__


def test_sql_over_registered_views(spark):
    from regiopanel.plans import star

    t = PanelTables.from_folder(spark, f"{data_dir()}/sf0.001")
    t.register_views("t_")
    got = spark.sql("""
        SELECT f.regio_key, p.jaar, f.bevolking_1_januari
        FROM t_bevolking f
        JOIN t_geslacht s ON s.geslacht_key = f.geslacht_key AND s.geslacht = 'Totaal mannen en vrouwen'
        JOIN t_burgstaat m ON m.burgst_key = f.burgst_key AND m.burgerlijkestaat = 'Totaal burgerlijke staat'
        JOIN t_leeftijd a ON a.leeftijd_key = f.leeftijd_key
        JOIN t_categorygroup g ON g.catgroup_key = a.categorygroupid AND g.catgroup = 'Totaal'
        JOIN t_perioden p ON p.datum_key = f.datum_key
        JOIN t_regios r ON r.regio_key = f.regio_key
        WHERE f.regio_key LIKE 'GM%'""")
    expected = star.municipal_population(t).select("regio_key", "jaar", "bevolking_1_januari")
    assert sorted(got.collect()) == sorted(expected.collect())
