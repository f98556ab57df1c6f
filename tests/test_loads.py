"""Loads: version choice, dropped unknown regions, failing checks, idempotent upserts,
constraint counts and corrections merges, on small made-up inputs."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from regiopanel.plans import loads
from regiopanel.plans.tables import PanelTables
from regiopanel.sources.tables import read_population_pages
from regiopanel.schemas import STAGED_POPULATION_COLUMNS
from feedkit import PAGE_SCHEMA, dimension_pages, page

STAGED = ", ".join(f"{c} string" for c in STAGED_POPULATION_COLUMNS) + ", page_file string, staged_at timestamp"


def staged_row(i, region="GM0001", period="2000JJ00", value="100", staged_day=1, page_file="p1", sex="T001038"):
    return (str(i), sex, "10000", "T001019", region, period, value, None, page_file, dt.datetime(2024, 2, staged_day))


def tables(spark, staged_rows, extra_pages=()):
    pages = spark.createDataFrame(dimension_pages() + list(extra_pages), PAGE_SCHEMA)
    return PanelTables(pages, spark.createDataFrame(staged_rows, STAGED))


def test_population_load_latest_version_known_regions(spark, scratch_dir):
    rows = [staged_row(1, value="100", staged_day=1), staged_row(1, value=" 105 ", staged_day=3, page_file="rev1"),
            staged_row(1, value="100", staged_day=1), staged_row(2, region="GM9999"), staged_row(3, value=None)]
    t = tables(spark, rows)
    out = {r.id: r for r in loads.load_population(t, t.population_pages, scratch_dir).collect()}
    assert set(out) == {1, 3}
    assert out[1].bevolking_1_januari == 105 and out[1].leeftijd_key == 10000 and out[3].bevolking_1_januari is None
    again = loads.load_population(t, t.population_pages, scratch_dir)
    assert sorted(again.collect()) == sorted(out.values())


def test_population_load_fails_on_unknown_period_or_bad_number(spark, scratch_dir):
    t = tables(spark, [staged_row(1, period="1999JJ00")])
    with pytest.raises((Py4JJavaError, PySparkException)):
        loads.load_population(t, t.population_pages, scratch_dir).collect()
    t = tables(spark, [staged_row(1, value="abc")])
    with pytest.raises((Py4JJavaError, PySparkException)):
        loads.load_population(t, t.population_pages, f"{scratch_dir}/b").collect()


def test_constraint_check_counts_violations(spark):
    t = tables(spark, [staged_row(1), staged_row(2, region="GM9999"), staged_row(3, sex="X")])
    got = {(r.table_name, r.rule): r.violations for r in loads.constraint_check(t).collect()}
    assert got[("bevolking", "foreign_key:regio_key")] == 1
    assert got[("bevolking", "foreign_key:geslacht_key")] == 1
    assert got[("bevolking", "primary_key:id")] == 0 and got[("leeftijd", "foreign_key:categorygroupid")] == 0
    with pytest.raises(ValueError):
        loads.assert_constraints(loads.constraint_check(t))


def test_corrections_merge_reports_and_applies_once(spark, scratch_dir):
    rows = [staged_row(1, value="100", staged_day=1), staged_row(1, value="110", staged_day=20, page_file="rev1"),
            staged_row(2, value="50", staged_day=1), staged_row(4, value="7", staged_day=20, page_file="rev1")]
    t = tables(spark, rows)
    table_dir = f"{scratch_dir}/bevolking"
    report = {r.id: r for r in loads.merge_population_corrections(t, "2024-02-10 00:00:00", table_dir).collect()}
    assert report[1].change == "update" and (report[1].old_bevolking_1_januari, report[1].new_bevolking_1_januari) == (100, 110)
    assert report[4].change == "insert" and report[4].old_bevolking_1_januari is None and 2 not in report
    assert loads.merge_population_corrections(t, "2024-02-10 00:00:00", table_dir).count() == 0


def rows_given(monkeypatch, name):
    """The number of rows in the first table of each call of a step of the loads."""
    step, seen = getattr(loads, name), []

    def counted(df, *args, **kwargs):
        seen.append(df.count())
        return step(df, *args, **kwargs)

    monkeypatch.setattr(loads, name, counted)
    return seen


def test_a_merge_compares_only_stored_rows_that_may_have_a_correction(spark, scratch_dir, monkeypatch):
    rows = [staged_row(i) for i in range(500)] + [staged_row(7, value="8", staged_day=20, page_file="rev1")]
    compared, replaced = rows_given(monkeypatch, "population_changes"), rows_given(monkeypatch, "upsert_by_key")
    table_dir = f"{scratch_dir}/bevolking"
    report = loads.merge_population_corrections(tables(spark, rows), "2024-02-10 00:00:00", table_dir).collect()
    assert [(r.id, r.change, r.new_bevolking_1_januari) for r in report] == [(7, "update", 8)]
    assert compared[0] < 100 and replaced[-1] < 100
    stored = {r.id: r.bevolking_1_januari for r in loads.storage.read_table(spark, table_dir, loads.BEVOLKING.schema).collect()}
    assert stored == {i: 8 if i == 7 else 100 for i in range(500)}


def test_only_ids_staged_again_are_counted_for_the_primary_key(spark, monkeypatch):
    rows = [staged_row(i) for i in range(500)] + [staged_row("07"), staged_row(9, staged_day=2)]
    counted = rows_given(monkeypatch, "duplicate_keys")
    got = {(r.table_name, r.rule): r.violations for r in loads.constraint_check(tables(spark, rows)).collect()}
    assert got["bevolking", "primary_key:id"] == 2 and got["bevolking", "not_null:id"] == 0
    assert max(counted) < 100


def test_land_use_load_drops_unknown_regions_and_takes_latest_page(spark, scratch_dir):
    area = {"TotaleOppervlakte_1": "10", "TotaalVerkeersterrein_2": " 4 "}
    pages = [page(20, "TypedDataSet", [{"ID": "1", "RegioS": "GM0001", "Perioden": "2000JJ00", **area},
                                       {"ID": "2", "RegioS": "GM7777", "Perioden": "2000JJ00", **area}],
                  skip=0, day=9, dataset="LX8802"),
             page(21, "TypedDataSet", [{"ID": "1", "RegioS": "GM0001", "Perioden": "2000JJ00", "TotaleOppervlakte_1": "11"}],
                  skip=0, day=10, dataset="LX8802")]
    t = tables(spark, [staged_row(1)], pages)
    staged = loads.stage_land_use(t, f"{scratch_dir}/stage")
    out = loads.load_land_use(t, staged, scratch_dir).collect()
    assert [(r.id, r.totale_oppervlakte, r.totaal_verkeersterrein) for r in out] == [(1, 11, None)]


def test_population_pages_reader_reads_folder_of_pages(spark, scratch_dir):
    df = spark.createDataFrame([staged_row(1), staged_row(2)], STAGED)
    df.drop("page_file").write.parquet(f"{scratch_dir}/pages/nested")
    got = read_population_pages(spark, f"{scratch_dir}/pages").collect()
    assert len(got) == 2 and all(r.page_file.endswith(".parquet") for r in got)
    assert all(r.staged_at == dt.datetime(2024, 2, 1) for r in got)


def test_cube_total_check_flags_totals_and_skips_null_groups(spark):
    import itertools

    from regiopanel.plans import analyses

    # A made-up, consistent 3 x 3 x 3 cube for one region and year (totals included).
    sexes, marital, ages = ["T001038", "3000   ", "4000   "], ["T001019", "1010   ", "1020   "], ["10000", "10010", "10020"]
    base = {cell: i + 1 for i, cell in enumerate(itertools.product(sexes[1:], marital[1:], ages[1:]))}

    def value(s, m, a):
        return sum(v for (bs, bm, ba), v in base.items()
                   if s in (bs, sexes[0]) and m in (bm, marital[0]) and a in (ba, ages[0]))

    rows = []
    for i, (s, m, a) in enumerate(itertools.product(sexes, marital, ages)):
        v = value(s, m, a)
        if (s, m, a) == (sexes[0], marital[0], ages[0]):
            v += 5
        if (s, m, a) == (sexes[1], marital[1], ages[1]):
            v = None
        rows.append((str(i), s, a, m, "GM0001", "2000JJ00", None if v is None else str(v), None, "p1",
                     dt.datetime(2024, 2, 1)))
    t = tables(spark, rows)
    got = sorted((r.dimension, r.total_value - r.detail_sum) for r in analyses.cube_total_check(t).collect())
    assert got == [("age", 5), ("marital", 5), ("sex", 5)]


def test_cube_total_check_keeps_no_lists_and_compares_repeated_totals_one_by_one(spark, monkeypatch):
    from regiopanel.plans import analyses

    # Made-up cells: three totals of one cell, two of which differ from the details' 7; in 2001 a detail is missing.
    cells = [("T001038", "2000JJ00", v) for v in ("7", "8", "9", None)] + [("3000   ", "2000JJ00", "3"), ("4000   ", "2000JJ00", "4")]
    cells += [("T001038", "2001JJ00", "9"), ("3000   ", "2001JJ00", "3")]
    t = tables(spark, [(str(i), s, "10010", "1010   ", "GM0001", period, v, None, "p1", dt.datetime(2024, 2, 1))
                       for i, (s, period, v) in enumerate(cells)])
    monkeypatch.setattr(analyses, "CELLS_PER_TASK", 3)
    found = analyses.cube_total_check(t)
    assert sorted((r.dimension, r.datum_key, r.total_value, r.detail_sum) for r in found.collect()) == [
        ("sex", "2000JJ00", 8, 7), ("sex", "2000JJ00", 9, 7)]
    plan = found._jdf.queryExecution().toString()
    assert "RepartitionByExpression [regio_key" in plan and "collect_list" not in plan
    assert "REPARTITION_BY_NUM" in plan  # parts of a few cells each, whatever the session's settings


def test_dimension_refresh_upserts_and_is_idempotent(spark, scratch_dir):
    from feedkit import page

    from regiopanel import storage
    from regiopanel.schemas import REGIOS

    first = tables(spark, [staged_row(1)])
    loads.refresh_dimensions(first, scratch_dir)
    renamed = tables(spark, [staged_row(1)], [page(9, "RegioS", [{"Key": "GM0003", "Title": "Nieuwdorp"},
                                                                 {"Key": "GM0001", "Title": "Aadorp-Oost"}], day=12)])
    once = sorted(loads.refresh_dimensions(renamed, scratch_dir).collect())
    twice = sorted(loads.refresh_dimensions(renamed, scratch_dir).collect())
    assert once == twice
    regions = {r.regio_key: r.regio for r in storage.read_table(spark, f"{scratch_dir}/regios", REGIOS.schema).collect()}
    assert regions["GM0001"] == "Aadorp-Oost" and regions["GM0003"] == "Nieuwdorp" and regions["GM0002"] == "Beekveld"


def test_land_use_hierarchy_check_reports_parents_that_do_not_add_up(spark):
    from feedkit import page

    from regiopanel.plans import analyses

    # A made-up land-use entry: traffic 5 but its children add up to 3 (one child missing),
    # and the grand total 10 against the only non-null main category, 5.
    entry = {"ID": "1", "RegioS": "GM0001", "Perioden": "2000JJ00", "TotaleOppervlakte_1": "10",
             "TotaalVerkeersterrein_2": "5", "Spoorterrein_3": "1", "Wegverkeersterrein_4": "2"}
    t = tables(spark, [staged_row(1)], [page(40, "TypedDataSet", [entry], dataset="LX8802")])
    got = sorted((r.parent, r.value, r.children_sum) for r in analyses.land_use_hierarchy_check(t).collect())
    assert got == [("totaal_verkeersterrein", 5, 3), ("totale_oppervlakte", 10, 5)]


def test_load_rejects_reasons_in_order(spark):
    from regiopanel.plans import ingest

    def row(i, region="GM0001", period="2000JJ00", sex="T001038", marital="T001019", age="10000", value="1"):
        return (str(i), sex, age, marital, region, period, value, None, "p1", dt.datetime(2024, 2, 1))

    rows = [row(1), row(2, region="GM9999", period="1999JJ00"), row(3, period="1999JJ00", sex="X"),
            row(4, sex="X", marital="Y"), row(5, marital="Y", age="99"), row(6, age="99", value="abc"),
            row(7, value="12x"), row(8, value=" 13 ")]
    t = tables(spark, rows)
    got = {r.id: r.reason for r in ingest.population_load_rejects(t.population_pages, t.members).collect()}
    assert got == {"2": "unknown_region", "3": "unknown_period", "4": "unknown_sex",
                   "5": "unknown_marital_status", "6": "unknown_age", "7": "bad_number"}
