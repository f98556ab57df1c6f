"""Stored facts are partitioned by period, and loads touch only periods that change. All rows are made up."""

from pathlib import Path

from regiopanel import storage
from regiopanel.plans import analyses, loads, star
from regiopanel.plans.tables import PanelTables
from regiopanel.schemas import BEVOLKING
from test_loads import staged_row, tables


def load(spark, folder, rows):
    t = tables(spark, rows)
    loads.refresh_dimensions(t, folder)
    stored = loads.load_population(t, t.population_pages, folder)
    return {r.id: (r.datum_key, r.bevolking_1_januari) for r in stored.collect()}


def written(folder):
    """The folders of the stored fact, each with its partitions."""
    return {v.name: sorted(p.name for p in v.iterdir() if p.is_dir()) for v in Path(folder, "bevolking").iterdir()}


def test_a_load_writes_only_the_periods_that_change(spark, scratch_dir):
    first = [staged_row(1), staged_row(2, period="2001JJ00"), staged_row(3, period="2001JJ00", value=None)]
    load(spark, scratch_dir, first)
    whole = {"v000001": ["datum_key=2000JJ00", "datum_key=2001JJ00"]}
    assert written(scratch_dir) == whole
    load(spark, scratch_dir, first)
    assert written(scratch_dir) == whole
    before = storage.current_version_path(spark, f"{scratch_dir}/bevolking")

    got = load(spark, scratch_dir, [staged_row(1), staged_row(3, period="2001JJ00", value="7"), staged_row(4, period="2001JJ00")])
    assert got == {1: ("2000JJ00", 100), 2: ("2001JJ00", 100), 3: ("2001JJ00", 7), 4: ("2001JJ00", 100)}
    assert written(scratch_dir) == whole | {"p000002": ["datum_key=2001JJ00"]}
    old = storage.read_version(spark, before, BEVOLKING.schema)
    assert {r.id: r.bevolking_1_januari for r in old.collect()} == {1: 100, 2: 100, 3: None}


def test_corrections_of_known_ids_leave_other_periods_unread(spark, scratch_dir, monkeypatch):
    load(spark, scratch_dir, [staged_row(1), staged_row(2, period="2001JJ00")])
    looked = []
    frame = type(spark.range(0))
    monkeypatch.setattr(frame, "isEmpty", lambda df, f=frame.isEmpty: looked.append(df.columns) or f(df))
    assert load(spark, scratch_dir, [staged_row(2, period="2001JJ00", value="5")]) == {1: ("2000JJ00", 100), 2: ("2001JJ00", 5)}
    assert not looked
    assert load(spark, scratch_dir, [staged_row(1, period="2001JJ00")]) == {1: ("2001JJ00", 100), 2: ("2001JJ00", 5)}
    assert looked == [["id"]]


def test_a_row_that_changes_its_period_leaves_no_copy_behind(spark, scratch_dir):
    load(spark, scratch_dir, [staged_row(1), staged_row(2, period="2001JJ00")])
    assert load(spark, scratch_dir, [staged_row(1, period="2001JJ00")]) == {1: ("2001JJ00", 100), 2: ("2001JJ00", 100)}
    assert load(spark, scratch_dir, [staged_row(1, period="2000JJ00"), staged_row(2, period="2001JJ00")]) == {1: ("2000JJ00", 100), 2: ("2001JJ00", 100)}
    assert load(spark, scratch_dir, [staged_row(2, period="2001JJ00", value="5")]) == {1: ("2000JJ00", 100), 2: ("2001JJ00", 5)}


def test_a_table_that_was_not_partitioned_becomes_so(spark, scratch_dir):
    t = tables(spark, [staged_row(1), staged_row(2, period="2001JJ00")])
    storage.write_table(t.population_fact, f"{scratch_dir}/bevolking")
    assert load(spark, scratch_dir, [staged_row(2, period="2001JJ00", value="5")]) == {1: ("2000JJ00", 100), 2: ("2001JJ00", 5)}
    assert written(scratch_dir)["v000002"] == ["datum_key=2000JJ00", "datum_key=2001JJ00"]


def test_latest_year_reads_one_partition(spark, scratch_dir):
    rows = [staged_row(1), staged_row(2, region="GM0002"), staged_row(3, period="2001JJ00"), staged_row(4, region="GM0002", period="2001JJ00", value=None)]
    load(spark, scratch_dir, rows)
    load(spark, scratch_dir, [staged_row(3, period="2001JJ00", value="9")])
    stored = PanelTables.from_store(spark, scratch_dir)
    latest = analyses.latest_period_rows(stored)
    assert sorted((r.regio_key, r.jaar, r.bevolking_1_januari or 0) for r in latest.collect()) == [("GM0001", 2001, 9), ("GM0002", 2001, 0)]
    scans = [line for line in latest._jdf.queryExecution().sparkPlan().toString().splitlines() if "FileScan" in line and "burgst_key" in line]
    assert scans and all("PartitionFilters: [" in s and "2001JJ00" in s.split("PartitionFilters: [")[1] for s in scans)
    history = analyses.active_municipality_history(stored)
    assert sorted((r.regio_key, r.jaar) for r in history.collect()) == [("GM0001", 2000), ("GM0001", 2001)]
    assert history.columns == star.municipal_population(stored).columns
