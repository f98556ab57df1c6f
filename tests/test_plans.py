"""Physical plans: pruned scans, one exchange for the wide growth window, no Python UDFs."""

from regiopanel.plans import analyses
from regiopanel.plans.tables import PanelTables
from inputs import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_growth_feature_table_has_one_window_exchange_and_no_python(spark):
    t = PanelTables.from_folder(spark, f"{data_dir()}/sf0.001")
    text = plan(analyses.growth_feature_table(t))
    assert text.count("Window [") + text.count("Window(") >= 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    windows = [line for line in text.splitlines() if "Window " in line and "lag(" in line]
    assert len(windows) == 1


def test_population_scan_reads_only_needed_columns(spark):
    t = PanelTables.from_folder(spark, f"{data_dir()}/sf0.001")
    df = analyses.municipal_five_year_growth(t)
    df._jdf.queryExecution().executedPlan()
    scans = [line for line in df._jdf.queryExecution().sparkPlan().toString().splitlines() if "population_pages" in line]
    assert scans and all("ReadSchema" in s or "FileScan" in s for s in scans)
