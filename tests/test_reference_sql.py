"""Every query with reference SQL returns the same rows as DuckDB over the same inputs."""

import datetime as dt
import math
import os

import duckdb
import pytest

from regiopanel import jobs
from regiopanel.plans.reference_sql import names, reference_sql
from inputs import data_dir

FOLDERS = ["sf0.001", "odd"]


def normalise(rows):
    def cell(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    out = [tuple(cell(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck():
    cons = {}
    for folder in FOLDERS:
        path = f"{data_dir()}/{folder}"
        if not os.path.isdir(path):
            continue
        con = duckdb.connect()
        con.sql("SET TimeZone = 'UTC'")
        for t in ("feed_pages", "population_pages", "what_if_requests"):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
        cons[folder] = (path, con)
    return cons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", names())
def test_query_matches_reference(spark, duck, folder, name):
    if folder not in duck:
        pytest.skip(f"no {folder} inputs")
    path, con = duck[folder]
    ours = getattr(jobs, name)(spark, path)
    ref = con.sql(reference_sql(name))
    assert ours.columns == ref.columns
    assert normalise(ours.collect()) == normalise(ref.fetchall())
