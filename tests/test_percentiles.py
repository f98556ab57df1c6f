"""Approximate growth percentiles lie within the stated rank tolerance of the exact ones."""

import math

from regiopanel import jobs
from inputs import data_dir


def test_growth_percentiles_within_rank_tolerance(spark):
    folder = f"{data_dir()}/sf0.01"
    growth = jobs.municipal_five_year_growth(spark, folder).where("percentage_growth is not null")
    values: dict[int, list[float]] = {}
    for r in growth.select("jaar", "percentage_growth").collect():
        values.setdefault(r.jaar, []).append(r.percentage_growth)
    rows = {r.jaar: r for r in jobs.growth_percentiles(spark, folder).collect()}
    assert set(rows) == set(values)
    for jaar, vs in values.items():
        vs.sort()
        n = len(vs)
        assert rows[jaar].n == n
        for name, x in (("q10", 10), ("q25", 25), ("q50", 50), ("q75", 75), ("q90", 90)):
            q = getattr(rows[jaar], name)
            target = math.ceil(x / 100 * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == q]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1, (jaar, name)
