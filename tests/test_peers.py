"""Peer groups against a comparison of all pairs. All regions are made up."""

import random

import pytest

from regiopanel.plans import peers


@pytest.mark.parametrize("block", [7, 1000])
def test_nearest_mixes_match_all_pairs(spark, block):
    draw, names = random.Random(5), ["a", "b", "c"]
    mixes = {f"GM{i:04}": [draw.randrange(5) / 4 for _ in names] for i in range(40)} | {"GM0050": [None, 0.5, None]}
    rows = [(key, "Twin", name, share) for key, mix in mixes.items() for name, share in zip(names, mix)] + [("GM0099", "Void", "a", None)]
    shares = spark.createDataFrame(rows, "regio_key string, regio string, variable string, share double")
    got = {}
    for r in sorted(peers.nearest_mixes(shares, names, 5, block).collect()):
        got.setdefault(r.regio_key, []).append((r.distance, r.other_key))
    known = {key: [x or 0.0 for x in mix] for key, mix in mixes.items()}
    assert got == {a: sorted((sum(abs(x - y) for x, y in zip(known[a], known[b])) / 2, b) for b in known if b != a)[:5] for a in known}


def test_few_or_no_regions(spark):
    shares = spark.createDataFrame([("GM1", "A", "a", 1.0), ("GM2", "B", "a", 0.5)], "regio_key string, regio string, variable string, share double")
    assert sorted(tuple(r) for r in peers.nearest_mixes(shares, ["a"], 5, 10).collect()) == [("GM1", "A", 1, "GM2", "B", 0.25), ("GM2", "B", 1, "GM1", "A", 0.25)]
    for n in (0, 1):
        assert peers.nearest_mixes(shares.limit(n), ["a"], 5, 10).count() == 0
