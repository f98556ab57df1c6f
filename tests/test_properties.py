"""Property-based checks on generated inputs: results do not depend on row order or
partitioning, upserts are idempotent, shares sum to one, correlations are symmetric."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from regiopanel.operators.panel import growth_all_columns
from regiopanel.operators.reshape import normalized_share
from regiopanel.operators.stats import correlation_matrix
from regiopanel.operators.versions import upsert_by_key

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.integers(min_value=0, max_value=20)
values = st.one_of(st.none(), st.text(alphabet="abc ", max_size=3))


@SETTINGS
@given(target=st.dictionaries(keys, values, max_size=12), updates=st.dictionaries(keys, values, max_size=12),
       parts=st.integers(min_value=1, max_value=6))
def test_upsert_matches_dict_merge_and_is_idempotent(spark, target, updates, parts):
    t = spark.createDataFrame(list(target.items()), "k int, v string").repartition(parts)
    u = spark.createDataFrame(list(updates.items()), "k int, v string")
    once = upsert_by_key(t, u, ["k"])
    expected = {**target, **updates}
    assert dict((r.k, r.v) for r in once.collect()) == expected and once.count() == len(expected)
    assert sorted(upsert_by_key(once, u, ["k"]).collect()) == sorted(once.collect())


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from("ABC"), st.integers(1990, 2000),
                               st.one_of(st.none(), st.integers(0, 50))), max_size=25, unique_by=lambda r: r[:2]),
       parts=st.integers(min_value=1, max_value=5))
def test_growth_does_not_depend_on_row_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "e string, y int, x bigint")
    a = growth_all_columns(df, "e", "y", ["x"]).collect()
    b = growth_all_columns(df.repartition(parts).sortWithinPartitions("x"), "e", "y", ["x"]).collect()
    assert sorted(a, key=str) == sorted(b, key=str)
    by_entity = {}
    for e, y, x in sorted(rows):
        by_entity.setdefault(e, []).append((y, x))
    expected = {}
    for e, series in by_entity.items():
        for (y, x), prev in zip(series, [None] + series[:-1]):
            p = None if prev is None else prev[1]
            expected[(e, y)] = None if x is None or p is None else (0.0 if p == 0 else (x - p) / p)
    got = {(r.e, r.y): r.x_growth for r in a}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert (got[k] is None and v is None) or math.isclose(got[k], v)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from("ABC"), st.one_of(st.none(), st.floats(0, 100))), max_size=20))
def test_shares_sum_to_one(spark, rows):
    df = spark.createDataFrame([(g, f"c{i}", v) for i, (g, v) in enumerate(rows)], "g string, c string, v double")
    out = normalized_share(df, ["g"], "v", "s").collect()
    for g in {r.g for r in out}:
        group = [r for r in out if r.g == g]
        total = sum(r.v for r in group if r.v is not None)
        if total > 0:
            assert math.isclose(sum(r.s for r in group if r.s is not None), 1.0, rel_tol=1e-9)
        else:
            assert all(r.s is None for r in group)


@SETTINGS
@given(rows=st.lists(st.tuples(st.floats(-5, 5), st.floats(-5, 5), st.floats(-5, 5)), min_size=3, max_size=15))
def test_correlation_matrix_is_symmetric_and_bounded(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c double")
    m = {(r["index"], r.variable): r.value for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(m) == 6
    for (x, y), v in m.items():
        assert m[(y, x)] == v
        assert v is None or -1.0 - 1e-9 <= v <= 1.0 + 1e-9
