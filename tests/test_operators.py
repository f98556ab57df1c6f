"""Operators on small hand-built rows, including nulls, ties, zeros and repeats."""

import pytest
from pyspark.sql import functions as F
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from regiopanel.functions.expressions import strict_cast
from regiopanel.operators.columns import all_null_columns, drop_all_null_columns
from regiopanel.operators.panel import filter_latest_period, growth_all_columns, lag_growth, top_k, top_k_per_group
from regiopanel.operators.reshape import normalized_share, ratio_to_column
from regiopanel.operators.stats import correlation_matrix, grouped_quantiles, target_correlation
from regiopanel.operators.versions import latest_version, upsert_by_key
from regiopanel.sources.tables import read_staged

FAILURES = (Py4JJavaError, PySparkException)


def test_strict_cast_allows_spaces_and_fails_on_text(spark):
    df = spark.createDataFrame([("12  ",), (None,)], "v string")
    assert [r.v for r in df.select(strict_cast("v", "bigint", "v").alias("v")).collect()] == [12, None]
    bad = spark.createDataFrame([("abc",)], "v string")
    with pytest.raises(FAILURES):
        bad.select(strict_cast("v", "bigint", "v")).collect()


def test_lag_growth_orders_by_period_not_arrival(spark):
    df = spark.createDataFrame([("A", 2001, 110), ("A", 2002, 99), ("A", 2000, 100)], "e string, y int, x bigint")
    out = lag_growth(df, "e", "y", "x", 1, "prev", "abs", "rel", scale=100.0).orderBy("y").collect()
    assert [r.prev for r in out] == [None, 100, 110]
    assert out[0].rel is None and out[1].rel == pytest.approx(10.0) and out[2].rel == pytest.approx(-10.0)


def test_lag_growth_keeps_namesakes_apart_and_counts_rows(spark):
    df = spark.createDataFrame([("A", 1996, 100), ("A", 2000, 120), ("B", 1996, 50), ("B", 2000, 0), ("B", 2003, 7)],
                               "e string, y int, x bigint")
    out = {(r.e, r.y): r for r in lag_growth(df, "e", "y", "x", 1, "p", "a", "r").collect()}
    assert out[("A", 2000)].r == pytest.approx(0.2)
    assert out[("B", 2003)].r is None and out[("B", 2003)].a == 7


def test_zero_safe_growth(spark):
    df = spark.createDataFrame([("A", 1, 0), ("A", 2, 0), ("A", 3, 5), ("A", 4, None)], "e string, y int, x bigint")
    out = [r.x_growth for r in growth_all_columns(df, "e", "y", ["x"]).orderBy("y").collect()]
    assert out == [None, 0.0, 0.0, None]


def test_latest_period_is_global(spark):
    df = spark.createDataFrame([("A", 2000, 1), ("B", 2001, None), ("A", 2001, 3)], "e string, y int, x bigint")
    assert sorted(r.e for r in filter_latest_period(df, "y").collect()) == ["A", "B"]


def test_top_k_ties_by_key_and_nulls_last(spark):
    df = spark.createDataFrame([("b", 0.5), ("a", 0.5), ("c", None), ("d", 0.1)], "k string, g double")
    out = top_k(df, [F.col("g").desc_nulls_last(), F.col("k")], 3).orderBy("rank").collect()
    assert [(r.rank, r.k) for r in out] == [(1, "a"), (2, "b"), (3, "d")]


def test_top_k_per_group(spark):
    rows = [(y, f"k{i}", float(i)) for y in (1, 2) for i in range(8)]
    df = spark.createDataFrame(rows, "y int, k string, g double")
    out = top_k_per_group(df, "y", [F.col("g").desc(), F.col("k")], 3).collect()
    assert sorted((r.y, r.rank, r.k) for r in out) == [(y, i + 1, f"k{7 - i}") for y in (1, 2) for i in range(3)]


def test_shares_and_zero_totals(spark):
    df = spark.createDataFrame([("A", 10, 4, 6), ("B", 0, 0, 0), ("C", None, 1, 1)], "e string, t bigint, a bigint, b bigint")
    out = {r.e: r for r in ratio_to_column(df, ["a", "b"], "t", keep=["e"]).collect()}
    assert out["A"].a_relative == pytest.approx(0.4) and out["B"].a_relative is None and out["C"].b_relative is None
    long = spark.createDataFrame([("A", "x", 2.0), ("A", "y", 6.0), ("A", "z", None), ("B", "x", 0.0)],
                                 "e string, c string, v double")
    shares = {(r.e, r.c): r.s for r in normalized_share(long, ["e"], "v", "s").collect()}
    assert shares[("A", "x")] == pytest.approx(0.25) and shares[("A", "z")] is None and shares[("B", "x")] is None


def test_correlations_undefined_is_null(spark):
    rows = [(float(y), 2.0 * y, -1.0 * y, 3.0) for y in range(10)]
    df = spark.createDataFrame(rows, "y double, a double, b double, c double")
    got = {r.variable: r.value for r in target_correlation(df, "y", ["a", "b", "c"]).collect()}
    assert got["a"] == pytest.approx(1.0) and got["b"] == pytest.approx(-1.0) and got["c"] is None
    matrix = {(r["index"], r.variable): r.value for r in correlation_matrix(df, ["y", "a", "c"]).collect()}
    assert len(matrix) == 6 and matrix[("y", "a")] == matrix[("a", "y")] and matrix[("y", "c")] is None


def test_quantiles_within_rank_error(spark):
    values = [float(v) for v in range(1, 1001)]
    df = spark.createDataFrame([(1, v) for v in values] + [(1, None)], "g int, v double")
    r = grouped_quantiles(df, ["g"], "v", {"q10": 0.1, "q90": 0.9}).collect()[0]
    assert r.n == 1000 and abs(r.q10 - 100) <= 11 and abs(r.q90 - 900) <= 11


def test_all_null_columns(spark):
    df = spark.createDataFrame([(1, None, None), (2, None, 3)], "a int, b int, c int")
    assert [r.column_name for r in all_null_columns(df, ["a", "b", "c"]).collect()] == ["b"]
    assert drop_all_null_columns(df).columns == ["a", "c"]
    empty = spark.createDataFrame([], "a int, b int")
    assert all_null_columns(empty, ["a", "b"]).count() == 0 and drop_all_null_columns(empty).columns == ["a", "b"]


def test_latest_version_is_order_independent(spark):
    rows = [("1", "p1", 1, "x"), ("1", "p2", 1, "y"), ("1", "p0", 2, "z"), ("2", "p1", 1, "w"), ("2", "p1", 1, "w")]
    for parts in (1, 8):
        df = spark.createDataFrame(rows, "id string, f string, t int, v string").repartition(parts)
        got = {r.id: r.v for r in latest_version(df, ["id"], ["t", "f"]).collect()}
        assert got == {"1": "z", "2": "w"}


def test_upsert_replaces_all_columns_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    updates = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    once = upsert_by_key(target, updates, ["k"])
    twice = upsert_by_key(once, updates, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted([(1, "a"), (2, None), (3, "c")])
    assert sorted(upsert_by_key(target, updates.limit(0), ["k"]).collect()) == sorted(target.collect())
    with pytest.raises(ValueError):
        upsert_by_key(target, spark.createDataFrame([(4, "x"), (4, "y")], "k int, v string"), ["k"])


def test_staged_reader_is_recursive_and_skips_other_files(spark, scratch_dir):
    spark.createDataFrame([("1", 5)], "id string, n int").write.parquet(f"{scratch_dir}/nested/deeper")
    with open(f"{scratch_dir}/notes.txt", "w") as fh:
        fh.write("not a page file")
    got = read_staged(spark, scratch_dir).collect()
    assert [(r.id, r.n) for r in got] == [("1", "5")]


def test_select_by_pattern_and_fill_zero(spark):
    from regiopanel.operators.columns import fill_null_zero, select_by_pattern

    df = spark.createDataFrame([("A", 2000, None, 1.5, 3)], "regio string, jaar int, a_growth double, b_growth double, x int")
    assert select_by_pattern(df, keep=["regio", "jaar"], suffix="_growth", drop=["b_growth"]).columns == ["regio", "jaar", "a_growth"]
    assert fill_null_zero(df, ["a_growth"]).collect()[0].a_growth == 0.0


def test_top_active_in_latest_year_edge_cases(spark):
    from regiopanel.plans.analyses import top_active_in_latest_year

    cols = ("regio_key string, regio string, jaar int, bevolking_1_januari bigint, previous_moment bigint, "
            "absolute_growth bigint, percentage_growth double")
    rows = [("A", "a", 2001, 10, 5, 5, 1.0), ("B", "b", 2001, None, 5, None, None), ("C", "c", 2001, 12, 10, 2, 0.2),
            ("D", "d", 2000, 50, 1, 49, 49.0), ("E", "e", 2001, 9, None, None, None)]
    out = top_active_in_latest_year(spark.createDataFrame(rows, cols), "percentage_growth", 5).collect()
    assert [(r.rank, r.regio_key) for r in sorted(out)] == [(1, "A"), (2, "C"), (3, "E")]
    only_inactive = [("A", "a", 2001, None, 5, None, None), ("D", "d", 2000, 50, 1, 49, 49.0)]
    assert top_active_in_latest_year(spark.createDataFrame(only_inactive, cols), "percentage_growth", 5).count() == 0


def test_only_rows_of_repeated_keys_are_compared(spark):
    from regiopanel.operators.versions import latest_of_few, once_and_again

    rows = [(str(i), 1) for i in range(3000)] + [(" 7", 5), ("7", 3), ("x", 1), ("x", 2), (None, 1), (None, 4)] + [("50", t) for t in range(2, 12)]
    df = spark.createDataFrame(rows, "id string, t int")
    once, again = once_and_again(df, "id")
    certain, others = [r.id for r in once.collect()], [r.id for r in again.collect()]
    assert sorted(map(str, certain + others)) == sorted(str(r[0]) for r in rows)
    assert not {"7", " 7", "x", "50", None} & set(certain) and len(certain) > 2700
    newest: dict = {}
    for key, t in rows:
        newest[key] = max(t, newest.get(key, 0))
    assert {r.id: r.t for r in latest_of_few(df, "id", ["t"]).collect()} == newest
