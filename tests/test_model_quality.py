"""Errors of the growth models on rows they were not trained on, against values worked out by hand."""

import numpy as np
import pytest

from regiopanel.operators import regression
from regiopanel.operators.panel import growth_all_columns
from regiopanel.plans import modelling
from regiopanel.schemas import MODEL_FEATURES, MODEL_NAMES

COLUMNS = "regio_key string, jaar int, " + ", ".join(f"{f} double" for f in MODEL_FEATURES) + ", label double"


def matrix(spark, years, regions=12, later=1.0):
    """A made-up feature matrix; the labels of its last year are multiplied by `later`."""
    draw = np.random.default_rng(8)
    rows = []
    for year in years:
        x = draw.uniform(-0.5, 0.5, size=(regions, len(MODEL_FEATURES)))
        y = x @ np.linspace(0.1, 0.7, len(MODEL_FEATURES)) + draw.normal(scale=0.01, size=regions)
        rows += [(f"GM{i:04d}", year, *map(float, r), float(v * (later if year == years[-1] else 1))) for i, (r, v) in enumerate(zip(x, y))]
    return rows, spark.createDataFrame(rows, COLUMNS)


def test_backtest_learns_from_earlier_years_only(spark):
    rows, features = matrix(spark, [2010, 2012, 2015])
    got = {(r.jaar, r.model_name): r for r in modelling.growth_backtest(features).collect()}
    assert set(got) == {(y, n) for y in (2012, 2015) for n in MODEL_NAMES}
    for year in (2012, 2015):
        past, then = (np.array([r[2:] for r in rows if test(r[1])]) for test in (lambda y: y < year, lambda y: y == year))
        x, y = past[:, :-1], past[:, -1]
        beta = np.linalg.solve(x.T @ x + np.eye(x.shape[1]), x.T @ y)
        mse = np.mean((then[:, -1] - then[:, :-1] @ beta) ** 2)
        ridge = got[year, "KernelRidgeRegression"]
        assert (ridge.n_train, ridge.n_test) == (len(past), len(then))
        assert ridge.mse == pytest.approx(mse) and ridge.r2 == pytest.approx(1 - mse / np.var(then[:, -1]))


def test_backtest_of_one_year_is_empty(spark):
    assert modelling.growth_backtest(matrix(spark, [2010])[1]).collect() == []


def test_errors_and_the_best_model(spark):
    rows = [("SVM", 1.0, 1.0), ("SVM", 3.0, 2.0), ("LinearRegression", 1.0, 2.0), ("LinearRegression", 3.0, 3.0),
            ("DecisionTreeRegressor", 2.0, 2.0), ("DecisionTreeRegressor", 2.0, 2.0)]
    predicted = spark.createDataFrame(rows, "model_name string, actual double, prediction double")
    errors = modelling.prediction_errors(predicted, ["model_name"])
    got = {r.model_name: (r.n_test, r.mse, r.r2) for r in errors.collect()}
    assert got == {"SVM": (2, 0.5, 0.5), "LinearRegression": (2, 0.5, 0.5), "DecisionTreeRegressor": (2, 0.0, None)}
    first = min(("SVM", "LinearRegression"), key=list(MODEL_NAMES).index)  # equal R^2: the earlier name
    assert modelling.best_model(errors).collect() == [(first, 0.5)]


def test_one_outlier_does_not_carry_the_support_vector_fit_away(spark):
    x = np.linspace(-1, 1, 40)
    rows = [(float(a), 5.0 if i == 20 else 0.01 * (-1) ** i) for i, a in enumerate(x)]
    train = spark.createDataFrame(rows, "a double, y double")
    got = regression.fit_svr(train, ["a"], "y").transform(train).toPandas()
    assert np.median(np.abs(got.prediction - got.y)) < 0.13


def test_growth_since_the_previous_row(spark):
    rows = [("A", 2003, 6.0, 0.0), ("A", 2000, 4.0, 0.0), ("A", 2006, None, 3.0), ("B", 2003, 9.0, 9.0)]
    df = spark.createDataFrame(rows, "region string, year int, x double, z double")
    got = {(r.region, r.year): (r.x_previous_moment, r.x_growth, r.z_growth)
           for r in growth_all_columns(df, "region", "year", ["x", "z"], keep_previous=True).collect()}
    assert got == {("A", 2000): (None, None, None), ("A", 2003): (4.0, 0.5, 0.0), ("A", 2006): (6.0, None, 0.0), ("B", 2003): (None, None, None)}
