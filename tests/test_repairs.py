"""Version choice of the population fact, stored tables across sessions, and exact regressors."""

import datetime as dt

import numpy as np
import pytest

from regiopanel import storage
from regiopanel.operators import regression


def test_stored_tables_do_not_lie_in_the_session_folder(spark):
    root = storage.stable_root(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert storage.storage_root(spark) != root


@pytest.mark.parametrize("label", [lambda x: 2 * x[0] + 1, lambda x: 3.0])
def test_ridge_is_the_closed_form_with_a_constant_column(spark, label):
    draw = np.random.default_rng(3)
    x = np.column_stack([draw.normal(size=30), np.ones(30)])
    y = np.array([label(r) for r in x])
    train = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, y double")
    beta = np.linalg.solve(x.T @ x + np.eye(2), x.T @ y)
    got = regression.fit_kernel_ridge(train, ["a", "b"], "y").transform(train).toPandas()
    assert np.allclose(got.prediction, x @ beta)


def test_labels_inside_the_tube_give_a_flat_fit(spark):
    draw = np.random.default_rng(4)
    train = spark.createDataFrame([(float(a), 0.05 * float(np.sign(a))) for a in draw.normal(size=3000)], "a double, y double")
    got = regression.fit_svr(train, ["a"], "y").transform(train).toPandas()
    assert got.prediction.std() < 1e-9 and (got.prediction - got.y).abs().max() <= 0.1
