"""Regressors against closed forms and behaviour checks, plus persistence."""

import numpy as np
import pytest

from regiopanel.operators import regression, trees
from regiopanel.plans.modelling import holdout_split, scenario_inputs, score_requests
from regiopanel.schemas import MODEL_FEATURE_AREAS, MODEL_FEATURES, MODEL_NAMES

FEATURES = ["x1", "x2", "x3"]


def frame(spark, x, y):
    return spark.createDataFrame([(*map(float, row), float(t)) for row, t in zip(x, y)], "x1 double, x2 double, x3 double, y double")


def predictions(model, df):
    return np.array([r.prediction for r in model.transform(df).select("prediction").collect()])


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(150, 3)) * [1.0, 0.5, 2.0]
    y = x @ [0.3, -1.2, 0.05] + 0.4 + rng.normal(scale=0.1, size=150)
    return x, y


def test_linear_regression_matches_least_squares(spark, data):
    x, y = data
    df = frame(spark, x, y)
    design = np.hstack([x, np.ones((len(x), 1))])
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose(predictions(regression.fit_linear_regression(df, FEATURES, "y"), df), design @ beta, atol=1e-9)


def test_kernel_ridge_matches_closed_form(spark, data):
    x, y = data
    df = frame(spark, x, y)
    beta = np.linalg.solve(x.T @ x + np.eye(3), x.T @ y)
    assert np.allclose(predictions(regression.fit_kernel_ridge(df, FEATURES, "y"), df), x @ beta, atol=1e-9)


def test_tree_fits_a_step(spark):
    x = np.array([[i, 0, 0] for i in range(40)])
    y = np.where(x[:, 0] < 17, 1.0, 5.0)
    df = frame(spark, x, y)
    assert np.allclose(predictions(trees.fit_tree(df, FEATURES, "y"), df), y)


def test_tree_reproduces_thousands_of_distinct_labels(spark, scratch_dir):
    rng = np.random.default_rng(5)
    x = np.round(rng.normal(size=(3000, 3)), 3)
    x[:, 0] = rng.permutation(3000) / 7
    df = frame(spark, x, x[:, 0] + rng.normal(size=3000))
    model = trees.fit_tree(df, FEATURES, "y")
    y = np.array([r.y for r in df.select("y").collect()])
    assert len(set(y)) == 3000 and np.allclose(predictions(model, df), y, atol=1e-12)
    model.write().overwrite().save(f"{scratch_dir}/tree")
    from pyspark.ml import PipelineModel
    assert (predictions(PipelineModel.load(f"{scratch_dir}/tree"), df) == predictions(model, df)).all()


def test_large_nodes_are_split_as_small_ones_are(spark):
    rng = np.random.default_rng(6)
    x = rng.integers(0, 12, size=(600, 3)).astype(float)
    y = np.round(x[:, 0] * 3 - x[:, 1] ** 2 + rng.normal(size=600), 2)
    df = frame(spark, x, y)
    one, many = (predictions(trees.fit_tree(df, FEATURES, "y", max_depth=5, task_rows=n), df) for n in (10_000, 150))
    assert np.allclose(one, many, atol=1e-9) and len(set(one)) > 20
    same = frame(spark, np.zeros((400, 3)), rng.normal(size=400))
    assert np.allclose(predictions(trees.fit_tree(same, FEATURES, "y", task_rows=150), same), np.mean([r.y for r in same.collect()]))


def test_svr_fits_a_smooth_curve_and_reloads(spark, scratch_dir):
    rng = np.random.default_rng(3)
    x = rng.uniform(-2, 2, size=(200, 3))
    y = np.sin(x[:, 0]) + 0.3 * x[:, 1] ** 2
    df = frame(spark, x, y)
    model = regression.fit_svr(df, FEATURES, "y")
    p = predictions(model, df)
    assert 1 - np.mean((p - y) ** 2) / np.var(y) > 0.8
    model.write().overwrite().save(f"{scratch_dir}/svr")
    from pyspark.ml import PipelineModel
    assert np.array_equal(predictions(PipelineModel.load(f"{scratch_dir}/svr"), df), p)


def test_split_is_independent_of_partitioning(spark):
    rows = [(f"GM{i:04d}", 2000 + i % 9, 0.0) for i in range(300)]
    one = holdout_split(spark.createDataFrame(rows, "regio_key string, jaar int, label double").repartition(1))
    many = holdout_split(spark.createDataFrame(rows, "regio_key string, jaar int, label double").repartition(8))
    assert sorted(one.collect()) == sorted(many.collect())
    share = one.where("is_test").count() / 300
    assert 0.1 < share < 0.3


def test_scenarios_bind_by_name_and_mask_invalid(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(-0.5, 0.5, size=(60, 7))
    y = x @ np.arange(1, 8) / 10
    cols = ", ".join(f"{f} double" for f in MODEL_FEATURES)
    train = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], f"{cols}, label double")
    models = {n: regression.fit_linear_regression(train, MODEL_FEATURES, "label") for n in MODEL_NAMES}
    values = [0.1, -0.2, 0.3, 0.0, 0.05, 0.2, -0.1]
    reordered = list(reversed(MODEL_FEATURE_AREAS))
    req = spark.createDataFrame(
        [(1, "SVM", *reversed(values)), (2, "Unknown", *reversed(values)), (3, "SVM", *([None] + list(reversed(values))[1:]))],
        "request_id long, model_name string, " + ", ".join(f"{a} double" for a in reordered))
    out = {r.request_id: r for r in score_requests(models, scenario_inputs(req)).collect()}
    assert out[1].prediction == pytest.approx(float(np.dot(values, np.arange(1, 8) / 10)), abs=1e-9)
    assert out[1].prediction_pct == f"{out[1].prediction * 100:.2f}%"
    assert not out[2].valid and out[2].prediction is None and out[3].prediction is None


def test_a_tree_is_one_small_array_and_survives_saving(spark, scratch_dir):
    from pyspark.ml import PipelineModel

    rng = np.random.default_rng(5)
    df = spark.createDataFrame([(*map(float, x), float(x.sum())) for x in rng.uniform(size=(300, len(FEATURES)))], ", ".join(f"{f} double" for f in FEATURES) + ", y double")
    model = trees.fit_tree(df, FEATURES, "y", task_rows=100)
    nodes = model.stages[0].nodes
    assert len(nodes) == 2 * 300 - 1 and nodes.nbytes == 28 * len(nodes)
    model.write().save(f"{scratch_dir}/tree")
    assert (PipelineModel.load(f"{scratch_dir}/tree").stages[0].nodes == nodes).all()
    assert all(r.y == r.prediction for r in model.transform(df).collect())
