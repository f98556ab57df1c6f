"""Growth models: predict a municipality's population growth from the growth of seven
land-use categories.

The feature matrix comes from the growth feature table; a deterministic md5-based holdout
split tags each (regio_key, jaar) once, so training and evaluation share one split
whatever the partitioning. Four regressors are fitted on the training rows, saved by
name, and used to score the holdout, what-if scenarios and the whole matrix.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiopanel import storage
from regiopanel.operators import regression, trees
from regiopanel.plans import analyses
from regiopanel.plans.tables import PanelTables
from regiopanel.schemas import MODEL_FEATURE_AREAS, MODEL_FEATURES, MODEL_LABEL, MODEL_NAMES

TEST_FRACTION = 0.2
SPLIT_SEED = "42"

FITTERS: dict[str, Callable[..., PipelineModel]] = {
    "LinearRegression": regression.fit_linear_regression,
    "SVM": regression.fit_svr,
    "DecisionTreeRegressor": trees.fit_tree,
    "KernelRidgeRegression": regression.fit_kernel_ridge,
}


def model_feature_matrix(t: PanelTables) -> DataFrame:
    """The seven growth features, in model order, and population growth as `label`."""
    ft = analyses.growth_feature_table(t)
    return ft.select("regio_key", "jaar", *MODEL_FEATURES, F.col(MODEL_LABEL).alias("label"))


def holdout_split(matrix: DataFrame, seed: str = SPLIT_SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Adds `is_test`: the first 8 hex digits of md5('seed:regio_key:jaar'), read as an
    unsigned integer, below test_fraction * 2^32. Depends only on the row's key."""
    text = F.concat_ws(":", F.lit(seed), F.col("regio_key"), F.col("jaar").cast("string"))
    bucket = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return matrix.withColumn("is_test", bucket.cast("double") < F.lit(test_fraction * 2.0 ** 32))


class GrowthModels:
    """The split feature matrix and the regressors fitted on its training rows."""

    def __init__(self, t: PanelTables, seed: str = SPLIT_SEED):
        # Written once to the shared checkpoint folder: every fit and score reads it, a lost
        # executor does not lose it, and no cached copy outlives the job.
        storage.storage_root(t.spark)
        self.split = holdout_split(model_feature_matrix(t), seed).checkpoint(eager=True)
        self.train = self.split.where(~F.col("is_test"))
        self.test = self.split.where(F.col("is_test"))
        self._models: dict[str, PipelineModel] = {}

    def model(self, name: str) -> PipelineModel:
        if name not in self._models:
            self._models[name] = FITTERS[name](self.train, MODEL_FEATURES, "label")
        return self._models[name]

    def models(self, names: Sequence[str] = MODEL_NAMES) -> dict[str, PipelineModel]:
        return {n: self.model(n) for n in names}


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str], prediction: str = "prediction") -> DataFrame:
    """Model output for `rows` as `prediction`, with the `keep` columns."""
    out = model.transform(rows)
    return out.select(*keep, F.col("prediction").cast("double").alias(prediction))


def holdout_predictions(gm: GrowthModels, name: str) -> DataFrame:
    """(regio_key, jaar, actual, prediction) for every holdout row."""
    out = score(gm.model(name), gm.test, ["regio_key", "jaar", "label"])
    return out.select("regio_key", "jaar", F.col("label").alias("actual"), "prediction")


def regression_metrics(gm: GrowthModels, names: Sequence[str] = MODEL_NAMES) -> DataFrame:
    """Holdout MSE and R^2 per model; R^2 is null when the actual values do not vary."""
    parts = [holdout_predictions(gm, n).withColumn("model_name", F.lit(n)) for n in names]
    return prediction_errors(reduce(DataFrame.unionByName, parts), ["model_name"])


def prediction_errors(predicted: DataFrame, group: Sequence[str]) -> DataFrame:
    """Rows, mean squared error and R^2 of `prediction` against `actual` per group."""
    err = F.col("actual") - F.col("prediction")
    mse = F.avg(err * err)
    var = F.var_pop("actual")
    return (predicted.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("n_test"), mse.alias("mse"),
                 F.when(var > 0, F.lit(1.0) - mse / var).alias("r2")))


def best_model(metrics: DataFrame) -> DataFrame:
    """The model with the greatest R^2; null ranks last; ties go to the earlier name."""
    position = F.array_position(F.array(*(F.lit(n) for n in MODEL_NAMES)), F.col("model_name"))
    return metrics.orderBy(F.col("r2").desc_nulls_last(), position).limit(1).select("model_name", "r2")


def prediction_comparison(gm: GrowthModels) -> DataFrame:
    """Holdout rows with the actual growth and every model's prediction side by side."""
    out = gm.test.select("regio_key", F.col("jaar").alias("year"), F.col("label").alias("actual"), *MODEL_FEATURES)
    for name in MODEL_NAMES:
        out = score(gm.model(name), out, [*out.columns], prediction=name)
    return out.select("regio_key", "year", "actual", *MODEL_NAMES)


def growth_backtest(features: DataFrame) -> DataFrame:
    """How well each model predicts a year of the feature matrix when trained on the earlier
    years alone.

    One round per year, so the number of fits follows the number of periods, not of rows. A year's errors,
    one row per model, are worked out before the next one's models are fitted, so only one set of
    models is held at a time."""
    matrix = analyses.shared(features)
    sizes = matrix.groupBy("jaar").count().orderBy("jaar").collect()
    errors, n_train = [], 0
    for year, size in sizes:
        if n_train:
            past, then = matrix.where(F.col("jaar") < year), matrix.where(F.col("jaar") == year)
            out = then.withColumnRenamed("label", "actual")
            for name in MODEL_NAMES:
                out = score(FITTERS[name](past, MODEL_FEATURES, "label"), out, out.columns, prediction=f"_p_{name}")
            answers = F.array(*(F.struct(F.lit(n).alias("model_name"), F.col(f"_p_{n}").alias("prediction")) for n in MODEL_NAMES))
            predicted = out.select("jaar", "actual", F.lit(n_train).cast("bigint").alias("n_train"), F.inline(answers))
            errors += prediction_errors(predicted, ["jaar", "model_name", "n_train"]).collect()
        n_train += size
    return matrix.sparkSession.createDataFrame(errors, "jaar int, model_name string, n_train bigint, n_test bigint, mse double, r2 double")


def growths_in_range() -> Column:
    """Whether a request's seven growth values are all given and within [-1, 1]."""
    return reduce(Column.__and__, (F.coalesce(F.col(a).between(-1.0, 1.0), F.lit(False)) for a in MODEL_FEATURE_AREAS))


def scenario_inputs(requests: DataFrame) -> DataFrame:
    """What-if requests as model inputs: the seven assumed growth fractions bound to the
    model features by name, and `valid`, false when the model is unknown or a value is
    null or outside [-1, 1]. Invalid values are replaced by 0 so every row can be
    scored; their predictions are masked afterwards."""
    valid = F.col("model_name").isin(list(MODEL_NAMES)) & growths_in_range()
    return requests.select("request_id", "model_name", F.coalesce(valid, F.lit(False)).alias("valid"),
                           *(F.coalesce(F.col(a).cast("double"), F.lit(0.0)).alias(f)
                             for a, f in zip(MODEL_FEATURE_AREAS, MODEL_FEATURES)))


def score_requests(models: dict[str, PipelineModel], inputs: DataFrame) -> DataFrame:
    """Every model scores every input row in one chained plan (no union of branches, so it
    serves batch and streaming input alike); each row then takes the prediction of the
    model it names, as a number and as a percentage with two decimals."""
    out = inputs
    for name in MODEL_NAMES:
        out = score(models[name], out, out.columns, prediction=f"_p_{name}")
    chosen = F.lit(None).cast("double")
    for name in MODEL_NAMES:
        chosen = F.when(F.col("model_name") == name, F.col(f"_p_{name}")).otherwise(chosen)
    prediction = F.when(F.col("valid"), chosen)
    pct = F.format_string("%.2f%%", F.col("prediction") * 100.0)
    return (out.select("request_id", "model_name", "valid", prediction.alias("prediction"))
            .withColumn("prediction_pct", F.when(F.col("prediction").isNotNull(), pct)))


def score_scenarios(gm: GrowthModels, requests: DataFrame) -> DataFrame:
    """Predicted growth for each distinct what-if request under its named model; copies
    of a request are identical rows and count once."""
    return score_requests(gm.models(), scenario_inputs(requests.dropDuplicates(["request_id"])))


def batch_growth_predictions(gm: GrowthModels) -> DataFrame:
    """Every row of the feature matrix scored by the best model on the holdout."""
    name = best_model(regression_metrics(gm)).head().model_name
    out = score(gm.model(name), gm.split, ["regio_key", "jaar", "is_test", "label"])
    return out.select("regio_key", "jaar", F.lit(name).alias("model_name"), "is_test",
                      F.col("label").alias("actual"), "prediction")


def train_and_reload(gm: GrowthModels, model_dir: str) -> DataFrame:
    """Fit each model, save it under its name, load it back by name and check that the
    reloaded model predicts every holdout row exactly as before saving."""
    spark = gm.split.sparkSession
    counts = gm.split.agg(F.count(F.when(~F.col("is_test"), 1)).alias("n_train"),
                          F.count(F.when(F.col("is_test"), 1)).alias("n_test")).head()
    rows = []
    for name in MODEL_NAMES:
        model = gm.model(name)
        path = f"{model_dir}/{name}"
        model.write().save(path)
        reloaded = load_models(model_dir, [name])[name]
        before = score(model, gm.test, ["regio_key", "jaar"], "p0")
        after = score(reloaded, gm.test, ["regio_key", "jaar"], "p1")
        joined = before.join(after, ["regio_key", "jaar"], "full")
        mismatches = joined.where(~F.col("p0").eqNullSafe(F.col("p1"))).limit(1).count()
        rows.append((name, int(counts.n_train), int(counts.n_test), mismatches == 0))
    return spark.createDataFrame(rows, "model_name string, n_train bigint, n_test bigint, reload_equal boolean")


def load_models(model_dir: str, names: Sequence[str] = MODEL_NAMES) -> dict[str, PipelineModel]:
    """Saved models by name."""
    return {n: PipelineModel.load(f"{model_dir}/{n}") for n in names}


def save_models(models: dict[str, PipelineModel], spark: SparkSession, root: str, training: str = "") -> None:
    """Save each model under its name. The set becomes the current one once it is complete;
    `training` says what it was trained on."""
    folder = f"{root}/{uuid.uuid4().hex[:12]}"
    for name, model in models.items():
        model.write().save(f"{folder}/{name}")
    storage.write_table(spark.createDataFrame([(folder, training)], "folder string, training string"), f"{root}/current")


def saved_models(spark: SparkSession, root: str) -> dict[str, PipelineModel] | None:
    """The models saved last under `root`, by any session, or None."""
    current = storage.read_table(spark, f"{root}/current")
    return None if current is None else load_models(current.head().folder)


def fingerprint(rows: DataFrame) -> tuple[int, str]:
    """The number of `rows`, and a text that changes with any value in them but not with their order."""
    n, total = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).head()
    return n, f"{n} rows, {total}"


def retrain_models(split: DataFrame, root: str) -> tuple[int, bool]:
    """Fit all models on the training rows of `split` and save them under their names in place of the
    earlier ones, unless those were trained on the same rows. Returns the number of training rows
    and whether models were fitted; without training rows nothing is saved."""
    spark = split.sparkSession
    train = split.where(~F.col("is_test"))
    n, mark = fingerprint(train.select("regio_key", "jaar", *MODEL_FEATURES, "label"))
    current = storage.read_table(spark, f"{root}/current")
    if not n or current is not None and "training" in current.columns and current.head().training == mark:
        return n, False
    save_models({name: FITTERS[name](train, MODEL_FEATURES, "label") for name in MODEL_NAMES}, spark, root, mark)
    return n, True


def retraining_report(split: DataFrame, root: str) -> DataFrame:
    """What a new period is worth: the models trained without the last one, then retrained with it.
    One row per model with its training rows and its errors, before and after, on the same test rows."""
    spark = split.sparkSession
    test = split.where("is_test")
    last, n_test = split.agg(F.max("jaar"), F.count(F.when(F.col("is_test"), 1))).head()
    found: list[tuple[int, dict]] = []
    for rows in (split.where(F.col("jaar") < last), split):
        n, _ = retrain_models(rows, root)
        errors = {}
        if n:
            parts = [score(m, test, ["label"]).select(F.lit(name).alias("model_name"), F.col("label").alias("actual"), "prediction") for name, m in saved_models(spark, root).items()]
            errors = {r.model_name: (r.mse, r.r2) for r in prediction_errors(reduce(DataFrame.unionByName, parts), ["model_name"]).collect()}
        found.append((n, errors))
    (n0, before), (n1, after) = found
    none = (None, None)
    rows = [(name, n0, n1, n_test, before.get(name, none)[0], after.get(name, none)[0], before.get(name, none)[1], after.get(name, none)[1]) for name in MODEL_NAMES]
    return spark.createDataFrame(rows, "model_name string, n_train_before bigint, n_train_after bigint, n_test bigint, mse_before double, mse_after double, r2_before double, r2_after double")


def score_with_every_model(models: dict[str, PipelineModel], requests: DataFrame) -> DataFrame:
    """The prediction of every model for each distinct request whose growth values are all in
    range, and whether the request asked for that model."""
    out = scenario_inputs(requests.where(growths_in_range()).dropDuplicates(["request_id"]))
    for name in models:
        out = score(models[name], out, out.columns, prediction=f"_p_{name}")
    answers = F.array(*(F.struct(F.lit(n).alias("model_name"), F.col(f"_p_{n}").alias("prediction")) for n in models))
    return (out.select("request_id", F.col("model_name").alias("asked"), F.explode(answers).alias("answer"))
            .select("request_id", "answer.model_name", F.coalesce(F.col("asked") == F.col("answer.model_name"), F.lit(False)).alias("requested"),
                    "answer.prediction"))
