"""Regressors as Spark ML pipelines over scalar feature columns.

Every fitted model is a `PipelineModel` whose first stage assembles the feature columns,
so models are saved and loaded by Spark ML persistence and score any frame that has
columns of those names, in any order.

* Ordinary least squares uses Spark's normal-equation solver; linear-kernel ridge sums its own
  p x p normal equations in one aggregation. Both are solved on the driver.
* Epsilon-insensitive RBF-kernel regression maps rows to random Fourier features (Rahimi
  and Recht, 2007) and minimises 1/2 |beta|^2 + C * sum(max(0, |y - f(x)| - epsilon)) by
  Newton steps; each is one Arrow-batched pass that sums per-task gradients and Hessians. The
  fitted model scores with SQL expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext, keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = "_features"
#: Sums of tasks are added up in so many groups before the total.
SUM_GROUPS = 64


def _assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES, handleInvalid="error")


def fit_linear_regression(train: DataFrame, features: Sequence[str], label: str,
                          prediction: str = "prediction") -> PipelineModel:
    """Ordinary least squares with an intercept, no penalty, unscaled features."""
    lr = LinearRegression(featuresCol=FEATURES, labelCol=label, predictionCol=prediction, solver="normal",
                          regParam=0.0, fitIntercept=True, standardization=False)
    return Pipeline(stages=[_assembler(features), lr]).fit(train)


def fit_kernel_ridge(train: DataFrame, features: Sequence[str], label: str, alpha: float = 1.0,
                     prediction: str = "prediction") -> PipelineModel:
    """Linear-kernel ridge without intercept: beta = (X'X + alpha I)^-1 X'y.

    One aggregation sums X'X and X'y; the system has one row per feature and is solved on the
    driver. Constant features and labels need no special case."""
    x = [F.col(c).cast("double") for c in features]
    p = len(x)
    pairs = [(i, j) for i in range(p) for j in range(i + 1)]
    sums = train.agg(*(F.sum(x[i] * x[j]) for i, j in pairs), *(F.sum(v * F.col(label)) for v in x)).head()
    values = [v or 0.0 for v in sums]
    gram = alpha * np.eye(p)
    for (i, j), v in zip(pairs, values):
        gram[i, j] += v
        gram[j, i] = gram[i, j]
    beta = np.linalg.solve(gram, np.array(values[len(pairs):]))
    model = LinearFormModel(inputCols=list(features), predictionCol=prediction, coefficients=[float(b) for b in beta])
    return PipelineModel(stages=[model])


def rbf_scale_gamma(df: DataFrame, features: Sequence[str]) -> float:
    """gamma = 1 / (p * Var(X)), the variance taken over all entries of the feature matrix."""
    cols = list(features)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(cols):
        aggs += [F.sum(F.col(c)).alias(f"s{i}"), F.sum(F.col(c) * F.col(c)).alias(f"q{i}")]
    r = df.agg(*aggs).head()
    m = r.n * len(cols)
    if not m:
        return 1.0
    s = sum(r[f"s{i}"] or 0.0 for i in range(len(cols)))
    q = sum(r[f"q{i}"] or 0.0 for i in range(len(cols)))
    var = q / m - (s / m) ** 2
    return 1.0 / (len(cols) * var) if var > 0 else 1.0


class LinearFormModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """prediction = beta . x, scored with SQL expressions."""

    inputCols = Param(Params._dummy(), "inputCols", "feature columns", TypeConverters.toListString)
    predictionCol = Param(Params._dummy(), "predictionCol", "prediction column", TypeConverters.toString)
    coefficients = Param(Params._dummy(), "coefficients", "beta, one per feature", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, predictionCol="prediction", coefficients=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = zip(self.getOrDefault(self.inputCols), self.getOrDefault(self.coefficients))
        return dataset.withColumn(self.getOrDefault(self.predictionCol),
                                  sum((F.lit(b) * F.col(c).cast("double") for c, b in terms), F.lit(0.0)))


class FourierFeatureRegressionModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """prediction = intercept + sum_k beta_k * sqrt(2/D) * cos(b_k + W_k . x): a linear model
    on random Fourier features, scored with SQL expressions."""

    inputCols = Param(Params._dummy(), "inputCols", "feature columns", TypeConverters.toListString)
    predictionCol = Param(Params._dummy(), "predictionCol", "prediction column", TypeConverters.toString)
    weights = Param(Params._dummy(), "weights", "projection W, row-major D x p", TypeConverters.toListFloat)
    offsets = Param(Params._dummy(), "offsets", "phase b, length D", TypeConverters.toListFloat)
    coefficients = Param(Params._dummy(), "coefficients", "beta, length D", TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "intercept", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, predictionCol="prediction", weights=None, offsets=None,
                 coefficients=None, intercept=0.0):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = [F.col(c).cast("double") for c in self.getOrDefault(self.inputCols)]
        d = len(self.getOrDefault(self.offsets))
        # Array constants and one loop over them: written out term by term, the expression takes
        # Spark longer to compile than to score a million rows.
        w, b, beta = (F.lit(np.array(self.getOrDefault(p))) for p in (self.weights, self.offsets, self.coefficients))

        def add(total: Column, k: Column) -> Column:
            angle = sum((w[k * len(cols) + j] * c for j, c in enumerate(cols)), b[k])
            return total + beta[k] * math.sqrt(2.0 / d) * F.cos(angle)

        out = F.aggregate(F.sequence(F.lit(0), F.lit(d - 1)), F.lit(float(self.getOrDefault(self.intercept))), add)
        return dataset.withColumn(self.getOrDefault(self.predictionCol), out)


def _tube_loss(rows: DataFrame, features: Sequence[str], w: np.ndarray, b: np.ndarray, theta: np.ndarray,
               epsilon: float, width: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Sum, gradient and curvature over all rows of the loss outside the tube, rounded over `width`
    next to it: u^2 / (2 width) up to there and u - width / 2 beyond, with u = |y - f(x)| - epsilon.
    Rows beyond lie on a straight line; they count with the curvature 1 / u of the parabola that
    touches it there, which keeps steps short enough to succeed.

    Every task sums its rows with NumPy. Groups of tasks are added up before the total, so that
    no task reads the sums of all others."""
    cols = list(features)
    d = len(theta)
    scale = math.sqrt(2.0 / len(b))

    def partials(batches):
        value, gradient, curvature = 0.0, np.zeros(d), np.zeros((d, d))
        for pdf in batches:
            z = np.hstack([scale * np.cos(pdf[cols].to_numpy(dtype=float) @ w.T + b), np.ones((len(pdf), 1))])
            r = pdf["_y"].to_numpy(dtype=float) - z @ theta
            u = np.abs(r) - epsilon
            outside = u > 0
            z, r, u = z[outside], r[outside], u[outside]
            value += float(np.where(u < width, u * u / (2 * width), u - width / 2).sum())
            gradient -= z.T @ (np.sign(r) * np.minimum(u / width, 1.0))
            curvature += (z.T / np.maximum(u, width)) @ z
        yield pd.DataFrame({"_g": [TaskContext.get().partitionId() % SUM_GROUPS], "_v": [[value, *gradient, *curvature.ravel()]]})

    parts = rows.mapInPandas(partials, "_g int, _v array<double>").select("_g", array_to_vector("_v").alias("_v"))
    groups = parts.groupBy("_g").agg(Summarizer.sum(F.col("_v")).alias("_v"))
    total = groups.select(Summarizer.sum(F.col("_v")).alias("_v")).head()._v.toArray()
    return float(total[0]), total[1:d + 1], total[d + 1:].reshape(d, d)


def fit_svr(train: DataFrame, features: Sequence[str], label: str, c: float = 1.0, epsilon: float = 0.1,
            gamma: float | None = None, components: int = 100, tol: float = 1e-4,
            seed: int = 42, prediction: str = "prediction") -> PipelineModel:
    """Epsilon-insensitive regression with an RBF kernel, approximated by random Fourier
    features z(x): minimises 1/2 |beta|^2 + C * sum(max(0, |y - f(x)| - epsilon)) with
    f(x) = z(x) . beta + b0.

    The corner of the loss is rounded over a tenth of epsilon. Newton steps, halved until they
    lower the objective, end where a further one would gain less than `tol` of it. Rows inside
    the tube add nothing. A step is one distributed pass; only the (D+1)-square system reaches
    the driver."""
    cols = list(features)
    if gamma is None:
        gamma = rbf_scale_gamma(train, cols)
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(components, len(cols)))
    b = rng.uniform(0.0, 2.0 * math.pi, size=components)
    rows = train.select(*(F.col(x).cast("double").alias(x) for x in cols),
                        F.col(label).cast("double").alias("_y")).persist()
    penalty = np.append(np.ones(components), 0.0)
    held = np.diag(np.append(np.ones(components), 1e-9))  # the intercept, where no row is near the edge

    def objective(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        value, gradient, curvature = _tube_loss(rows, cols, w, b, at, epsilon, 0.1 * epsilon)
        return 0.5 * float(penalty @ at**2) + c * value, penalty * at + c * gradient, held + c * curvature

    try:
        theta = np.append(np.zeros(components), rows.agg(F.percentile_approx("_y", 0.5)).head()[0] or 0.0)
        value, gradient, curvature = objective(theta)
        while True:
            step = -np.linalg.solve(curvature, gradient)
            gain, share = -float(gradient @ step), 1.0
            if gain <= tol * value:
                break
            while (new := objective(theta + share * step))[0] > value - 1e-4 * share * gain and share > 1e-6:
                share /= 2
            if new[0] >= value:
                break
            theta, (value, gradient, curvature) = theta + share * step, new
    finally:
        rows.unpersist()
    model = FourierFeatureRegressionModel(
        inputCols=cols, predictionCol=prediction, weights=[float(v) for v in w.ravel()],
        offsets=[float(v) for v in b], coefficients=[float(v) for v in theta[:components]],
        intercept=float(theta[components]))
    return PipelineModel(stages=[model])
