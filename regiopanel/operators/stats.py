"""Statistics over DataFrames: correlations and quantiles.

All statistics are single-pass grouped aggregations built from Spark's mergeable
aggregates (covar_pop, stddev_pop, percentile_approx), so each task reduces its rows to
one buffer per group before the shuffle and only those buffers travel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.functions.expressions import pearson


def _stack(df: DataFrame, keep: Sequence[str], cells: Sequence[tuple[dict, str]]) -> DataFrame:
    """Turn one wide aggregate row into rows: each cell is (literal columns, value column)."""
    structs = [F.struct(*(F.lit(v).alias(k) for k, v in lits.items()), F.col(src).alias("value"))
               for lits, src in cells]
    return df.select(*keep, F.explode(F.array(*structs)).alias("_c")).select(*keep, "_c.*")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of distinct columns as (index, variable,
    value), pooled over all rows; null for a zero-variance column or under two rows.

    Spark ML computes the Gram matrix with one tree aggregation over the rows; only the
    p x p matrix (p = number of columns, independent of the row count) returns to the
    driver. The matrix is symmetric, so value(a, b) equals value(b, a) exactly."""
    import math

    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    cols = list(columns)
    spark = df.sparkSession
    vectors = VectorAssembler(inputCols=cols, outputCol="_v", handleInvalid="keep").transform(
        df.select(*cols)).select("_v")
    try:
        matrix = Correlation.corr(vectors, "_v").head()[0].toArray()
    except (Py4JJavaError, PySparkException):
        if df.limit(2).count() >= 2:
            raise
        matrix = None
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i != j:
                v = None if matrix is None else float(matrix[i][j])
                rows.append((a, b, None if v is None or math.isnan(v) else v))
    return spark.createDataFrame(rows, "index string, variable string, value double")


def target_correlation(df: DataFrame, target: str, columns: Sequence[str],
                       group: Sequence[str] = (), count: str | None = None) -> DataFrame:
    """Correlation of every listed column with `target` as (group..., [count,] variable,
    value), optionally per group; null where undefined."""
    aggs = [pearson(c, target).alias(f"_t{i}") for i, c in enumerate(columns)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    wide = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
    keep = [*group, *([count] if count else [])]
    return _stack(wide, keep, [({"variable": c}, f"_t{i}") for i, c in enumerate(columns)]).withColumn(
        "value", F.col("value").cast("double"))


def grouped_quantiles(df: DataFrame, group: Sequence[str], value: str, quantiles: dict[str, float],
                      accuracy: int = 10000, count: str = "n") -> DataFrame:
    """Per group: the exact count of non-null values and approximate quantiles (each within
    rank error 1/accuracy of the exact one) from a mergeable sketch."""
    probs = list(quantiles.values())
    approx = F.percentile_approx(value, probs, accuracy)
    out = (df.where(F.col(value).isNotNull()).groupBy(*group)
           .agg(F.count(F.lit(1)).alias(count), approx.alias("_q")))
    return out.select(*group, count, *(F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)))
