"""Regression trees with exact splits, for training data of any size.

A node with more rows than one task should hold is split by Spark: the rows of each feature are sorted by
value over range partitions, sums up to every value are built from the sums of whole partitions
and those within one, and the split with the least squared error is chosen among all values. Once a node is
small enough, one task grows the rest of its branch; all such nodes are grown side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiopanel.storage import storage_root

#: One row per node of a branch; a leaf has no feature. Children are numbered within the branch.
BRANCH = "node long, place int, feature int, threshold double, left int, right int, value double"
#: One node of a finished tree.
NODE = np.dtype([("feature", np.int32), ("left", np.int32), ("right", np.int32), ("threshold", float), ("value", float)])


def _between(low: float, high: float) -> float:
    """A threshold that keeps `low` on its left and `high` on its right."""
    middle = low + (high - low) / 2
    return middle if middle < high else low


def grow(x: np.ndarray, y: np.ndarray, depth: int) -> list[tuple]:
    """The branch over rows x (by feature) and labels y, at most `depth` splits deep: feature, threshold,
    left, right and mean label of each node, the root first. Leaves are pure if the depth allows."""
    nodes: list[tuple] = [()]
    todo = [(0, np.arange(len(y)), depth)]
    while todo:
        place, rows, left = todo.pop()
        label = y[rows]
        mean = float(label.mean())
        nodes[place] = (None, None, None, None, mean)
        if not left or (label == label[0]).all():
            continue
        order = np.argsort(x[rows], axis=0, kind="stable")
        values = np.take_along_axis(x[rows], order, 0)
        before = np.cumsum((label - mean)[order], axis=0)[:-1]
        n = np.arange(1, len(rows))[:, None]
        score = np.where(values[1:] > values[:-1], before**2 / n + before**2 / (len(rows) - n), -1.0)
        at, feature = np.unravel_index(score.argmax(), score.shape)
        if score[at, feature] < 0:
            continue  # rows that differ in their labels alone
        threshold = _between(float(values[at, feature]), float(values[at + 1, feature]))
        low = x[rows, feature] <= threshold
        nodes[place] = (int(feature), threshold, len(nodes), len(nodes) + 1, mean)
        todo += [(len(nodes), rows[low], left - 1), (len(nodes) + 1, rows[~low], left - 1)]
        nodes += [(), ()]
    return nodes


def best_splits(rows: DataFrame, features: int) -> dict[int, tuple[int, float]]:
    """The feature and threshold with the least squared error for each `node` of `rows` (node, _x, _y),
    over all values. Nodes whose rows can't be told apart are left out."""
    values = rows.select("node", "_y", F.posexplode("_x").alias("feature", "value"))
    sums = values.groupBy("node", "feature", "value").agg(F.sum("_y").alias("s"), F.count("*").alias("n"))
    dealt = sums.repartitionByRange("node", "feature", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    whole = dealt.groupBy("node", "feature", "part").agg(F.sum("s").alias("ps"), F.sum("n").alias("pn"))
    series = Window.partitionBy("node", "feature")
    earlier = series.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = whole.select("node", "feature", "part", F.coalesce(F.sum("ps").over(earlier), F.lit(0.0)).alias("s0"), F.coalesce(F.sum("pn").over(earlier), F.lit(0)).alias("n0"),
                           F.sum("ps").over(series).alias("all_s"), F.sum("pn").over(series).alias("all_n"))
    inside = Window.partitionBy("node", "feature", "part").orderBy("value")
    upto = (dealt.select("node", "feature", "part", "value", F.sum("s").over(inside).alias("s1"), F.sum("n").over(inside).alias("n1"))
            .join(offsets, ["node", "feature", "part"]).withColumns({"s": F.col("s0") + F.col("s1"), "n": F.col("n0") + F.col("n1")}).where("n < all_n"))
    gain = F.col("s") * F.col("s") / F.col("n") + (F.col("all_s") - F.col("s")) * (F.col("all_s") - F.col("s")) / (F.col("all_n") - F.col("n"))
    best = upto.groupBy("node").agg(F.max_by(F.struct("feature", "value"), F.struct(gain, -F.col("feature"), -F.col("value"))).alias("b")).select("node", "b.*").checkpoint()
    above = (dealt.join(F.broadcast(best.withColumnRenamed("value", "low")), ["node", "feature"]).where("value > low")
             .groupBy("node", "feature", "low").agg(F.min("value").alias("high")))
    return {r.node: (r.feature, _between(r.low, r.high)) for r in above.collect()}


def fit_tree(train: DataFrame, features: Sequence[str], label: str, max_depth: int = 30, task_rows: int = 100_000, prediction: str = "prediction") -> PipelineModel:
    """A squared-error regression tree, grown until its leaves are pure or `max_depth` splits deep. Every
    split is the best of all features and values.

    Nodes of more than `task_rows` rows are split by Spark, a level at a time. The finished tree is one array
    on the driver, 28 bytes a node; `max_depth` bounds it."""
    storage_root(train.sparkSession)
    x = F.array(*(F.col(c).cast("double") for c in features))
    rows = train.select(F.lit(0).cast("long").alias("node"), x.alias("_x"), F.col(label).cast("double").alias("_y")).checkpoint()
    nodes, depths, parked = {0: None}, {0: 0}, []
    while True:
        sizes = rows.groupBy("node").agg(F.count("*").alias("n"), F.avg("_y").alias("mean"), (F.min("_y") == F.max("_y")).alias("pure"), F.min("_y").alias("y")).collect()
        large = [r.node for r in sizes if r.n > task_rows and not r.pure and depths[r.node] < max_depth]
        for r in sizes:
            nodes[r.node] = (None, None, None, None, r.y if r.pure else r.mean)
        if not large:
            break
        splits = best_splits(rows.where(F.col("node").isin(large)), len(features))
        if not splits:
            break
        table = []
        for node, (feature, threshold) in splits.items():
            left = len(nodes)
            nodes[node] = (feature, threshold, left, left + 1, nodes[node][4])
            nodes[left] = nodes[left + 1] = None
            depths[left] = depths[left + 1] = depths[node] + 1
            table.append((node, feature, threshold, left))
        moves = F.broadcast(train.sparkSession.createDataFrame(table, "node long, feature int, threshold double, left long"))
        parked.append(rows.join(moves, "node", "left_anti"))
        rows = rows.join(moves, "node").select((F.col("left") + (F.get("_x", F.col("feature")) > F.col("threshold")).cast("long")).alias("node"), "_x", "_y").checkpoint()
    if nodes[0] is None:
        raise ValueError("a tree needs at least one training row")
    for rest in parked:
        rows = rows.unionByName(rest)
    below = F.create_map(*(F.lit(v) for n, x in nodes.items() if x[0] is None for v in (n, max_depth - depths[n])))

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        branch = grow(np.stack(pdf["_x"]), pdf["_y"].to_numpy(), int(pdf["left"].iloc[0]))
        return pd.DataFrame([(pdf["node"].iloc[0], i, *b) for i, b in enumerate(branch)], columns=["node", "place", "feature", "threshold", "left", "right", "value"])

    small = rows.withColumn("left", below[F.col("node")]).where(F.col("left") > 0)
    too_large = [r.node for r in sizes if r.n > task_rows]  # pure, or rows that can't be told apart
    small = small.where(~F.col("node").isin(too_large)) if too_large else small
    branches = small.groupBy("node").applyInPandas(finish, BRANCH).toArrow().sort_by([("node", "ascending"), ("place", "ascending")])
    model = TreeModel(inputCols=list(features), predictionCol=prediction, depth=max_depth)
    model.nodes = _joined([nodes[i] for i in range(len(nodes))], branches)
    return PipelineModel(stages=[model])


def _joined(top: list[tuple], branches: pa.Table) -> np.ndarray:
    """All nodes of a tree: those of its `top`, then the ones below the roots of the branches. A leaf is
    its own child."""
    root, place, feature, left, right = (branches.column(c).fill_null(-1).to_numpy() for c in ("node", "place", "feature", "left", "right"))
    tree = np.zeros(len(top) + int((place > 0).sum()), NODE)
    own = np.arange(len(tree))
    for i, (split_on, threshold, low, high, value) in enumerate(top):
        tree[i] = (0, i, i, 0.0, value) if split_on is None else (split_on, low, high, threshold, value)
    below = len(top) + np.cumsum(place > 0)
    here = np.where(place > 0, below - 1, root)
    first = below - place  # where the branch's nodes below its root begin
    inner = feature >= 0
    tree["feature"][here] = np.maximum(feature, 0)
    tree["left"][here] = np.where(inner, first + left - 1, own[here])
    tree["right"][here] = np.where(inner, first + right - 1, own[here])
    tree["threshold"][here] = branches.column("threshold").fill_null(0.0).to_numpy()
    tree["value"][here] = branches.column("value").to_numpy()
    return tree


class TreeWriter(DefaultParamsWriter):
    """Saves the nodes as a table beside the parameters."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        spark, nodes = SparkSession.getActiveSession(), self.instance.nodes
        table = pa.table({"place": np.arange(len(nodes)), **{c: nodes[c] for c in NODE.names}})
        spark.createDataFrame(table).write.parquet(f"{path}/nodes")


class TreeReader(DefaultParamsReader):
    def load(self, path: str) -> TreeModel:
        model = super().load(path)
        table = SparkSession.getActiveSession().read.parquet(f"{path}/nodes").toArrow().sort_by("place")
        model.nodes = np.zeros(len(table), NODE)
        for c in NODE.names:
            model.nodes[c] = table.column(c).to_numpy()
        return model


class TreeModel(Transformer, MLReadable, MLWritable):
    """Walks down a tree held as one array of nodes, a batch of rows at a time."""

    inputCols = Param(Params._dummy(), "inputCols", "feature columns", TypeConverters.toListString)
    predictionCol = Param(Params._dummy(), "predictionCol", "prediction column", TypeConverters.toString)
    depth = Param(Params._dummy(), "depth", "largest number of splits on a path", TypeConverters.toInt)
    nodes: np.ndarray

    @keyword_only
    def __init__(self, inputCols=None, predictionCol="prediction", depth=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def write(self) -> TreeWriter:
        return TreeWriter(self)

    @classmethod
    def read(cls) -> TreeReader:
        return TreeReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shared, depth = dataset.sparkSession.sparkContext.broadcast(self.nodes), self.getOrDefault(self.depth)

        @F.pandas_udf("double")
        def predict(*columns: pd.Series) -> pd.Series:
            tree, x = shared.value, np.column_stack([c.to_numpy(float) for c in columns])
            row, node = np.arange(len(x)), np.zeros(len(x), np.int64)
            for _ in range(depth):
                now = tree[node]
                node = np.where(x[row, now["feature"]] <= now["threshold"], now["left"], now["right"])
            return pd.Series(tree["value"][node])

        return dataset.withColumn(self.getOrDefault(self.predictionCol), predict(*(F.col(c).cast("double") for c in self.getOrDefault(self.inputCols))))
