"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.llm.scratch import stored


def _nearest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Links the neighbours of every node to the smallest among them and the node: its larger
    neighbours (all edges seen both ways), or its smaller ones and itself (edges u > v)."""
    seen = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if both_ways else edges
    least = seen.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
    linked = seen.join(least, "u")
    if both_ways:
        return linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))


def components(edges: DataFrame) -> DataFrame:
    """For each node of `edges` (longs u and v): node and root, the smallest node that it reaches.

    Union-find by alternating star operations: each round hangs every node under the smallest
    neighbour it knows, so the depth falls by half or more until only stars are left. Every round
    is written to the checkpoint folder, and minima are combined before each shuffle."""
    now = stored(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct())
    mark = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == mark:
            break
        mark = state
        now = stored(_nearest(_nearest(now, True), False).distinct())
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
