"""Peer groups: the municipalities whose land is used most alike."""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiopanel.operators.panel import shared
from regiopanel.plans import analyses
from regiopanel.plans.tables import PanelTables
from regiopanel.schemas import SUB_AREAS

#: Rows whose distances one task holds at once.
_STEP = 64


def similar_municipalities(t: PanelTables, k: int = 5, block: int = 2000) -> DataFrame:
    """The `k` nearest others of every municipality by the part of its land that is used differently
    (half the sum of the absolute differences of all shares)."""
    shares = analyses.municipal_land_distribution(t).where(F.col("level") == "sub")
    return nearest_mixes(shares, [f"{c}_relative" for c in SUB_AREAS], k, block)


def nearest_mixes(shares: DataFrame, categories: list[str], k: int, block: int) -> DataFrame:
    """The `k` nearest others of every region in `shares` (regio_key, regio, variable, share).

    A region without any share takes no part, a missing share counts as 0, and of equally distant
    regions the smaller key comes first. Regions are dealt into blocks of about `block` rows. Each
    task compares one block with another and keeps `k` rows a region, so neither the memory of a
    task nor the shuffled result grows with the number of pairs."""
    mixes = shared(shares.where(F.col("share").isNotNull()).groupBy("regio_key", "regio").pivot("variable", categories).agg(F.first("share"))
                   .select("regio_key", "regio", F.array(*(F.coalesce(c, F.lit(0.0)) for c in categories)).alias("mix")))
    blocks = max(1, ceil(mixes.count() / block))
    dealt = mixes.withColumn("own", F.pmod(F.xxhash64("regio_key"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asking = dealt.select("regio_key", "regio", "mix", F.col("own").alias("a"), every.alias("b"))
    others = dealt.select(F.col("regio_key").alias("other_key"), F.col("regio").alias("other"), F.col("mix").alias("other_mix"), every.alias("a"), F.col("own").alias("b"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            right = right.sort_values("other_key", ignore_index=True)
            mix, keys = np.stack(right["other_mix"].to_numpy()), right["other_key"].to_numpy()
            for at in range(0, len(left), _STEP):
                some = left.iloc[at : at + _STEP]
                distance = np.stack([np.abs(mix - own).sum(1) / 2 for own in some["mix"]])
                distance[some["regio_key"].to_numpy()[:, None] == keys] = np.inf  # never its own peer
                best = np.argsort(distance, axis=1, kind="stable")[:, :k]
                rows = np.repeat(np.arange(len(some)), best.shape[1])
                near = right.iloc[best.ravel()]
                found.append(pd.DataFrame({"regio_key": some["regio_key"].to_numpy()[rows], "regio": some["regio"].to_numpy()[rows], "other_key": near["other_key"].to_numpy(),
                                           "other": near["other"].to_numpy(), "distance": distance[rows, best.ravel()]}))
        out = pd.concat(found) if found else pd.DataFrame(columns=["regio_key", "regio", "other_key", "other", "distance"])
        return out[np.isfinite(out["distance"].astype(float))]

    near = (asking.groupBy("a", "b").cogroup(others.groupBy("a", "b"))
            .applyInPandas(compare, "regio_key string, regio string, other_key string, other string, distance double"))
    rank = F.row_number().over(Window.partitionBy("regio_key").orderBy("distance", "other_key"))
    return (near.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("regio_key", "regio", "rank", "other_key", "other", "distance"))
