"""A blocked Bloom filter: built by a Spark aggregation, tested in numpy.

Each key sets eight bits of one 512-bit block, one in each of its words, so a test touches a
single cache line. The filter has a fixed largest size whatever the number of keys; beyond it
only false positives grow, which callers remove by an exact join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LARGEST_BLOCKS = 1 << 17  # 8 MB


def build(keys: DataFrame, column: str, expected: int) -> np.ndarray:
    """The filter over a column of evenly spread 64-bit hashes, as words by block; about 16 bits
    per key."""
    blocks = int(min(LARGEST_BLOCKS, max(16, expected * 16 // 512))) | 1  # odd, so all bits of a hash matter
    h = F.col(column)
    bits = [F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 6 * j).bitwiseAND(F.lit(63)).cast("int"))) for j in range(8)]
    rows = keys.groupBy(F.pmod(h, F.lit(blocks)).alias("block")).agg(*(b.alias(f"w{j}") for j, b in enumerate(bits))).toPandas()
    table = np.zeros((blocks, 8), np.int64)
    table[rows["block"].to_numpy(np.int64)] = rows[[f"w{j}" for j in range(8)]].to_numpy(np.int64)
    return table


def hits(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Indexes of the hashes that may be among the keys."""
    keys, left = hashes.view(np.int64), np.arange(len(hashes))
    block = np.mod(keys, len(table))
    for j in range(8):  # most others fail at the first word
        bit = (keys[left].view(np.uint64) >> np.uint64(6 * j)) & np.uint64(63)
        left = left[(table[block[left], j].view(np.uint64) >> bit) & np.uint64(1) == 1]
    return left


def may_contain(table: np.ndarray, hashes: Column) -> Column:
    """Whether each 64-bit hash may be among the keys."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def test(h: pd.Series) -> pd.Series:
        out = np.zeros(len(h), bool)
        out[hits(shared.value, h.to_numpy(np.int64))] = True
        return pd.Series(out)

    return test(hashes)
