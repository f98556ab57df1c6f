"""Consecutive numbers over a whole table in a given order, without one task that sees every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.llm.scratch import stored

_ROW_BITS = 33  # monotonically_increasing_id() counts the rows of a task below this bit


def numbered(df: DataFrame, order: list, name: str = "number") -> DataFrame:
    """`df`, stored in `order`, with a long column `name`: 0, 1, 2, ... in that order.

    The rows are dealt by range and sorted in each task; only one count for each task comes to the
    driver and goes back to the executors."""
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(dealt.withColumn("__at", F.monotonically_increasing_id()))
    task = F.shiftright("__at", _ROW_BITS)
    counts = rows.groupBy(task.alias("task")).agg(F.count("*").alias("n")).orderBy("task").collect()
    before, total = {}, 0
    for task_id, n in counts:
        before[task_id] = total
        total += n
    starts = df.sparkSession.createDataFrame(list(before.items()), "__task long, __before long")
    return (rows.join(F.broadcast(starts), task == F.col("__task"))
            .withColumn(name, F.col("__before") + F.col("__at").bitwiseAND((1 << _ROW_BITS) - 1)).drop("__at", "__task", "__before"))
