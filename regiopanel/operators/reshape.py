"""Reshaping operators: ratios to a column, wide-to-long and normalised shares."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiopanel.functions.expressions import safe_ratio


def ratio_to_column(df: DataFrame, columns: Sequence[str], divisor: str, suffix: str = "_relative",
                    keep: Sequence[str] = ()) -> DataFrame:
    """`keep` columns plus `{c}{suffix}` = c / divisor for every listed column; null when
    either is null or the divisor is 0."""
    return df.select(*keep, *(safe_ratio(c, divisor).alias(f"{c}{suffix}") for c in columns))


def unpivot_tagged(df: DataFrame, ids: Sequence[str], columns: Sequence[str], variable: str, value: str,
                   tag: str | None = None, tag_of: Callable[[str], str] | None = None) -> DataFrame:
    """Wide to long: one row per input row and listed column, nulls kept, optionally tagged
    with `tag_of(column)` in column `tag`."""
    if tag is None:
        return df.unpivot(list(ids), list(columns), variable, value)
    cells = F.explode(F.array(*(
        F.struct(F.lit(tag_of(c)).alias(tag), F.lit(c).alias(variable), F.col(c).cast("double").alias(value))
        for c in columns)))
    return df.select(*ids, cells.alias("_cell")).select(*ids, "_cell.*")


def normalized_share(long_df: DataFrame, group: Sequence[str], value: str, share: str) -> DataFrame:
    """Adds `share` = value / sum of the group's non-null values; null when the value is
    null or the sum is 0. Shares of a group sum to 1. Groups are the categories of one
    entity and level, a few dozen rows each, so the window never grows with the data."""
    total = F.sum(value).over(Window.partitionBy(*group))
    return long_df.withColumn(share, safe_ratio(F.col(value), total))
