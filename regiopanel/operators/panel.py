"""Operators on panel data: entity x period x measures.

Every window is partitioned by the entity, so it runs after one hash exchange on the
entity key and each window partition holds one entity's periods (bounded by the number
of periods, whatever the number of entities). Lags count rows, not periods: the previous
row of the same entity in period order, whatever order rows arrive in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiopanel.functions.expressions import col_of, safe_ratio, zero_safe_growth


def entity_window(entity: str | Sequence[str], period: str) -> Window:
    keys = [entity] if isinstance(entity, str) else list(entity)
    return Window.partitionBy(*keys).orderBy(period)


def shared(df: DataFrame) -> DataFrame:
    """`df` computed once and written to the session's checkpoint folder (a reliable
    checkpoint, so a lost executor does not lose it). Plans whose branches all read the
    returned frame run its upstream plan once, whatever the optimizer does to each
    branch. Meant for panels (entities x periods), not for raw facts."""
    from regiopanel import storage

    storage.storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


def latest_period(df: DataFrame, period: str) -> DataFrame:
    """One row holding the greatest period over the whole frame (null rows included)."""
    return df.agg(F.max(period).alias(period)).where(F.col(period).isNotNull())


def filter_latest_period(df: DataFrame, period: str, share: bool = True) -> DataFrame:
    """Rows at the frame's global greatest period, not each entity's own. The maximum is a
    one-row aggregate joined on the period column: no unpartitioned window. Both uses of
    the frame read it once computed (see `shared`) unless `share` is off (the caller
    already passes a shared frame)."""
    frame = shared(df) if share else df
    return frame.join(F.broadcast(latest_period(frame, period)), period, "left_semi").select(*df.columns)


def active_entities(df: DataFrame, entity: str, period: str, measure: str) -> DataFrame:
    """Full history of the entities with a non-null measure at the global latest period."""
    frame = shared(df)
    active = filter_latest_period(frame, period, share=False).where(F.col(measure).isNotNull()).select(entity)
    return frame.join(active, entity, "left_semi").select(*df.columns)


def lag_growth(df: DataFrame, entity: str | Sequence[str], period: str, measure: str, offset: int,
               previous: str, absolute: str, relative: str, scale: float = 1.0) -> DataFrame:
    """Adds `previous` (the measure `offset` rows earlier for the same entity), `absolute`
    (measure - previous) and `relative` ((measure - previous) / previous * scale). A null
    operand gives null, and so does a previous value of 0 for the relative growth."""
    w = entity_window(entity, period)
    prev = F.lag(measure, offset).over(w)
    out = df.withColumn(previous, prev)
    diff = F.col(measure) - F.col(previous)
    return out.withColumns({
        absolute: diff,
        relative: safe_ratio(diff, F.col(previous)) * F.lit(scale),
    })


def growth_all_columns(df: DataFrame, entity: str, period: str, columns: Sequence[str],
                       keep_previous: bool = False) -> DataFrame:
    """For every listed column adds `{c}_growth`: (c - previous) / previous with the previous
    row of the same entity, where a previous value of 0 gives 0 (never NaN or infinity)
    and a null operand gives null. The previous row is fetched as a whole, by one lag over all
    columns."""
    w = entity_window(entity, period)
    out = df.withColumn("_previous", F.lag(F.struct(*columns), 1).over(w))
    growth = {f"{c}_growth": zero_safe_growth(c, F.col("_previous")[c]) for c in columns}
    previous = {f"{c}_previous_moment": F.col("_previous")[c] for c in columns} if keep_previous else {}
    return out.withColumns(previous | growth).drop("_previous")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows in `order` with their 1-based rank. Spark plans the sort and limit
    as one take-ordered step: each task keeps its own k best, then k of those win."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first k rows of every group in `order`, ranked 1..k. The rank filter lets Spark
    cut each group to k rows inside every map task before the shuffle, so a group holding
    a large share of the rows never reaches one task whole."""
    keys = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def desc_nulls_last(c: str | Column) -> Column:
    return col_of(c).desc_nulls_last()
