"""Column-level operators: renaming, typing, selecting by name and null profiles."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiopanel.functions.expressions import strict_cast


def rename_by_mapping(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Project `mapping`'s source columns to their target names, in mapping order."""
    return df.select(*(F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()))


def cast_to_schema(df: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Cast every column of `schema` from text to its type, carrying the `keep` columns
    as they are. Surrounding white space is allowed, nulls stay null, and any other
    unconvertible value fails the job."""
    out = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            out.append(F.col(f.name).cast("string").alias(f.name))
        else:
            out.append(strict_cast(f.name, f.dataType.simpleString(), f.name).alias(f.name))
    return df.select(*out, *keep)


def select_by_pattern(df: DataFrame, keep: Sequence[str] = (), prefix: str | None = None,
                      suffix: str | None = None, drop: Iterable[str] = ()) -> DataFrame:
    """`keep` columns plus those matching the prefix or suffix, minus `drop`, in frame order."""
    drop = set(drop)
    chosen = [c for c in df.columns
              if c in keep or (prefix is not None and c.startswith(prefix))
              or (suffix is not None and c.endswith(suffix))]
    return df.select(*(c for c in chosen if c not in drop))


def all_null_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per listed column that is null in every row of `df`, as `column_name`.
    A frame without rows gives no rows. Computed in one aggregation pass."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string")
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *(F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(columns)))
    stacked = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n"))
                                  for i, c in enumerate(columns))))
    return (counts.where(F.col("_rows") > 0).select(stacked.alias("_c"))
            .where(F.col("_c.n") == 0).select(F.col("_c.column_name").alias("column_name")))


def drop_all_null_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """`df` without the listed columns (default: all) that are null in every row. An empty
    frame is returned as it is. The schema depends on the data, so this runs a job."""
    columns = list(columns if columns is not None else df.columns)
    gone = {r.column_name for r in all_null_columns(df, columns).collect()}
    return df.select(*(c for c in df.columns if c not in gone)) if gone else df


def fill_null_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls in the listed numeric columns by 0."""
    return df.fillna(0, subset=list(columns))
