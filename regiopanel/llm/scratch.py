"""Reliable intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from regiopanel.storage import storage_root


def stored(df: DataFrame) -> DataFrame:
    """`df` written once as Parquet under the checkpoint folder and read back.

    Later steps read only the columns they need, and an executor that is lost costs the
    running tasks alone, since the files lie on the shared file system."""
    path = f"{storage_root(df.sparkSession)}/scratch-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def schema_of(df: DataFrame, columns: list[str], more: str) -> StructType:
    """The schema of `columns` of `df`, followed by the fields of the DDL string `more`."""
    return StructType([*df.select(*columns).schema, *StructType.fromDDL(more)])
