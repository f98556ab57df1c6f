"""Where jobs keep the tables they write.

Stored tables live under a root on the cluster's shared file system, by default the folder
that `spark.checkpoint.dir` names, so a later session with the same setting finds them. Each write of a table goes to a
new version folder, `<root>/<table>/v000001`, `v000002`, ...; the newest folder holding a
`_SUCCESS` marker is the current table. A job that reads a table and writes its successor
therefore never overwrites the path it is reading, and a writer lost halfway leaves the
previous version current.

A table partitioned by a column can also be updated in part: a folder `p000003` holds only the
partitions that changed, and readers take every partition from the newest folder that has it.
"""

from __future__ import annotations

import tempfile
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION_PREFIX = "v"
_PART_PREFIX = "p"


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: the session's checkpoint directory.

    When none is set and Spark runs in local mode, a fresh folder is made and set as the
    checkpoint directory; on a cluster an unset directory is an error, as a machine-local
    folder would not be visible to all executors."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on the cluster's shared file system")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="regiopanel-"))
    return sc.getCheckpointDir().rstrip("/")


def stable_root(spark: SparkSession) -> str:
    """The folder for what later sessions must find again: tables, stream progress and models.

    This is the configured `spark.checkpoint.dir` itself. Spark gives every session a subfolder of
    its own in there, which suits intermediate results only."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return configured.rstrip("/") if configured else storage_root(spark)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return fs.exists(jpath)


def _folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly below `folder`."""
    fs, jpath, _ = _fs(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(jpath) if f.isDirectory()] if fs.exists(jpath) else []


def _committed(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the folders that were written to their end, oldest first."""
    names = [n for n in _folders(spark, table_dir) if n[0] in (_VERSION_PREFIX, _PART_PREFIX) and n[1:].isdigit()]
    return sorted((n for n in names if exists(spark, f"{table_dir}/{n}/_SUCCESS")), key=lambda n: int(n[1:]))


def current_version_path(spark: SparkSession, table_dir: str) -> str | None:
    committed = _committed(spark, table_dir)
    return f"{table_dir}/{committed[-1]}" if committed else None


def read_table(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Current version of a stored table, or None when it was never written."""
    path = current_version_path(spark, table_dir)
    return None if path is None else read_version(spark, path, schema)


def partitions(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of each partition of the table version at `path`, by its name (`column=value`)."""
    table_dir, last = path.rsplit("/", 1)
    found: dict[str, str] = {}
    for name in reversed([n for n in _committed(spark, table_dir) if int(n[1:]) <= int(last[1:])]):
        for partition in _folders(spark, f"{table_dir}/{name}"):
            if "=" in partition:
                found.setdefault(partition, f"{table_dir}/{name}")
        if name[0] == _VERSION_PREFIX:
            break
    return found


def read_version(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The whole table as it was when the folder at `path` was its newest."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    parts: dict[str, list[str]] = {}
    if path.rsplit("/", 1)[1][0] == _PART_PREFIX:
        for partition, folder in partitions(spark, path).items():
            parts.setdefault(folder, []).append(f"{folder}/{partition}")
    read = [reader.option("basePath", folder).parquet(*paths) for folder, paths in sorted(parts.items())] or [reader.parquet(path)]
    table = reduce(DataFrame.unionByName, read)
    return table.select(*schema.fieldNames()) if schema is not None else table


def read_appended(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """All committed folders of a table whose writes each add rows, or None without any."""
    paths = [f"{table_dir}/{name}" for name in _committed(spark, table_dir)]
    return spark.read.parquet(*paths) if paths else None


def _next_path(spark: SparkSession, table_dir: str, prefix: str) -> str:
    """A new folder, numbered after all others, those of lost writers included."""
    taken = [int(n[1:]) for n in _folders(spark, table_dir) if n[1:].isdigit()]
    return f"{table_dir}/{prefix}{max(taken, default=0) + 1:06d}"


def write_table(df: DataFrame, table_dir: str) -> str:
    """Write `df` as the next version of the table and return its path. The frame may read
    the current version: the new one goes to a folder of its own."""
    path = _next_path(df.sparkSession, table_dir, _VERSION_PREFIX)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_partitions(df: DataFrame, table_dir: str, by: str, order: str, whole: bool = True) -> str:
    """Write `df` partitioned by the column `by`, as the next version of the table, or with
    `whole=False` as the new content of just the partitions that it has rows for.

    Rows are dealt out by partition, large ones over several tasks, and sorted by `order`, so files
    are few and filters on that column skip most of each."""
    path = _next_path(df.sparkSession, table_dir, _VERSION_PREFIX if whole else _PART_PREFIX)
    df.hint("rebalance", F.col(by)).sortWithinPartitions(by, order).write.mode("errorifexists").partitionBy(by).parquet(path)
    return path
