"""Publishing tables so that readers never see a half-written one.

A table lives in a folder ``<root>/<name>/``.  Each publication writes a new
version folder ``v=<utc time>-<id>`` through Spark's committer, which drops a
``_SUCCESS`` marker only once every task has committed.  Readers take the
newest version that has the marker, so a failed or interrupted write is never
visible and the previous version stays current.  Earlier versions are left in
place for readers still using them; removing them is a retention decision for
the operator, not for the job.

A version may also take over partition folders of earlier versions, which it
lists in its ``_reused`` folder; then only changed partitions are written.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX = "v="
SUCCESS = "_SUCCESS"
REUSED = "_reused"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is missing)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def new_version_name() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def publish_table(
    df: DataFrame, root: str, name: str, partition_by: list[str] | None = None, sort_within: list[str] | None = None
) -> str:
    """Write ``df`` as a new version of table ``name``; returns the version path.

    The write never overwrites: it goes to a fresh folder, so a stop or a
    failure in the middle leaves the current version untouched.
    """
    path = f"{table_dir(root, name)}/{new_version_name()}"
    writer_df = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = writer_df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def partition_folders(spark: SparkSession, version: str) -> list[str]:
    """Innermost partition folders that a version consists of, reused ones included."""
    found, open_folders = [], [version]
    while open_folders:
        folder = open_folders.pop()
        inner = [f"{folder}/{name}" for name in list_children(spark, folder) if "=" in name]
        open_folders += inner
        if not inner and folder != version:
            found.append(folder)
    if path_exists(spark, f"{version}/{REUSED}"):
        found += [r["folder"] for r in spark.read.parquet(f"{version}/{REUSED}").collect()]
    return found


def publish_partitions(df: DataFrame, root: str, name: str, partition_by: list[str], reused: list[str]) -> str:
    """Write ``df`` as a new version that also holds the ``reused`` partition folders.

    The version becomes current when its own rows are committed, which is last.
    """
    path = f"{table_dir(root, name)}/{new_version_name()}"
    if reused:
        df.sparkSession.createDataFrame([(f,) for f in reused], "folder string").coalesce(1).write.parquet(f"{path}/{REUSED}")
    # Brings a partition's rows together, and splits what is too large for one task.
    df.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    return path


def read_partitions(spark: SparkSession, version: str, schema: StructType) -> DataFrame:
    """All rows of a version written by ``publish_partitions``."""
    return read_folders(spark, partition_folders(spark, version), schema)


def read_folders(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    """The rows of partition folders, which may belong to several versions."""
    by_version: dict[str, list[str]] = {}
    for folder in folders:
        base = re.match(rf".*/{VERSION_PREFIX}[^/]+", folder)[0]
        by_version.setdefault(base, []).append(folder)
    parts = [spark.read.schema(schema).option("basePath", base).parquet(*inside) for base, inside in sorted(by_version.items())]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], schema)) if len(parts) != 1 else parts[0].select(*schema.names)


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest complete version of a table, or None."""
    base = table_dir(root, name)
    versions = sorted((n for n in list_children(spark, base) if n.startswith(VERSION_PREFIX)), reverse=True)
    for v in versions:
        if path_exists(spark, f"{base}/{v}/{SUCCESS}"):
            return f"{base}/{v}"
    return None


def read_version(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read one version; ``columns`` restores the column order (partition columns come last on read)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_current(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame | None:
    path = current_version(spark, root, name)
    return None if path is None else read_version(spark, path, columns)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a staging result to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df
