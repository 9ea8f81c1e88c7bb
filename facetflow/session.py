"""Session helpers shared by every job.

Jobs never create their own session: they take the caller's and only read
settings from it.  Two settings matter:

* the session time zone, which must be UTC because event dates, date keys and
  load dates are all defined on UTC instants;
* the checkpoint folder (``spark.checkpoint.dir``), the shared location where
  jobs cut long lineages and keep streaming progress.  It is read from the
  session; only when it is unset (a bare local session) is a folder under the
  session's warehouse directory used instead.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (dates are defined on UTC instants)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder of the cluster, as the session names it.

    Spark checkpoints into a per-application subfolder of this folder; the
    folder itself is stable across applications, which is what streaming
    progress and resumable outputs need.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current is None:
        base = configured or _fallback_root(sc.master, spark.conf.get("spark.sql.warehouse.dir"))
        sc.setCheckpointDir(base)
        return base.rstrip("/")
    if configured:
        return configured.rstrip("/")
    # getCheckpointDir() is <folder given to setCheckpointDir>/<application id>.
    return current.rstrip("/").rsplit("/", 1)[0]


def _fallback_root(master: str, warehouse_dir: str) -> str:
    """Checkpoint folder of a session that names none; on a cluster it must not be on a local disk."""
    if not master.startswith("local") and (warehouse_dir.startswith("file:") or "://" not in warehouse_dir):
        raise RuntimeError("set spark.checkpoint.dir to storage that all executors share: the warehouse folder is on a local disk")
    return f"{warehouse_dir.rstrip('/')}/_checkpoints"


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared checkpoint folder, computed once.

    A reliable checkpoint runs the plan for its action and again to write
    the files.  The rows are cached only while the checkpoint is written, so
    the second pass reads the cache; afterwards the DataFrame reads the
    checkpoint files, which survive the loss of any executor.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run's data."""
    return f"{checkpoint_root(spark).rstrip('/')}/facetflow/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Cuts the lineage: what follows reads files that outlive any executor.
    ``options`` go to the Parquet writer.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stable_path(spark: SparkSession, *parts: str) -> str:
    """A deterministic folder below the checkpoint root (streaming progress)."""
    return "/".join([checkpoint_root(spark).rstrip("/"), "facetflow", *parts])


def stream_root(spark: SparkSession) -> str:
    """Where streaming jobs keep outputs and progress; ``facetflow.stream.dir`` wins.

    The default is stable across applications, so a restarted job resumes.
    It carries the library version: a new version starts its own progress
    instead of resuming state written by a different plan.
    """
    from facetflow import __version__

    configured = spark.conf.get("facetflow.stream.dir", None)
    if configured:
        return configured.rstrip("/")
    return stable_path(spark, "streams", f"v{__version__}")


def warehouse_root(spark: SparkSession) -> str:
    """Where jobs publish tables when the caller gives no destination.

    ``facetflow.warehouse.dir`` wins; otherwise tables go below the shared
    checkpoint folder, which is the one location every executor can reach.
    """
    configured = spark.conf.get("facetflow.warehouse.dir", None)
    if configured:
        return configured.rstrip("/")
    return stable_path(spark, "warehouse")


def recommended_conf(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings we run the warehouse with on a cluster, sized from the input volume.

    Shuffle partitions start at about one per ``target_partition_bytes`` of
    input and AQE coalesces what turns out small; skewed join partitions are
    split; scans read at most 256 MB per task.  A job never sets these itself:
    they belong to the cluster's session.
    """
    partitions = max(200, input_bytes // target_partition_bytes)
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
