"""Idempotent per-micro-batch output without deleting anything.

Each micro-batch writes its rows to ``<root>/data/batch_id=<n>/attempt=<id>``
and then a commit marker ``<root>/commits/batch_id=<n>/attempt=<id>``.  A
batch whose marker exists is skipped when the stream replays it after a
restart; an attempt that died before its marker is simply never read.
Readers see exactly one committed attempt per batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.operators.joins import broadcast_if_small
from facetflow.sources import sinks


class BatchLog:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _commit_dir(self, batch_id: int) -> str:
        return f"{self.root}/commits/batch_id={batch_id}"

    def committed(self, batch_id: int) -> bool:
        base = self._commit_dir(batch_id)
        for attempt in sinks.list_children(self.spark, base):
            if sinks.path_exists(self.spark, f"{base}/{attempt}/{sinks.SUCCESS}"):
                return True
        return False

    def write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> bool:
        """Store one batch's rows unless that batch is already committed; True if written."""
        if self.committed(batch_id):
            return False
        attempt = uuid.uuid4().hex
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/data/batch_id={batch_id}/attempt={attempt}")
        marker = self.spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(attempt).alias("attempt"))
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{self._commit_dir(batch_id)}/attempt={attempt}")
        return True

    def commits(self) -> DataFrame | None:
        if not sinks.path_exists(self.spark, f"{self.root}/commits"):
            return None
        marks = self.spark.read.parquet(f"{self.root}/commits").select(
            F.col("batch_id").cast("bigint").alias("batch_id"), F.col("attempt").cast("string").alias("attempt")
        )
        # One attempt per batch, even if two runs raced to commit the same batch.
        return marks.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))

    def read(self, schema=None) -> DataFrame | None:
        """All committed rows (with ``batch_id``), or None before the first commit."""
        marks = self.commits()
        if marks is None:
            return None
        reader = self.spark.read.option("basePath", f"{self.root}/data")
        data = reader.parquet(f"{self.root}/data")
        data = data.withColumn("batch_id", F.col("batch_id").cast("bigint")).withColumn(
            "attempt", F.col("attempt").cast("string")
        )
        # One marker row per batch: it grows with the stream's life, so it is broadcast only after a size check.
        return data.join(broadcast_if_small(marks), ["batch_id", "attempt"], "left_semi").drop("attempt")
