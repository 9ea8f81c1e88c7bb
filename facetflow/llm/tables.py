"""Reading the text tables and storing intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.llm.shipping import ship_package
from facetflow.session import stored

__all__ = ["drawn", "fold", "read_table", "small_batches", "stored"]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table, with the package sent to the workers that will process it."""
    ship_package(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Read and exchange at most ``rows`` rows at a time with Python workers in jobs that run inside.

    Rows with long lists would otherwise fill batches of tens of MB, which
    every task holds several times.  The session's own settings return at the end.
    """
    names = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")
    before = {name: spark.conf.get(name, None) for name in names}
    try:
        for name in names:
            spark.conf.set(name, str(rows))
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def drawn(df: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` at random, all if it has fewer, in one partition.

    A plain limit would first gather that many rows of every input partition.
    """
    share = min(1.0, rows / max(1, df.count()))
    return (df if share == 1 else df.sample(share, seed=1)).repartition(1)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
