"""Declarative data tests as DataFrames of violations.

``check_*`` return the violating rows or values (empty means pass);
``count_*`` return a one-row count of them, so many checks can be unioned
into one report that Spark runs as a single job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur more than once, with their counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child rows whose ``col`` matches no ``field`` value of the parent."""
    parents = parent.where(F.col(field).isNotNull()).select(F.col(field).alias(col)).distinct()
    return child.where(F.col(col).isNotNull()).join(parents, col, "left_anti")


def _summary(violations: DataFrame, table: str, col: str, check: str) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.lit(check).alias("check_name"),
        F.col("failures").cast("bigint"),
    )


def count_not_null(df: DataFrame, table: str, col: str) -> DataFrame:
    return _summary(check_not_null(df.select(col), col), table, col, "not_null")


def count_relationship(child: DataFrame, table: str, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows are counted per value first, so a value that many rows share is looked up once."""
    values = child.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return check_relationship(values, col, parent, field).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.lit("relationship").alias("check_name"), "failures"
    )


def count_unique_and_not_null(df: DataFrame, table: str, col: str) -> DataFrame:
    """Both key checks of one column from a single grouped count.

    The NULL group gives the not-null failures; non-NULL groups with more
    than one row give the unique failures.  One shuffle instead of two scans.
    """
    groups = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    totals = groups.agg(
        F.count_if(F.col(col).isNotNull() & (F.col("n") > 1)).alias("unique"),
        F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col("n"))), F.lit(0)).alias("not_null"),
    )
    return totals.select(
        F.lit(table).alias("table_name"),
        F.lit(col).alias("column_name"),
        F.expr("stack(2, 'unique', unique, 'not_null', not_null) as (check_name, failures)"),
    ).withColumn("failures", F.col("failures").cast("bigint"))
