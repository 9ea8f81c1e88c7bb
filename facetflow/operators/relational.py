"""Small relational building blocks shared by the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_members(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct rows of ``cols`` (NULLs compare equal)."""
    return df.select(*cols).distinct()


def append_unknown_member(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """``df`` plus one constant row (the unknown member), without de-duplication.

    ``values`` names a literal per column; each is cast to the column's type.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    row = df.sparkSession.range(1).select(*[F.lit(values[c]).cast(types[c]).alias(c) for c in df.columns])
    return df.unionByName(row)


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULLs of the named columns by their defaults; other columns pass."""
    return df.select(
        *[F.coalesce(F.col(c), F.lit(defaults[c]).cast(df.schema[c].dataType)).alias(c) if c in defaults else F.col(c)
          for c in df.columns]
    )


def date_spine(bounds: DataFrame, first: str, last: str, name: str = "date") -> DataFrame:
    """One row per day from ``first`` to ``last`` (both included) of a one-row bounds frame."""
    return bounds.select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).alias(name))


def rank_in_group(df: DataFrame, group: str, measure: Column, name: str = "rank") -> DataFrame:
    """Rank rows within ``group`` by ``measure`` descending; ties share a rank and the next skips."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(group).orderBy(measure.desc())))


def top_with_ties(df: DataFrame, group: str, measure: str, min_value) -> DataFrame:
    """Rows holding their group's largest ``measure``, when that is at least ``min_value``.

    Needs only each group's maximum, so it is a grouped max joined back
    (both combine map-side) instead of a window that gathers a whole group
    in one task.
    """
    best = df.groupBy(group).agg(F.max(measure).alias("_best"))
    return (
        df.join(best, group)
        .where((F.col(measure) == F.col("_best")) & (F.col(measure) >= F.lit(min_value)))
        .drop("_best")
    )


def numbered(df: DataFrame, key: str, name: str, groups: int = 1024) -> DataFrame:
    """Distinct values of ``key`` with gapless numbers from 0, as 32-bit integers.

    Values are numbered within hash groups, and each group starts where those
    before it end, so only the groups' sizes meet in one task.
    """
    group = F.pmod(F.xxhash64(key), F.lit(groups))
    values = df.select(key).distinct().withColumn("_group", group)
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = values.groupBy("_group").agg(F.count("*").alias("_size")).select("_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_group").orderBy(key)) - 1
    return values.withColumn("_place", place).join(F.broadcast(starts), "_group").select(key, (F.col("_start") + F.col("_place")).cast("int").alias(name))
