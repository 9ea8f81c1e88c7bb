"""Readers and ingestion checks for the raw sources.

``read_*`` functions return the source under its declared schema and nothing
else, so Catalyst can still prune columns and push filters into the scan.
``ingest_*`` functions add the validation the warehouse declares for each
source and return the staged rows together with a small findings table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.sources import schemas


@dataclass
class Staged:
    """Rows that passed staging, rows held back, and the check results."""

    data: DataFrame
    findings: DataFrame
    quarantine: DataFrame | None = None


def source_path(source_dir: str, table: str) -> str:
    """Location of a raw source table inside a folder of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    if path.lower().endswith(".csv"):
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("encoding", "UTF-8")
            .option("multiLine", False)
            .csv(path)
        )
    return spark.read.schema(schema).parquet(path)


def read_tracking_events(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.TRACKING_EVENTS)


def read_product_crawl(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.PRODUCT_CRAWL)


def read_ip_geo(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.IP_GEO)


def read_currency_rates(spark: SparkSession, path: str) -> DataFrame:
    """The rate sheet, as Parquet or as a UTF-8 CSV with a header.

    CSV is read in FAILFAST mode, so a rate that is not a double fails the
    load; quoted commas inside country names and invisible characters inside
    symbols are kept exactly.
    """
    return _read(spark, path, schemas.CURRENCY_RATES)


def read_currency_rate_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Dated rate quotes: what a currency was worth from a moment on."""
    return _read(spark, path, schemas.CURRENCY_RATE_QUOTES)


def findings_frame(spark: SparkSession, table: str, counts: dict[str, Column], source: DataFrame) -> DataFrame:
    """One aggregate pass over ``source`` giving (table, check, failures) rows."""
    row = source.agg(*[c.cast("long").alias(name) for name, c in counts.items()])
    stacked = ", ".join(f"'{name}', `{name}`" for name in counts)
    return row.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(counts)}, {stacked}) as (check_name, failures)"),
    )


def duplicate_values(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur more than once, with counts."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)


def ingest_tracking_events(spark: SparkSession, path: str) -> Staged:
    """Stage raw events: keep rows with an id and a time stamp, unchanged.

    Rows missing either are held back in ``quarantine`` with the reason.
    Repeated ids are counted, not removed: repeats are part of the data.
    """
    events = read_tracking_events(spark, path)
    has_keys = F.col("_id").isNotNull() & F.col("time_stamp").isNotNull()
    reason = (
        F.when(F.col("_id").isNull() & F.col("time_stamp").isNull(), F.lit("missing _id and time_stamp"))
        .when(F.col("_id").isNull(), F.lit("missing _id"))
        .otherwise(F.lit("missing time_stamp"))
    )
    data = events.where(has_keys)
    quarantine = events.where(~has_keys).withColumn("quarantine_reason", reason)
    dup = duplicate_values(events.select("_id"), "_id")
    counts = events.agg(
        F.count_if(F.col("_id").isNull()).alias("null__id"),
        F.count_if(F.col("time_stamp").isNull()).alias("null_time_stamp"),
    ).crossJoin(dup.agg(F.count("*").alias("duplicate__id"), F.coalesce(F.sum("count"), F.lit(0)).alias("duplicate__id_rows")))
    findings = counts.select(
        F.lit("tracking_events").alias("table_name"),
        F.expr(
            "stack(4, 'null__id', null__id, 'null_time_stamp', null_time_stamp, "
            "'duplicate__id', duplicate__id, 'duplicate__id_rows', duplicate__id_rows) as (check_name, failures)"
        ),
    ).withColumn("failures", F.col("failures").cast("long"))
    return Staged(data=data, findings=findings, quarantine=quarantine)


def ingest_product_crawl(spark: SparkSession, path: str) -> Staged:
    """Stage crawled pages that carry a product id; count the ones dropped."""
    crawl = read_product_crawl(spark, path)
    data = crawl.where(F.col("product_id").isNotNull())
    findings = findings_frame(
        spark, "product_crawl", {"dropped_null_product_id": F.count_if(F.col("product_id").isNull())}, crawl
    )
    return Staged(data=data, findings=findings, quarantine=crawl.where(F.col("product_id").isNull()))


def ingest_ip_geo(spark: SparkSession, path: str) -> Staged:
    """Stage IP geography unchanged and report key and place-field problems."""
    geo = read_ip_geo(spark, path)
    dup = duplicate_values(geo.select("ip"), "ip")
    base = {
        "null_ip": F.count_if(F.col("ip").isNull()),
        "null_country_short": F.count_if(F.col("country_short").isNull()),
        "null_country_long": F.count_if(F.col("country_long").isNull()),
        "null_region": F.count_if(F.col("region").isNull()),
        "null_city": F.count_if(F.col("city").isNull()),
    }
    findings = findings_frame(spark, "ip_geo", base, geo).unionByName(
        dup.agg(F.count("*").alias("failures")).select(
            F.lit("ip_geo").alias("table_name"), F.lit("duplicate_ip").alias("check_name"), "failures"
        )
    )
    return Staged(data=geo, findings=findings)


def ingest_currency_rates(spark: SparkSession, path: str) -> Staged:
    """Typed load of the rate sheet; a NULL country code is a finding."""
    rates = read_currency_rates(spark, path)
    findings = findings_frame(
        spark,
        "currency_rates",
        {
            "null_country_code": F.count_if(F.col("country_code").isNull()),
            "null_exchange_rate_to_usd": F.count_if(F.col("exchange_rate_to_usd").isNull()),
        },
        rates,
    )
    return Staged(data=rates, findings=findings)
