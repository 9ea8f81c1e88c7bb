"""The sales fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetflow.plans.staging import SALES_COLUMNS, utc_instant

FACT_COLUMNS = ["update_date"] + SALES_COLUMNS
_TYPES = {
    "update_date": T.DateType(), "local_time": T.TimestampNTZType(), "created_at_utc": T.TimestampType(),
    "ip_address": T.StringType(), "currency_symbol": T.StringType(),
    **dict.fromkeys(("product_unit_price", "exchange_rate_to_usd", "product_price_usd"), T.DoubleType()),
}
FACT_SCHEMA = T.StructType([T.StructField(c, _TYPES.get(c, T.LongType())) for c in FACT_COLUMNS])


def with_load_date(sales: DataFrame) -> DataFrame:
    """Add update_date, the UTC date of each row's load time, in front."""
    return sales.select(F.to_date("created_at_utc").alias("update_date"), *SALES_COLUMNS)


def fact_sales_order(sales: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Full load of the fact: every stg_sales_order row with its load date.

    ``run_ts``, when given, restamps the rows (the staging rows normally
    carry it already).
    """
    if run_ts is not None:
        sales = sales.withColumn("created_at_utc", utc_instant(run_ts))
    return with_load_date(sales)
