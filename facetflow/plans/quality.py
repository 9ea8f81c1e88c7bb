"""The warehouse's declared data tests, run as one job."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetflow.operators import quality as q
from facetflow.plans.inputs import Inputs


def quality_report(w: Inputs, staged_events: DataFrame, staged_crawl: DataFrame) -> DataFrame:
    """One (table_name, column_name, check_name, failures) row per declared test.

    Unique and not-null tests cover every key; relationship tests check that
    crawled products were sold and that every fact currency has a rate.
    """
    keyed = [
        ("tracking_events", w.events, "_id"),
        ("ip_geo", w.ip_geo, "ip"),
        ("stg_location", w.locations, "ip_address"),
        ("stg_alloy", w.alloys, "alloy_key"),
        ("stg_stone", w.stones, "stone_key"),
        ("stg_option", w.options, "option_key"),
        ("dim_date", w.dim_date, "date_key"),
        ("dim_store", w.dim_store, "store_key"),
        ("dim_user", w.dim_user, "user_key"),
        ("dim_location", w.dim_location, "location_key"),
        ("dim_products", w.dim_products, "product_key"),
        ("dim_stone", w.dim_stone, "stone_key"),
        ("dim_alloy", w.dim_alloy, "alloy_key"),
        ("dim_option", w.dim_option, "option_key"),
        ("fact_sales_order", w.fact, "sales_order_key"),
        ("stg_events", staged_events, "_id"),
    ]
    checks: list[DataFrame] = []
    for table, df, col in keyed:
        checks.append(q.count_unique_and_not_null(df.select(col), table, col))
    not_null = [
        ("tracking_events", w.events, "time_stamp"),
        ("stg_events", staged_events, "time_stamp"),
        ("currency_rates", w.rates, "country_code"),
        ("stg_crawl", staged_crawl, "product_id"),
        ("stg_location", w.locations, "country_short_name"),
        ("stg_location", w.locations, "country_name"),
        ("stg_location", w.locations, "region_name"),
        ("stg_location", w.locations, "city_name"),
    ]
    checks += [q.count_not_null(df, table, col) for table, df, col in not_null]
    cart_ids = w.events.select(F.explode("cart_products.product_id").alias("product_id"))
    checks.append(q.count_relationship(w.crawl, "product_crawl", "product_id", cart_ids, "product_id"))
    checks.append(q.count_relationship(w.fact, "fact_sales_order", "currency_symbol", w.rate_lookup, "currency_symbol"))
    return reduce(DataFrame.unionByName, checks)


# (dimension, its key), and the columns that refer to it.
WAREHOUSE_LINKS = {
    ("dim_date", "date_key"): ["fact_sales_order"],
    ("dim_store", "store_key"): ["fact_sales_order"],
    ("dim_user", "user_key"): ["fact_sales_order"],
    ("dim_location", "location_key"): ["fact_sales_order"],
    ("dim_products", "product_key"): ["fact_sales_order"],
    ("dim_stone", "stone_key"): ["dim_option"],
    ("dim_alloy", "alloy_key"): ["dim_option"],
    ("dim_option", "option_key"): ["fact_sales_order"],
}


def stored_warehouse_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key checks on the published tables, and links from the fact and options to their dimensions.

    Same columns as ``quality_report``; keys are compared as text, because a
    store's key is text in its dimension.
    """
    keys = [*WAREHOUSE_LINKS, ("fact_sales_order", "sales_order_key")]
    checks = [q.count_unique_and_not_null(tables[table].select(key), table, key) for table, key in keys]
    for (parent, key), children in WAREHOUSE_LINKS.items():
        text = tables[parent].select(F.col(key).cast("string"))
        checks += [q.count_relationship(tables[child].select(F.col(key).cast("string")), child, key, text, key) for child in children]
    return reduce(DataFrame.unionByName, checks)
