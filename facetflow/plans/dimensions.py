"""Dimensions of the sales star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetflow.operators.relational import append_unknown_member, date_spine, distinct_members, fill_defaults
from facetflow.plans.staging import UNKNOWN_KEY, UNKNOWN_TEXT, date_key

DATE_COLUMNS = ["date_key", "date", "day", "day_name", "week_number", "month", "month_name", "year", "is_weekend"]


def date_bounds(events: DataFrame) -> DataFrame:
    """Smallest and largest UTC event date, in one aggregate pass."""
    d = F.to_date("time_stamp")
    return events.agg(F.min(d).alias("first_date"), F.max(d).alias("last_date"))


def dim_date(events: DataFrame) -> DataFrame:
    """Gap-free calendar over every event date, plus an unknown member.

    Week numbers are ISO weeks paired with the calendar year, so the first
    days of January can fall in week 52 or 53 of the new year.
    """
    days = date_spine(date_bounds(events), "first_date", "last_date")
    d = F.col("date")
    calendar = days.select(
        date_key(d).alias("date_key"),
        d,
        F.dayofmonth(d).cast("bigint").alias("day"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).cast("bigint").alias("week_number"),
        F.month(d).cast("bigint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.year(d).cast("bigint").alias("year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )
    return append_unknown_member(
        calendar,
        {"date_key": UNKNOWN_KEY, "date": None, "day": UNKNOWN_KEY, "day_name": UNKNOWN_TEXT,
         "week_number": UNKNOWN_KEY, "month": UNKNOWN_KEY, "month_name": UNKNOWN_TEXT, "year": UNKNOWN_KEY,
         "is_weekend": None},
    )


def dim_store(events: DataFrame) -> DataFrame:
    """Distinct raw store ids (untrimmed text, NULL included) with display names."""
    return (
        events.select(F.col("store_id").alias("store_key"))
        .distinct()
        .select("store_key", F.concat(F.lit("store-"), F.col("store_key")).alias("store_name"))
    )


def dim_user(users: DataFrame) -> DataFrame:
    """The user dimension: stg_user ordered by key."""
    return users.orderBy("user_key")


LOCATION_COLUMNS = ["location_key", "country_name", "country_short_name", "region_name", "city_name"]


def dim_location(locations: DataFrame) -> DataFrame:
    """Distinct places without their IPs, plus the (-1, 'XNA', ...) member."""
    places = fill_defaults(
        distinct_members(locations, *LOCATION_COLUMNS), {c: UNKNOWN_TEXT for c in LOCATION_COLUMNS[1:]}
    )
    return append_unknown_member(places, {"location_key": UNKNOWN_KEY, **{c: UNKNOWN_TEXT for c in LOCATION_COLUMNS[1:]}})


PRODUCT_KEYS = ["product_key", "attribute_set_id", "collection_id", "product_type_id", "category_id"]
PRODUCT_TEXTS = [
    "product_name", "product_sku_name", "attribute_set_name", "collection_name", "product_type_name",
    "category_name", "gender",
]
PRODUCT_COLUMNS = [
    "product_key", "product_name", "product_sku_name", "attribute_set_id", "attribute_set_name", "collection_id",
    "collection_name", "product_type_id", "product_type_name", "category_id", "category_name", "gender",
]


def dim_products(products: DataFrame) -> DataFrame:
    """stg_products with every id defaulted to -1 and every text to 'XNA'."""
    defaults = {c: (UNKNOWN_KEY if c in PRODUCT_KEYS else UNKNOWN_TEXT) for c in PRODUCT_COLUMNS}
    return fill_defaults(products.select(*PRODUCT_COLUMNS), defaults)


def dim_stone(stones: DataFrame) -> DataFrame:
    return stones.select("stone_key", "stone_name")


def dim_alloy(alloys: DataFrame) -> DataFrame:
    return alloys.select("alloy_key", "alloy_name", "alloy_fineness", "alloy_material", "alloy_color")


def dim_option(options: DataFrame) -> DataFrame:
    """The three key columns of stg_option."""
    return options.select("option_key", "stone_key", "alloy_key")
