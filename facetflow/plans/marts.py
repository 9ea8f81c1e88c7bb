"""The four published reports and the internal-user filter they share.

Every report joins the (large) fact to small dimensions.  The fact is first
aggregated on exactly the join keys it needs (map-side partial aggregation,
so the guest user -1, which owns a large share of all lines, collapses
before any shuffle), then joined, filtered and re-aggregated.  Money is
summed as a decimal, so this pre-aggregation cannot change a single bit of
the result, and join multiplicities (a location key shared by several
places, a product with several catalog rows) multiply partial sums exactly as
they would multiply lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetflow.functions.measures import line_total, money_merged, money_total, money_value
from facetflow.operators.relational import top_with_ties
from facetflow.plans.staging import UNKNOWN_KEY, UNKNOWN_TEXT

INTERNAL_MARKER = "staff"
EXCLUDED_PRODUCTS = (103896, UNKNOWN_KEY)
MIN_POPULAR_COUNT = 3


def fact_rollup(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Partial totals of the fact per ``keys``.

    revenue (a partial money total), lines, orders (lines with an order key), units.
    """
    total = line_total(F.col("product_amount"), F.col("product_price_usd"))
    return fact.groupBy(*keys).agg(
        money_total(total).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count("order_key").alias("orders"),
        F.sum("product_amount").alias("units"),
    )


def external_only(df: DataFrame, email: Column, marker: str = INTERNAL_MARKER) -> DataFrame:
    """Drop internal users (email containing ``marker``) and users without an email."""
    return df.where(email.isNotNull() & ~email.contains(marker))


def with_email(df: DataFrame, users: DataFrame) -> DataFrame:
    return df.join(users.select("user_key", F.col("user_unique_email_address").alias("email")), "user_key", "left")


def with_date(df: DataFrame, dates: DataFrame, *cols: str) -> DataFrame:
    return df.join(dates.select("date_key", "date", *cols), "date_key", "left")


def with_country(df: DataFrame, locations: DataFrame) -> DataFrame:
    return df.join(locations.select("location_key", "country_name"), "location_key", "left")


def known_country(df: DataFrame) -> DataFrame:
    return df.where(F.col("country_name").isNotNull() & (F.col("country_name") != F.lit(UNKNOWN_TEXT)))


def mart_daily_revenue(fact: DataFrame, dates: DataFrame, users: DataFrame, marker: str = INTERNAL_MARKER) -> DataFrame:
    """USD revenue and line count per day, for external users; days without sales are absent."""
    pre = fact_rollup(fact, ["date_key", "user_key"])
    kept = external_only(with_email(with_date(pre, dates), users), F.col("email"), marker)
    return (
        kept.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(money_merged(F.col("revenue")).alias("revenue"), F.sum("lines").alias("daily_order_count"))
        .select(
            "date",
            money_value(F.col("revenue")).alias("daily_revenue"),
            F.lit("USD").alias("currency"),
            F.col("daily_order_count").cast("bigint").alias("daily_order_count"),
        )
        .orderBy("date")
    )


def geographic_groups(
    fact: DataFrame, locations: DataFrame, users: DataFrame, marker: str = INTERNAL_MARKER
) -> DataFrame:
    """External users' totals per (country_name, product_key), unknown countries dropped.

    Columns: country_name, product_key, revenue (a partial money total), lines, orders.
    """
    pre = fact_rollup(fact, ["location_key", "user_key", "product_key"])
    kept = external_only(with_email(pre, users), F.col("email"), marker)
    return known_country(
        with_country(kept, locations)
        .groupBy("country_name", "product_key")
        .agg(money_merged(F.col("revenue")).alias("revenue"), F.sum("lines").alias("lines"), F.sum("orders").alias("orders"))
    )


def mart_geographic(fact: DataFrame, locations: DataFrame, users: DataFrame, marker: str = INTERNAL_MARKER) -> DataFrame:
    """Revenue and line counts per known country and product, highest revenue first."""
    groups = geographic_groups(fact, locations, users, marker)
    return groups.select(
        "country_name",
        "product_key",
        money_value(F.col("revenue")).alias("revenue_per_country"),
        F.col("orders").cast("bigint").alias("order_distribution_per_country"),
        F.col("lines").cast("bigint").alias("user_distribution_per_country"),
    ).orderBy(F.desc("revenue_per_country"))


def mart_popular_product(
    fact: DataFrame,
    locations: DataFrame,
    users: DataFrame,
    products: DataFrame,
    marker: str = INTERNAL_MARKER,
    excluded: tuple[int, ...] = EXCLUDED_PRODUCTS,
    min_count: int = MIN_POPULAR_COUNT,
) -> DataFrame:
    """The most-ordered product(s) per known country, ties kept, if ordered at least ``min_count`` times.

    Ranking only needs each country's best count, so it is a grouped maximum
    joined back to the groups (both aggregate map-side) rather than a window
    that would gather a whole country in one task.
    """
    pre = fact_rollup(fact.where(~F.col("product_key").isin(*excluded)), ["location_key", "user_key", "product_key"])
    kept = external_only(with_email(pre, users), F.col("email"), marker)
    named = with_country(kept, locations).join(
        products.select("product_key", "product_name"), "product_key", "left"
    )
    groups = known_country(named).groupBy("country_name", "product_key", "product_name").agg(
        F.sum("orders").cast("bigint").alias("order_distribution_per_country")
    )
    return (
        top_with_ties(groups, "country_name", "order_distribution_per_country", min_count)
        .select("country_name", "product_key", "product_name", "order_distribution_per_country")
        .orderBy(F.desc("order_distribution_per_country"), "country_name", "product_key")
    )


def mart_product_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """USD revenue per (product, product name) over every sales line, no filter."""
    pre = fact_rollup(fact, ["product_key"])
    named = pre.join(products.select("product_key", "product_name"), "product_key", "left")
    return named.groupBy("product_key", "product_name").agg(
        money_value(money_merged(F.col("revenue"))).alias("revenue_by_product")
    )
