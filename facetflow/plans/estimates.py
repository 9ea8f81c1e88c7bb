"""Sketch-based estimates for questions where an exact distinct count or
quantile would need a full shuffle of the raw values.

Spark's HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) sketches are mergeable, so they are built per
partition and combined map-side like any other aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetflow.functions.measures import line_total
from facetflow.plans.marts import INTERNAL_MARKER, external_only, known_country, with_country, with_email
from facetflow.plans.staging import UNKNOWN_KEY

# Relative standard deviation of the distinct-count sketches (2^14 registers).
# Below about 40,000 distinct values a group is counted by linear counting,
# with an error near 0.6%; above it the HyperLogLog error is about 0.8%, so
# the 3% and 5% bounds sit at 3.7 and 6 standard deviations.
BUYER_RSD = 0.01
VISITOR_RSD = 0.01
# Rank accuracy of the quantile sketch: 1/accuracy of n, far inside 1% of n.
QUANTILE_ACCURACY = 10_000


def _geographic_rows(fact: DataFrame, locations: DataFrame, users: DataFrame, marker: str) -> DataFrame:
    """External users' sales lines with their known country.

    Guests own a large share of all lines under one key.  Whether they count
    is a single fact about that user, so their lines skip the user join.
    """
    rows = fact.select("location_key", "user_key", "order_key", "product_amount", "product_price_usd")
    guest = users.where(F.col("user_key") == UNKNOWN_KEY)
    guests_count = not external_only(guest, F.col("user_unique_email_address"), marker).isEmpty()
    kept = external_only(with_email(rows.where(F.col("user_key") != UNKNOWN_KEY), users), F.col("email"), marker).drop("email")
    if guests_count:
        kept = kept.unionByName(rows.where(F.col("user_key") == UNKNOWN_KEY))
    return known_country(with_country(kept, locations))


def approx_distinct_buyers_by_country(
    fact: DataFrame, locations: DataFrame, users: DataFrame, marker: str = INTERNAL_MARKER
) -> DataFrame:
    """Estimated distinct known orders and registered buyers per known country; exact line counts."""
    rows = _geographic_rows(fact, locations, users, marker)
    return rows.groupBy("country_name").agg(
        F.approx_count_distinct(F.when(F.col("order_key") != UNKNOWN_KEY, F.col("order_key")), BUYER_RSD).alias(
            "orders_est"
        ),
        F.approx_count_distinct(F.when(F.col("user_key") != UNKNOWN_KEY, F.col("user_key")), BUYER_RSD).alias(
            "buyers_est"
        ),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_line_value_quantiles(
    fact: DataFrame, locations: DataFrame, users: DataFrame, marker: str = INTERNAL_MARKER
) -> DataFrame:
    """Estimated median, 90th and 99th percentile of USD line value per known country."""
    rows = _geographic_rows(fact, locations, users, marker)
    total = line_total(F.col("product_amount"), F.col("product_price_usd"))
    q = F.percentile_approx(total, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        rows.groupBy("country_name")
        .agg(q.alias("q"), F.count(F.lit(1)).alias("lines"))
        .select(
            "country_name",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
            "lines",
        )
    )


def heavy_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products carrying at least ``share`` of all checkout lines (NULL is a product).

    Counts are exact: a grouped count combines map-side, so even a product
    with a third of all lines costs one partial row per partition.  The
    total is read once as a scalar and applied as a literal threshold.
    """
    counts = lines.groupBy("product_key").agg(F.count(F.lit(1)).alias("line_count_est"))
    total = counts.agg(F.coalesce(F.sum("line_count_est"), F.lit(0)).alias("n")).first()["n"]
    return counts.where(F.col("line_count_est") >= F.lit(share * total)).select(
        "product_key",
        "line_count_est",
        (F.col("line_count_est") / F.lit(total)).alias("share_est"),
        F.lit(total).cast("bigint").alias("total_lines"),
    )


def approx_daily_visitors(events: DataFrame) -> DataFrame:
    """Estimated distinct devices and IP addresses per UTC day; exact event counts."""
    return events.groupBy(F.to_date("time_stamp").alias("date")).agg(
        F.approx_count_distinct("device_id", VISITOR_RSD).alias("devices_est"),
        F.approx_count_distinct("ip", VISITOR_RSD).alias("ips_est"),
        F.count(F.lit(1)).alias("events"),
    )
