"""Analytical reports over the sales fact and its dimensions.

As in ``marts``, the fact is first rolled up on the keys a report joins on;
the dimensions then attach labels to far fewer rows, and money is summed as a
decimal so the result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from facetflow.functions import parse
from facetflow.functions.measures import line_total, money_merged, money_sum, money_value
from facetflow.functions.text import utrim
from facetflow.operators.nested import explode_cart
from facetflow.operators.relational import rank_in_group
from facetflow.plans.marts import (
    INTERNAL_MARKER,
    external_only,
    fact_rollup,
    geographic_groups,
    known_country,
    with_country,
    with_date,
    with_email,
)
from facetflow.plans.staging import UNKNOWN_KEY, UNKNOWN_TEXT


def _kept_daily(fact: DataFrame, dates: DataFrame, users: DataFrame, keys: list[str], marker: str, *date_cols: str):
    """External users' fact totals per ``keys`` with a known date attached."""
    pre = fact_rollup(fact, ["date_key", "user_key", *keys])
    kept = external_only(with_email(with_date(pre, dates, *date_cols), users), F.col("email"), marker)
    return kept.where(F.col("date").isNotNull())


def order_summary(fact: DataFrame, dates: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per known order: first date, user, country, lines, units, USD value, currencies.

    The country is the smallest known country over all places matching the
    order's location keys; places are reduced to one candidate per key first,
    so joining them cannot repeat fact lines.
    """
    place = locations.groupBy("location_key").agg(
        F.min(F.when(F.col("country_name") != F.lit(UNKNOWN_TEXT), F.col("country_name"))).alias("known_country")
    )
    rows = (
        fact.where(F.col("order_key") != UNKNOWN_KEY)
        .join(dates.select("date_key", "date"), "date_key", "left")
        .join(place, "location_key", "left")
    )
    total = line_total(F.col("product_amount"), F.col("product_price_usd"))
    return rows.groupBy("order_key").agg(
        F.min("date").alias("first_date"),
        F.min("user_key").alias("user_key"),
        F.coalesce(F.min("known_country"), F.lit(UNKNOWN_TEXT)).alias("country_name"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("product_amount").alias("units"),
        money_sum(total).alias("revenue"),
        F.countDistinct("currency_symbol").alias("currencies"),
    )


def order_value_by_country(
    fact: DataFrame, locations: DataFrame, users: DataFrame, marker: str = INTERNAL_MARKER
) -> DataFrame:
    """Distinct orders, revenue and average order value per known country, external users only."""
    pre = fact_rollup(fact, ["location_key", "user_key", "order_key"])
    kept = known_country(with_country(external_only(with_email(pre, users), F.col("email"), marker), locations))
    agg = kept.groupBy("country_name").agg(
        F.countDistinct(F.when(F.col("order_key") != UNKNOWN_KEY, F.col("order_key"))).alias("orders"),
        money_merged(F.col("revenue")).alias("revenue"),
        F.sum("lines").cast("bigint").alias("lines"),
    )
    return agg.select(
        "country_name",
        "orders",
        money_value(F.col("revenue")).alias("revenue"),
        F.when(F.col("orders") > 0, money_value(F.col("revenue")) / F.col("orders")).alias("avg_order_value"),
        "lines",
    )


def top_products_per_country(
    fact: DataFrame, locations: DataFrame, users: DataFrame, top: int = 10, marker: str = INTERNAL_MARKER
) -> DataFrame:
    """Products ranked by USD revenue in each known country; ranks up to ``top``, ties included.

    The rank filter lets Spark cut each partition to its per-country top
    rows before the window's shuffle.
    """
    groups = geographic_groups(fact.where(F.col("product_key") != UNKNOWN_KEY), locations, users, marker)
    ranked = rank_in_group(groups, "country_name", money_value(F.col("revenue")), "revenue_rank")
    return ranked.where(F.col("revenue_rank") <= top).select(
        "country_name",
        "product_key",
        money_value(F.col("revenue")).alias("revenue_per_country"),
        F.col("lines").cast("bigint").alias("line_count"),
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
    )


def weekday_revenue(fact: DataFrame, dates: DataFrame, users: DataFrame, marker: str = INTERNAL_MARKER) -> DataFrame:
    """USD revenue, lines and active days per weekday name, external users only."""
    kept = _kept_daily(fact, dates, users, [], marker, "day_name", "is_weekend")
    return kept.groupBy("day_name").agg(
        F.bool_or("is_weekend").alias("is_weekend"),
        money_value(money_merged(F.col("revenue"))).alias("revenue"),
        F.sum("lines").cast("bigint").alias("line_count"),
        F.countDistinct("date").alias("days"),
    )


def weekly_revenue(fact: DataFrame, dates: DataFrame, users: DataFrame, marker: str = INTERNAL_MARKER) -> DataFrame:
    """USD revenue and lines per calendar year and ISO week, external users only."""
    kept = _kept_daily(fact, dates, users, [], marker, "year", "week_number")
    return kept.groupBy("year", "week_number").agg(
        money_value(money_merged(F.col("revenue"))).alias("revenue"),
        F.sum("lines").cast("bigint").alias("line_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def country_daily_revenue(
    fact: DataFrame, dates: DataFrame, locations: DataFrame, users: DataFrame, marker: str = INTERNAL_MARKER
) -> DataFrame:
    """USD revenue, lines and units per known country and day, external users only."""
    kept = _kept_daily(fact, dates, users, ["location_key"], marker)
    return (
        known_country(with_country(kept, locations))
        .groupBy("date", "country_name")
        .agg(
            money_value(money_merged(F.col("revenue"))).alias("revenue"),
            F.sum("lines").cast("bigint").alias("line_count"),
            F.sum("units").cast("bigint").alias("units"),
        )
    )


def internal_sales_share(
    fact: DataFrame, dates: DataFrame, users: DataFrame, marker: str = INTERNAL_MARKER
) -> DataFrame:
    """Per day: all lines, lines of internal users, lines without a user, and internal revenue.

    ``guest_internal`` tells whether the guest user -1 itself is internal,
    which removes every guest sale from the filtered reports.
    """
    pre = fact_rollup(fact, ["date_key", "user_key"])
    rows = with_email(with_date(pre, dates), users).where(F.col("date").isNotNull())
    internal = F.col("email").contains(marker)
    guest = users.where(F.col("user_key") == UNKNOWN_KEY).agg(
        F.coalesce(F.bool_or(F.col("user_unique_email_address").contains(marker)), F.lit(False)).alias("guest_internal")
    )
    daily = rows.groupBy("date").agg(
        F.sum("lines").cast("bigint").alias("total_lines"),
        F.coalesce(F.sum(F.when(internal, F.col("lines"))), F.lit(0)).cast("bigint").alias("internal_lines"),
        F.coalesce(F.sum(F.when(F.col("email").isNull(), F.col("lines"))), F.lit(0)).cast("bigint").alias(
            "unattributed_lines"
        ),
        F.coalesce(money_value(money_merged(F.when(internal, F.col("revenue")))), F.lit(0.0)).alias("internal_revenue"),
    )
    # One boolean for the whole table, read once on the driver.
    flag = bool(guest.first()["guest_internal"])
    return daily.select(
        "date", "total_lines", "internal_lines", "unattributed_lines", "internal_revenue",
        F.lit(flag).alias("guest_internal"),
    )


def _one_per_option(options: DataFrame, col: str) -> DataFrame:
    return options.where(F.col("option_key").isNotNull()).groupBy("option_key").agg(F.min(col).alias(col))


def revenue_by_alloy(fact: DataFrame, options: DataFrame, alloys: DataFrame) -> DataFrame:
    """Revenue, lines and units per alloy material and colour."""
    pre = fact_rollup(fact, ["option_key"])
    with_alloy = pre.join(_one_per_option(options, "alloy_key"), "option_key", "left").select(
        "revenue", "lines", "units", F.coalesce("alloy_key", F.lit(UNKNOWN_KEY).cast("bigint")).alias("alloy_key")
    )
    labelled = with_alloy.join(
        alloys.groupBy("alloy_key").agg(F.min("alloy_material").alias("m"), F.min("alloy_color").alias("c")),
        "alloy_key",
        "left",
    )
    return labelled.groupBy(
        F.coalesce("m", F.lit(UNKNOWN_TEXT)).alias("alloy_material"), F.coalesce("c", F.lit(UNKNOWN_TEXT)).alias("alloy_color")
    ).agg(
        money_value(money_merged(F.col("revenue"))).alias("revenue"),
        F.sum("lines").cast("bigint").alias("line_count"),
        F.sum("units").cast("bigint").alias("units"),
    )


def revenue_by_stone(fact: DataFrame, options: DataFrame, stones: DataFrame) -> DataFrame:
    """Revenue, lines and units per stone name."""
    pre = fact_rollup(fact, ["option_key"])
    with_stone = pre.join(_one_per_option(options, "stone_key"), "option_key", "left").select(
        "revenue", "lines", "units", F.coalesce("stone_key", F.lit(UNKNOWN_KEY).cast("bigint")).alias("stone_key")
    )
    labelled = with_stone.join(
        stones.where(F.col("stone_key").isNotNull()).groupBy("stone_key").agg(F.min("stone_name").alias("n")),
        "stone_key",
        "left",
    )
    return labelled.groupBy(F.coalesce("n", F.lit(UNKNOWN_TEXT)).alias("stone_name")).agg(
        money_value(money_merged(F.col("revenue"))).alias("revenue"),
        F.sum("lines").cast("bigint").alias("line_count"),
        F.sum("units").cast("bigint").alias("units"),
    )


def revenue_by_store(fact: DataFrame) -> DataFrame:
    """Revenue, lines and distinct known orders per store key of the fact."""
    total = line_total(F.col("product_amount"), F.col("product_price_usd"))
    return fact.groupBy("store_key").agg(
        money_sum(total).alias("revenue"),
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct(F.when(F.col("order_key") != UNKNOWN_KEY, F.col("order_key"))).alias("order_count"),
    )


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and joined lines per product category and type (every catalog row of a product counts)."""
    pre = fact_rollup(fact, ["product_key"])
    joined = pre.join(products.select("product_key", "category_name", "product_type_name"), "product_key", "left")
    return joined.groupBy(
        F.coalesce("category_name", F.lit(UNKNOWN_TEXT)).alias("category_name"),
        F.coalesce("product_type_name", F.lit(UNKNOWN_TEXT)).alias("product_type_name"),
    ).agg(money_value(money_merged(F.col("revenue"))).alias("revenue"), F.sum("lines").cast("bigint").alias("line_count"))


FUNNEL_STEPS = [("product_view", "viewed"), ("cart_add", "added"), ("checkout", "started"), ("checkout_success", "completed")]


def checkout_funnel(events: DataFrame) -> DataFrame:
    """Distinct devices per UTC day at each checkout step, and the completed share.

    Event types are compared trimmed and lower-cased.  Devices are first
    reduced to one row per (day, device) with a flag per step, so a device
    with many events costs one row, and the day totals are plain counts.
    """
    kind = F.lower(utrim("collection"))
    per_device = events.where(F.col("device_id").isNotNull()).groupBy(
        F.to_date("time_stamp").alias("date"), "device_id"
    ).agg(*[F.bool_or(F.coalesce(kind == F.lit(step), F.lit(False))).alias(name) for step, name in FUNNEL_STEPS])
    daily = per_device.groupBy("date").agg(
        F.count(F.lit(1)).alias("devices"), *[F.count_if(name).alias(f"{name}_devices") for _, name in FUNNEL_STEPS]
    )
    return daily.withColumn(
        "completion_rate",
        F.when(F.col("viewed_devices") > 0, F.col("completed_devices") / F.col("viewed_devices")),
    )


GUEST_KEYS = (UNKNOWN_KEY, 0)


def buyer_cohort_retention(
    fact: DataFrame, dates: DataFrame, users: DataFrame, marker: str = INTERNAL_MARKER
) -> DataFrame:
    """Registered external buyers per first-purchase month and month of activity.

    A buyer is a user other than the guest keys (-1, and 0 which guests also
    send) with a sales line on a known date; the cohort is the calendar
    month of the first such line.  For each cohort and ``months_since`` the
    report gives the buyers active that month, the cohort's size, their share
    (retention), revenue and lines.

    The guest keys, which own most lines, are dropped before anything
    shuffles; the fact is rolled up per (user, day) map-side, then per
    (user, month).  A user's cohort is a window minimum over their own
    months (at most one row per month, however much they buy), and the
    cohort's size is its month-0 buyer count, read from the small final
    aggregate, so the plan needs no join back and reads the fact once.
    """
    pre = fact_rollup(fact.where(~F.col("user_key").isin(*GUEST_KEYS)), ["user_key", "date_key"])
    kept = external_only(with_email(with_date(pre, dates), users), F.col("email"), marker)
    monthly = (
        kept.where(F.col("date").isNotNull())
        .groupBy("user_key", F.trunc("date", "month").alias("month"))
        .agg(money_merged(F.col("revenue")).alias("revenue"), F.sum("lines").alias("lines"))
    )
    tagged = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_key")))
    activity = tagged.groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")
    ).agg(
        F.count(F.lit(1)).alias("buyers"),
        money_value(money_merged(F.col("revenue"))).alias("revenue"),
        F.sum("lines").cast("bigint").alias("line_count"),
    )
    cohort_size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return activity.withColumn("cohort_buyers", cohort_size).select(
        "cohort_month",
        "months_since",
        "buyers",
        "cohort_buyers",
        (F.col("buyers") / F.col("cohort_buyers")).alias("retention"),
        "revenue",
        "line_count",
    )


def product_view_conversion(events: DataFrame) -> DataFrame:
    """Per product: views, distinct viewing devices, checkout lines, units and lines per view.

    Event types are compared trimmed and lower-cased, as in the funnel.
    Views are product_view events whose product id reads as an integer;
    purchases are the cart lines of checkout_success events.  Both sides are
    aggregated per product before they meet in a full outer join, so a
    product with a large share of the traffic collapses map-side, and
    products bought without a recorded view (or viewed, never bought) stay.
    """
    kind = F.lower(utrim("collection"))
    views = (
        events.where(kind == F.lit("product_view"))
        .select(parse.integer_of(utrim("product_id")).alias("product_key"), "device_id")
        .where(F.col("product_key").isNotNull())
    )
    per_device = views.groupBy("product_key", "device_id").agg(F.count(F.lit(1)).alias("n"))
    viewed = per_device.groupBy("product_key").agg(F.sum("n").alias("views"), F.count("device_id").alias("viewers"))
    lines = explode_cart(events.where(kind == F.lit("checkout_success"))).select(
        F.col("line.product_id").alias("product_key"), F.col("line.amount").alias("amount")
    )
    bought = (
        lines.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.count(F.lit(1)).alias("checkout_lines"), F.sum("amount").alias("units"))
    )
    joined = viewed.join(bought, "product_key", "full")
    views_n = F.coalesce("views", F.lit(0)).cast("bigint")
    lines_n = F.coalesce("checkout_lines", F.lit(0)).cast("bigint")
    return joined.select(
        "product_key",
        views_n.alias("views"),
        F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"),
        lines_n.alias("checkout_lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.when(views_n > 0, lines_n / views_n).alias("lines_per_view"),
    )


SESSION_GAP_MINUTES = 30


def session_cart_abandonment(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per UTC day of session start: device sessions, those with a cart add, completed and abandoned ones.

    A device's events form one session until a pause of ``gap_minutes`` or
    more.  An abandoned session added to the cart and completed no checkout;
    event types are compared trimmed and lower-cased.

    Events are first collapsed to one row per (device, minute) with the
    minute's first and last time stamps, combined map-side.  Events inside a
    minute are always in one session, and consecutive minutes are split
    exactly when the next minute's first event comes ``gap_minutes`` or more
    after the previous minute's last, so the sessions are the same as over
    single events while a device -- even one sending a large share of all
    traffic -- has at most 1,440 rows per day in the per-device window.
    """
    kind = F.lower(utrim("collection"))
    per_minute = (
        events.where(F.col("device_id").isNotNull())
        .groupBy("device_id", F.date_trunc("minute", "time_stamp").alias("minute"))
        .agg(
            F.min("time_stamp").alias("first_ts"),
            F.max("time_stamp").alias("last_ts"),
            F.bool_or(F.coalesce(kind == F.lit("cart_add"), F.lit(False))).alias("added"),
            F.bool_or(F.coalesce(kind == F.lit("checkout_success"), F.lit(False))).alias("completed"),
        )
    )
    by_time = Window.partitionBy("device_id").orderBy("minute")
    pause = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(by_time))
    starts = per_minute.withColumn(
        "new_session", F.coalesce(pause >= F.lit(gap_minutes * 60 * 1_000_000), F.lit(True)).cast("int")
    )
    numbered = starts.withColumn(
        "session_no", F.sum("new_session").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    sessions = numbered.groupBy("device_id", "session_no").agg(
        F.min("first_ts").alias("start"), F.bool_or("added").alias("added"), F.bool_or("completed").alias("completed")
    )
    daily = sessions.groupBy(F.to_date("start").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("added").alias("cart_sessions"),
        F.count_if("completed").alias("completed_sessions"),
        F.count_if(F.col("added") & ~F.col("completed")).alias("abandoned_sessions"),
    )
    return daily.withColumn(
        "abandonment_rate",
        F.when(F.col("cart_sessions") > 0, F.col("abandoned_sessions") / F.col("cart_sessions")),
    )


def customer_lifetime_value(
    fact: DataFrame, dates: DataFrame, users: DataFrame, marker: str = INTERNAL_MARKER
) -> DataFrame:
    """Per registered external buyer: email, orders, lines, units, USD revenue, first and last purchase day.

    Buyers are users other than the guest keys with a sales line on a known
    date, internal users and users without an email left out as in the
    marts.  The fact is rolled up per (user, day, order) map-side before the
    joins, so each buyer's history reaches the final grouping as at most one
    row per order and day.
    """
    pre = fact_rollup(fact.where(~F.col("user_key").isin(*GUEST_KEYS)), ["user_key", "date_key", "order_key"])
    kept = external_only(with_email(with_date(pre, dates), users), F.col("email"), marker).where(
        F.col("date").isNotNull()
    )
    return kept.groupBy("user_key", "email").agg(
        F.countDistinct(F.when(F.col("order_key") != UNKNOWN_KEY, F.col("order_key"))).alias("orders"),
        F.sum("lines").cast("bigint").alias("line_count"),
        F.sum("units").cast("bigint").alias("units"),
        money_value(money_merged(F.col("revenue"))).alias("revenue"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.countDistinct("date").alias("active_days"),
    )
