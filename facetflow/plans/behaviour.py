"""What customers buy together, what recommendations sell, and what brought them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetflow.functions import parse
from facetflow.functions.measures import money_sum
from facetflow.functions.text import utrim
from facetflow.operators.nested import explode_cart, filter_checkouts
from facetflow.plans.staging import UNKNOWN_TEXT


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with its lift over chance.

    Lift compares the orders that hold both products with the number to be
    expected if they were bought independently.
    """
    items = lines.where("order_key is not null and product_key is not null").select("order_key", "product_key").distinct()
    singles = items.groupBy("product_key").agg(F.count("*").alias("orders"))
    total = items.select(F.count_distinct("order_key")).first()[0]  # one number
    other = items.select("order_key", F.col("product_key").alias("product_b"))
    pairs = (
        items.withColumnRenamed("product_key", "product_a").join(other, "order_key").where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    )
    of = lambda side: singles.select(F.col("product_key").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    lift = F.col("orders_together") * F.lit(float(total)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")
    )


def recommendation_performance(events: DataFrame) -> DataFrame:
    """Per recommended product: shows, clicks, and clicking devices that bought it afterwards.

    Repeated deliveries of an event count once; a purchase counts from the
    moment of the device's first click on.
    """
    product = utrim("recommendation_product_id")
    shown = F.col("collection") == "recommendation_shown"
    clicked = F.col("collection") == "recommendation_clicked"
    rows = events.where(shown | clicked).where(product.rlike(r"^[0-9]+\z")).select(
        product.try_cast("bigint").alias("product_key"), "_id", "device_id", "time_stamp", clicked.alias("clicked")
    )
    counts = rows.groupBy("product_key").agg(
        F.count_distinct(F.when(~F.col("clicked"), F.col("_id"))).alias("shows"),
        F.count_distinct(F.when(F.col("clicked"), F.col("_id"))).alias("clicks"),
    )
    first_click = rows.where("clicked and device_id is not null").groupBy("product_key", "device_id").agg(F.min("time_stamp").alias("clicked_at"))
    last_purchase = (
        explode_cart(filter_checkouts(events).where("device_id is not null"), "device_id", "time_stamp")
        .groupBy(F.col("line.product_id").alias("product_key"), "device_id").agg(F.max("time_stamp").alias("bought_at"))
    )
    devices = first_click.join(last_purchase, ["product_key", "device_id"], "left").groupBy("product_key").agg(
        F.count("*").alias("clicking_devices"), F.count_if(F.col("bought_at") >= F.col("clicked_at")).alias("buying_devices")
    )
    none = F.lit(0).cast("bigint")
    return counts.join(devices, "product_key", "left").select(
        "product_key", "shows", "clicks", F.when(F.col("shows") > 0, F.col("clicks") / F.col("shows")).alias("click_rate"),
        F.coalesce("clicking_devices", none).alias("clicking_devices"), F.coalesce("buying_devices", none).alias("buying_devices"),
    )


def campaign_attribution(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and USD revenue per campaign that last brought the buyer's device to the shop.

    ``orders`` has order_key and revenue.  An order is credited to the latest
    event of its device, up to the order's first checkout, that names a
    source; without one it counts under 'XNA'.
    """
    checkouts = filter_checkouts(events).where(F.size("cart_products") > 0).select(
        parse.order_number("order_id").alias("order_key"), "device_id", "time_stamp"
    ).where("order_key is not null")
    first = checkouts.groupBy("order_key").agg(F.min("time_stamp").alias("time_stamp"))
    purchases = checkouts.where("device_id is not null").distinct().join(first, ["order_key", "time_stamp"])
    name = lambda c: F.lower(utrim(c))
    medium = F.when(name("utm_medium") == "", None).otherwise(name("utm_medium"))
    touches = events.where("device_id is not null").where(name("utm_source") != "").groupBy("device_id", "time_stamp").agg(
        F.min(F.struct(name("utm_source").alias("source"), F.coalesce(medium, F.lit(UNKNOWN_TEXT)).alias("medium"))).alias("named")
    )
    touch = F.struct("time_stamp", "named")
    timeline = touches.select("device_id", "time_stamp", touch.alias("touch"), F.lit(None).cast("bigint").alias("order_key")).unionByName(
        purchases.select("device_id", "time_stamp", "order_key"), allowMissingColumns=True
    )
    so_far = Window.partitionBy("device_id").orderBy("time_stamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    credited = timeline.withColumn("last", F.max("touch").over(so_far)).where("order_key is not null and last is not null")
    # The latest touch of all devices, and of several at that instant the smallest.
    chosen = credited.groupBy("order_key").agg(F.min(F.struct((-F.unix_micros("last.time_stamp")).alias("age"), "last.named")).alias("best"))
    return (
        orders.select("order_key", "revenue").join(chosen, "order_key", "left")
        .groupBy(F.coalesce("best.named.source", F.lit(UNKNOWN_TEXT)).alias("utm_source"), F.coalesce("best.named.medium", F.lit(UNKNOWN_TEXT)).alias("utm_medium"))
        .agg(F.count("*").alias("orders"), money_sum(F.col("revenue")).alias("revenue"))
    )
