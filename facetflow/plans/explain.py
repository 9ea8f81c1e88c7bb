"""Lookups that show how raw cart texts are read: prices and currencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetflow.functions import parse
from facetflow.operators import nested


def price_text_parse(events: DataFrame) -> DataFrame:
    """Every distinct cart price text over all events with its value and line count.

    Texts are counted first and parsed once per distinct text.
    """
    texts = events.select(F.explode("cart_products.price").alias("price_text"))
    counted = texts.groupBy("price_text").agg(F.count(F.lit(1)).alias("line_count"))
    return counted.select("price_text", parse.price_value(F.col("price_text")).alias("price_value"), "line_count")


def currency_resolution(events: DataFrame) -> DataFrame:
    """Per storefront and raw currency text of checkout lines: cleaned and resolved symbol."""
    lines = nested.explode_cart(nested.filter_checkouts(events), "current_url")
    pairs = lines.select(
        parse.storefront("current_url").alias("storefront"), F.col("line.currency").alias("raw_currency")
    )
    counted = pairs.groupBy("storefront", "raw_currency").agg(F.count(F.lit(1)).alias("line_count"))
    cleaned = parse.cleaned_currency(F.col("raw_currency"))
    return counted.select(
        "storefront",
        "raw_currency",
        cleaned.alias("cleaned_symbol"),
        parse.resolved_currency(F.col("storefront"), cleaned).alias("currency_symbol"),
        "line_count",
    )
