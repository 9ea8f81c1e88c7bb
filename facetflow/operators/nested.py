"""Flattening nested carts.

Carts are ``array<struct<..., option: array<struct>>>``.  Flattening is a
generator over each row, so it is a narrow transformation: no shuffle, and
filters on event columns placed before it reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECKOUT_SUCCESS = "checkout_success"


def filter_checkouts(events: DataFrame, collection: str = CHECKOUT_SUCCESS) -> DataFrame:
    """Events of one exact type (case and spaces count)."""
    return events.where(F.col("collection") == F.lit(collection))


def explode_cart(events: DataFrame, *keep: str) -> DataFrame:
    """One row per cart line (column ``line``); empty or NULL carts vanish."""
    return events.select(*keep, F.explode("cart_products").alias("line"))


def explode_cart_outer(events: DataFrame, *keep: str) -> DataFrame:
    """One row per cart line with its ``position``; an empty or NULL cart gives one row with neither."""
    return events.select(*keep, F.posexplode_outer("cart_products").alias("position", "line"))


def explode_cart_options(events: DataFrame) -> DataFrame:
    """One row per option of every cart line (columns ``option_label``, ``value_label``).

    Only the option arrays of the cart are read, which lets the Parquet scan
    skip prices, currencies and product ids.
    """
    per_line = events.select(F.explode(F.col("cart_products.option")).alias("opts"))
    return per_line.select(F.explode("opts").alias("o")).select(
        F.col("o.option_label").alias("option_label"), F.col("o.value_label").alias("value_label")
    )


def option_value(line: Column, index: int) -> Column:
    """value_label of the line's option at 0-based ``index``; NULL if absent."""
    return F.get(line.getField("option"), index).getField("value_label")


def option_slots(first: Column, second: Column) -> tuple[Column, Column]:
    """(stone, alloy) labels from the first two options of a line.

    With no second label the first one is the alloy and there is no stone;
    otherwise the first is the stone and the second the alloy.
    """
    stone = F.when(second.isNull(), F.lit(None).cast("string")).otherwise(first)
    alloy = F.when(second.isNull(), first).otherwise(second)
    return stone, alloy
