"""Declared schemas of the raw sources.

Sources are read under these schemas, never by inference: a file whose
columns cannot be read as the declared types fails the read.  Every field is
nullable so that quality checks can see bad rows instead of losing them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

CART_OPTION = T.StructType(
    [
        T.StructField("option_id", _S),
        T.StructField("option_label", _S),
        T.StructField("value_id", _S),
        T.StructField("value_label", _S),
    ]
)

CART_LINE = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("amount", T.LongType()),
        T.StructField("price", _S),
        T.StructField("currency", _S),
        T.StructField("option", T.ArrayType(CART_OPTION)),
    ]
)


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, _S) for n in names]


# One delivered tracker event; 32 columns in delivery order.
TRACKING_EVENTS = T.StructType(
    _strings("_id")
    + [T.StructField("time_stamp", T.TimestampType())]
    + _strings(
        "ip", "user_agent", "resolution", "user_id_db", "device_id", "api_version",
        "store_id", "local_time", "show_recommendation", "current_url", "referrer_url",
        "email_address", "recommendation", "utm_source", "utm_medium", "collection",
        "product_id", "option", "order_id",
    )
    + [T.StructField("cart_products", T.ArrayType(CART_LINE))]
    + _strings(
        "cat_id", "collect_id", "key_search", "price", "currency", "is_paypal",
        "viewing_product_id", "recommendation_product_id",
        "recommendation_product_position", "recommendation_clicked_position",
    )
)

# One crawled product page; 27 columns.
PRODUCT_CRAWL = T.StructType(
    _strings("url")
    + [T.StructField("product_id", T.LongType())]
    + _strings("name", "sku")
    + [T.StructField("attribute_set_id", T.LongType())]
    + _strings(
        "attribute_set", "type_id", "price", "min_price", "max_price",
        "min_price_format", "max_price_format", "gold_weight", "none_metal_weight",
        "fixed_silver_weight", "material_design", "qty", "collection", "collection_id",
        "product_type", "product_type_value", "category", "category_name", "store_code",
        "show_popup_quantity_eternity", "visible_contents", "gender",
    )
)

# One resolved IP address; 8 text columns.
IP_GEO = T.StructType(
    _strings("ip", "country_short", "country_long", "region", "city", "latitude", "longitude", "zipcode")
)

# One country's currency and its USD rate.
CURRENCY_RATES = T.StructType(
    _strings("country_name", "country_code", "currency_symbol", "currency_name")
    + [T.StructField("exchange_rate_to_usd", T.DoubleType())]
)

# One dated quote of a country's currency.
CURRENCY_RATE_QUOTES = T.StructType(
    _strings("currency_code")
    + [T.StructField("valid_from", T.TimestampType())]
    + _strings("country_name", "country_code", "currency_symbol", "currency_name")
    + [T.StructField("exchange_rate_to_usd", T.DoubleType())]
)

SOURCE_SCHEMAS = {
    "tracking_events": TRACKING_EVENTS,
    "product_crawl": PRODUCT_CRAWL,
    "ip_geo": IP_GEO,
    "currency_rates": CURRENCY_RATES,
    "currency_rate_quotes": CURRENCY_RATE_QUOTES,
}
