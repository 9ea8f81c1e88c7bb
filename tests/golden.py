"""A hand-computed seven-event scenario covering every cleansing rule.

All rows are made up for the tests.  Expected values were worked out by hand
from the warehouse's rules (see test_golden.py).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from facetflow.sources import schemas

UTC = dt.timezone.utc
EVENT_FIELDS = [f.name for f in schemas.TRACKING_EVENTS.fields]
CRAWL_FIELDS = [f.name for f in schemas.PRODUCT_CRAWL.fields]


def line(product, amount, price, currency, options=()):
    return (product, amount, price, currency, [(None, label, None, value) for label, value in options])


E1_OPTIONS = [("diamond", "Pink-Saphire"), ("alloy", "Weißgold 585")]


def event(_id, ts, ip, user, email, site, order, cart, collection="checkout_success", product=None, device=None):
    row = dict.fromkeys(EVENT_FIELDS)
    row.update(
        _id=_id,
        time_stamp=ts,
        ip=ip,
        user_id_db=user,
        email_address=email,
        store_id="1",
        local_time=ts.strftime("%Y-%m-%d %H:%M:%S"),
        current_url=f"https://shop.example{site}/checkout/",
        collection=collection,
        product_id=product,
        order_id=order,
        cart_products=cart,
        device_id=device,
    )
    return tuple(row[f] for f in EVENT_FIELDS)


def t(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2021, 1, day, hour, 0, 0, tzinfo=UTC)


def golden_events(spark: SparkSession, extra=(), replace=None):
    rows = {
        "e1": event("e1", t(1, 10), "192.0.2.1", "1", "a@example.com", ".de", "100.0",
                    [line(10, 1, "1.000,00", "€", E1_OPTIONS), line(10, 2, "", "€", E1_OPTIONS)]),
        "e2": event("e2", t(1, 11), "192.0.2.2", "1", "", ".de", "101", [line(10, 1, "200,00", "", [("alloy", "Gelbgold 375")])]),
        "e3": event("e3", t(3, 9), "192.0.2.1", "", "", ".de", "102", [line(10, 1, "80", "€"), line(20, 2, "40,00", "€")]),
        "e4": event("e4", t(3, 10), "192.0.2.3", "2", "b@example.com", ".se", "103", [line(20, 1, "1,600.00", "kr")]),
        "e5": event("e5", t(3, 11), "192.0.2.1", "3", "qa@staff.example", ".de", "104", [line(20, 1, "400", "€")]),
        "e6": event("e6", t(3, 12), "192.0.2.9", "2", "b@example.com", ".com", "105", [line(30, 1, "70", "$")]),
        "e7": event("e7", t(4, 8), "192.0.2.4", "-", "-", ".com", None, [], collection="product_view", product="50"),
    }
    if replace:
        rows.update(replace)
    return spark.createDataFrame(list(rows.values()) + list(extra), schemas.TRACKING_EVENTS)


def golden_geo(spark: SparkSession):
    rows = [
        ("192.0.2.1", "DE", "Germany", "Berlin", "Berlin", "52.5", "13.4", "10115"),
        ("192.0.2.2", " de ", " germany", "berlin ", " Berlin", "52.5", "13.4", None),
        ("192.0.2.3", "SE", "Sweden", "Stockholm", "Stockholm", "59.3", "18.1", "11120"),
        ("192.0.2.4", "-", "-", "-", "-", "0", "0", None),
    ]
    return spark.createDataFrame(rows, schemas.IP_GEO)


def golden_rates(spark: SparkSession, extra=()):
    rows = [
        ("Germany", "DE", "€", "Euro", 1.25),
        ("Austria", "AT", "€", "Euro", 1.25),
        ("United States", "US", "$", "US Dollar", 1.0),
        ("Sweden", "SE", "SEKr", "Swedish Krona", 0.125),
    ] + list(extra)
    return spark.createDataFrame(rows, schemas.CURRENCY_RATES)


def crawl_row(product_id, name, sku="SKU", **kw):
    row = dict.fromkeys(CRAWL_FIELDS)
    row.update(url=f"https://shop.example.de/p{product_id}", product_id=product_id, name=name, sku=sku,
               attribute_set_id=1, attribute_set="ring", collection="Classic", collection_id="4380,12",
               product_type="Ring", product_type_value="1", category="12", category_name="Rings", gender="female")
    row.update(kw)
    return tuple(row[f] for f in CRAWL_FIELDS)


def golden_crawl(spark: SparkSession, ring_b_sku="SKU"):
    rows = [
        crawl_row(10, "Ring A"),
        crawl_row(10, "Ring B", sku=ring_b_sku),
        crawl_row(20, "Pendant", sku="P20"),
        crawl_row(40, "Bracelet", sku="B40", gender="false", collection=" - "),
        crawl_row(None, "Nameless"),
    ]
    return spark.createDataFrame(rows, schemas.PRODUCT_CRAWL)
