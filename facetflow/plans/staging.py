"""Staging models: cleansed, typed and keyed views of the raw sources.

Nothing here is stored; dimensions, the fact and the diagnostics are built on
these DataFrames and Catalyst inlines them into one plan per job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetflow.functions import labels, parse
from facetflow.functions.keys import surrogate_key
from facetflow.functions.measures import money_mean
from facetflow.functions.text import blank_to, utrim
from facetflow.operators import nested
from facetflow.operators.relational import append_unknown_member

UNKNOWN_KEY = -1
UNKNOWN_TEXT = "XNA"
UNKNOWN_LOCAL_TIME = "1900-01-01 00:00:00"


def utc_instant(ts: dt.datetime | str) -> Column:
    """A run time as a timestamp literal; naive datetimes are taken as UTC."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    text = ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.lit(text).cast("timestamp")


def _lit_long(v: int | None) -> Column:
    return F.lit(v).cast("bigint")


def date_key(ts: Column) -> Column:
    """UTC date of an instant as a yyyyMMdd bigint."""
    return F.date_format(F.to_date(ts), "yyyyMMdd").cast("bigint")


# ---------------------------------------------------------------- rates


def rate_lookup(rates: DataFrame) -> DataFrame:
    """Distinct (symbol, USD rate) pairs that sales conversion joins on.

    Rows without a symbol and the 'RD$' row are dropped; symbols lose digits,
    commas, white space and apostrophes but keep dots and invisible format
    characters.  A symbol with k different rates appears k times.
    """
    return (
        rates.where(F.col("currency_symbol").isNotNull() & (F.col("currency_symbol") != F.lit("RD$")))
        .select(
            parse.cleaned_rate_symbol("currency_symbol").alias("currency_symbol"),
            F.col("exchange_rate_to_usd"),
        )
        .distinct()
    )


# ---------------------------------------------------------------- location


def stg_location(ip_geo: DataFrame) -> DataFrame:
    """One keyed, cleansed place row per resolved IP address."""

    def place(c: str) -> Column:
        return F.upper(blank_to(F.coalesce(F.col(c), F.lit("-")), UNKNOWN_TEXT))

    cleaned = ip_geo.select(
        F.col("ip").alias("ip_address"),
        place("country_short").alias("country_short_name"),
        place("country_long").alias("country_name"),
        place("region").alias("region_name"),
        place("city").alias("city_name"),
    )
    return cleaned.select(
        surrogate_key(F.col("country_name"), F.col("region_name"), F.col("city_name")).alias("location_key"),
        "ip_address",
        "country_short_name",
        "country_name",
        "region_name",
        "city_name",
    )


# ---------------------------------------------------------------- checkout lines

CHECKOUT_LINE_COLUMNS = [
    "event_id", "date_key", "local_time", "user_key", "store_key", "ip_address", "storefront",
    "order_key", "product_key", "product_amount", "product_price", "currency_symbol", "option_1", "option_2",
]


def checkout_cart_rows(events: DataFrame) -> DataFrame:
    """Cart elements of every checkout_success event, typed and cleansed.

    An event with an empty or NULL cart gives one row with ``has_line``
    false, which the option pairs need and checkout lines drop.  Both are
    derived from this one flattening, so the cart column is read once for
    them (and a build materializes it once).
    """
    raw_cols = [
        "_id", "time_stamp", "local_time", "user_id_db", "store_id", "ip", "current_url", "order_id",
    ]
    rows = nested.explode_cart_outer(nested.filter_checkouts(events), *raw_cols)
    line = F.col("line")
    # Texts that several outputs read are computed once here; Spark keeps this
    # projection separate because its expressions are reused and not cheap.
    prepared = rows.select(
        *raw_cols,
        F.col("position").isNotNull().alias("has_line"),
        line.getField("product_id").alias("product_key"),
        line.getField("amount").alias("product_amount"),
        line.getField("price").alias("raw_price"),
        line.getField("currency").alias("raw_currency"),
        nested.option_value(line, 0).alias("option_1"),
        nested.option_value(line, 1).alias("option_2"),
        parse.storefront("current_url").alias("_front"),
        parse.cleaned_currency(line.getField("currency")).alias("_cleaned"),
        parse.normalized_price_text(line.getField("price")).alias("_price_text"),
        utrim("local_time").alias("_local"),
        utrim("user_id_db").alias("_user"),
        utrim("order_id").alias("_order"),
    )
    return prepared.select(
        F.col("_id").alias("event_id"),
        date_key(F.col("time_stamp")).alias("date_key"),
        parse.wall_time_of(F.col("_local")).alias("local_time"),
        parse.integer_of(F.col("_user")).alias("user_key"),
        parse.store_number("store_id").alias("store_key"),
        F.col("ip").alias("ip_address"),
        F.col("_front").alias("storefront"),
        parse.rounded_of(F.col("_order")).alias("order_key"),
        "product_key",
        "product_amount",
        parse.decimal_of(F.col("_price_text")).alias("product_price"),
        parse.resolved_currency(F.col("_front"), F.col("_cleaned")).alias("currency_symbol"),
        "option_1",
        "option_2",
        "has_line",
        F.col("user_id_db").alias("raw_user_id_db"),
        F.col("store_id").alias("raw_store_id"),
        F.col("order_id").alias("raw_order_id"),
        F.col("local_time").alias("raw_local_time"),
        F.col("current_url").alias("raw_current_url"),
        "raw_price",
        "raw_currency",
    )


RAW_COLUMNS = [
    "raw_user_id_db", "raw_store_id", "raw_order_id", "raw_local_time", "raw_current_url", "raw_price", "raw_currency",
]


def lines_of(cart_rows: DataFrame, with_raw: bool = False) -> DataFrame:
    """Checkout lines from checkout cart rows (rows of empty carts dropped)."""
    cols = CHECKOUT_LINE_COLUMNS + (RAW_COLUMNS if with_raw else [])
    return cart_rows.where(F.col("has_line")).select(*cols)


def checkout_lines(events: DataFrame, with_raw: bool = False) -> DataFrame:
    """Typed, cleansed cart lines of every checkout_success event.

    One row per cart element; repeated events repeat their lines.  With
    ``with_raw`` the raw event and cart texts are kept next to their readings
    (``raw_*`` columns) for diagnostics.
    """
    return lines_of(checkout_cart_rows(events), with_raw)


# ---------------------------------------------------------------- members


def event_members(events: DataFrame) -> DataFrame:
    """Users with their emails, stores and viewed products that events name, from one scan.

    One row per distinct (user, email), store id and viewed product id, as raw
    texts; ``is_user``, ``is_store`` or ``is_viewed`` says which, and the other
    texts are NULL.  ``first_day`` and ``last_day`` are the UTC dates of the
    earliest and latest event.  A job that needs several of them passes these
    few rows on instead of the events.
    """
    day = F.to_date("time_stamp")
    return events.groupingSets(
        [["user_id_db", "email_address"], ["store_id"], ["product_id"]],
        "user_id_db", "email_address", "store_id", "product_id",
    ).agg(
        (F.grouping("user_id_db") == 0).alias("is_user"),
        (F.grouping("store_id") == 0).alias("is_store"),
        (F.grouping("product_id") == 0).alias("is_viewed"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )


# ---------------------------------------------------------------- users


def stg_user(events: DataFrame) -> DataFrame:
    """One email per user over all events; -1 stands for guests.

    Distinct (user, email) pairs are formed before NULLs are defaulted, so a
    NULL and a blank email are two 'XNA' entries.  The choice per user is the
    smallest entry by binary order, or the next one when the smallest is a
    single 'XNA' — computed with plain aggregates, so the guest user, which
    carries a large share of all rows, is combined map-side instead of being
    gathered into one array.
    """
    user = blank_to("user_id_db", None)
    user = F.when(utrim("user_id_db").isin("", "-"), _lit_long(UNKNOWN_KEY)).otherwise(
        parse.strict_long(user, "user_id_db")
    )
    pairs = events.select(
        user.alias("user_key"), blank_to("email_address", UNKNOWN_TEXT).alias("email")
    ).distinct()
    entries = pairs.select(
        F.coalesce("user_key", _lit_long(UNKNOWN_KEY)).alias("user_key"),
        F.coalesce("email", F.lit(UNKNOWN_TEXT)).alias("email"),
    )
    per_user = entries.groupBy("user_key").agg(
        F.min("email").alias("smallest"),
        F.count_if(F.col("email") == F.lit(UNKNOWN_TEXT)).alias("unknowns"),
        F.min(F.when(F.col("email") != F.lit(UNKNOWN_TEXT), F.col("email"))).alias("smallest_known"),
    )
    chosen = (
        F.when(F.col("smallest") != F.lit(UNKNOWN_TEXT), F.col("smallest"))
        .when(F.col("unknowns") >= 2, F.lit(UNKNOWN_TEXT))
        .otherwise(F.coalesce("smallest_known", F.lit(UNKNOWN_TEXT)))
    )
    return per_user.select("user_key", chosen.alias("user_unique_email_address"))


# ---------------------------------------------------------------- products


def product_universe(events: DataFrame, views: DataFrame | None = None) -> DataFrame:
    """Every product id events mention, with where it was seen.

    Cart ids come from every cart line of every event; viewed ids are the
    top-level product ids, read strictly as integers (other text fails the
    job).  NULL is kept as one product.  ``views`` holds the top-level ids if
    they are already collected.
    """
    views = events if views is None else views
    in_cart = events.select(F.explode("cart_products.product_id").alias("product_key")).select(
        "product_key", F.lit(True).alias("in_cart"), F.lit(False).alias("viewed")
    )
    viewed = views.select(parse.strict_long(F.col("product_id"), "product_id").alias("product_key")).select(
        "product_key", F.lit(False).alias("in_cart"), F.lit(True).alias("viewed")
    )
    return (
        in_cart.unionByName(viewed)
        .groupBy("product_key")
        .agg(F.bool_or("in_cart").alias("in_cart"), F.bool_or("viewed").alias("viewed"))
    )


def stg_products(events: DataFrame, crawl: DataFrame, views: DataFrame | None = None) -> DataFrame:
    """Every product known from events or the crawl with collapsed attributes.

    Crawled pages are grouped per product and attribute combination, keeping
    the smallest product and category name; the event universe is full-outer
    joined on the product key, so products never crawled or never sold stay.
    """
    universe = product_universe(events, views).select("product_key")
    pages = crawl.where(F.col("product_id").isNotNull()).select(
        F.col("product_id").alias("product_key"),
        F.col("name"),
        F.col("sku").alias("product_sku_name"),
        F.col("attribute_set_id"),
        F.col("attribute_set").alias("attribute_set_name"),
        parse.strict_long(F.substring("collection_id", 1, 4), "collection_id").alias("collection_id"),
        F.col("collection").alias("collection_raw"),
        parse.strict_long(F.col("product_type_value"), "product_type_value").alias("product_type_id"),
        F.col("product_type").alias("product_type_name"),
        parse.strict_long(F.col("category"), "category").alias("category_id"),
        F.col("category_name").alias("category_name_raw"),
        F.col("gender").alias("gender_raw"),
    )
    catalog = pages.groupBy(
        "product_key", "product_sku_name", "gender_raw", "category_id", "attribute_set_id",
        "attribute_set_name", "collection_id", "collection_raw", "product_type_id", "product_type_name",
    ).agg(F.min("name").alias("product_name"), F.min("category_name_raw").alias("category_name"))
    joined = universe.join(catalog, "product_key", "full")
    collection = F.when(utrim("collection_raw").isin("", "-"), F.lit(None).cast("string")).otherwise(
        utrim("collection_raw")
    )
    gender = F.when(F.col("gender_raw") == F.lit("false"), F.lit(None).cast("string")).otherwise(F.col("gender_raw"))
    return joined.select(
        "product_key", "product_name", "product_sku_name", "attribute_set_id", "attribute_set_name",
        "collection_id", collection.alias("collection_name"), "product_type_id", "product_type_name",
        "category_id", "category_name", gender.alias("gender"),
    )


# ---------------------------------------------------------------- options


STONE_LABEL = "diamond"
ALLOY_LABEL = "alloy"


# Bits of option_values' ``kinds`` mask: the option kinds a value label appeared under.
STONE_BIT, ALLOY_BIT = 1, 2


def option_values(events: DataFrame) -> DataFrame:
    """Distinct raw value labels of stone and alloy options over all carts.

    One row per value label with ``kinds``, a bit mask of the option kinds
    it appeared under (STONE_BIT, ALLOY_BIT).  Stones and alloys both filter
    on that one aggregate column: the filter cannot be pushed below the
    aggregation and column pruning cannot split it, so a plan needing both
    scans the option arrays once and reuses the shuffle.
    """
    opts = nested.explode_cart_options(events).where(F.col("option_label").isin(STONE_LABEL, ALLOY_LABEL))
    kind = F.when(F.col("option_label") == F.lit(STONE_LABEL), F.lit(STONE_BIT)).otherwise(F.lit(ALLOY_BIT))
    return merge_option_values(opts.select("value_label", kind.alias("kinds")))


def merge_option_values(values: DataFrame) -> DataFrame:
    """Combine (value_label, kinds) rows into one row per value label.

    The label is returned as an aggregate of its own group (max of one
    value) rather than as the grouping column, so filters that consumers
    derive from their normalized names stay above the shared aggregation.
    """
    return values.groupBy(F.col("value_label").alias("group_label")).agg(
        F.max("value_label").alias("value_label"), F.bit_or("kinds").alias("kinds")
    ).drop("group_label")


def _has_kind(bit: int) -> Column:
    return F.col("kinds").bitwiseAND(F.lit(bit)) != F.lit(0)


def stg_stone(events: DataFrame, values: DataFrame | None = None) -> DataFrame:
    """Distinct normalized diamond-option labels over all carts, keyed, plus (-1, 'XNA')."""
    values = option_values(events) if values is None else values
    opts = values.where(_has_kind(STONE_BIT))
    names = opts.select(labels.option_label("value_label", repair_sapphire=True).alias("stone_name")).distinct()
    keyed = names.select(surrogate_key(F.col("stone_name")).alias("stone_key"), "stone_name")
    return append_unknown_member(keyed, {"stone_key": UNKNOWN_KEY, "stone_name": UNKNOWN_TEXT})


def stg_alloy(events: DataFrame, values: DataFrame | None = None) -> DataFrame:
    """Distinct normalized alloy labels, classified and keyed, plus an unknown row."""
    values = option_values(events) if values is None else values
    opts = values.where(_has_kind(ALLOY_BIT))
    names = opts.select(labels.option_label("value_label", repair_sapphire=False).alias("alloy_name")).distinct()
    fineness = labels.alloy_fineness(F.col("alloy_name"))
    classified = names.select(
        surrogate_key(F.col("alloy_name")).alias("alloy_key"),
        "alloy_name",
        F.coalesce(fineness, F.lit(UNKNOWN_TEXT)).alias("alloy_fineness"),
        F.coalesce(labels.alloy_material(F.col("alloy_name"), fineness), F.lit(UNKNOWN_TEXT)).alias("alloy_material"),
        F.coalesce(labels.alloy_colour(F.col("alloy_name")), F.lit(UNKNOWN_TEXT)).alias("alloy_color"),
    )
    return append_unknown_member(
        classified,
        {"alloy_key": UNKNOWN_KEY, **{c: UNKNOWN_TEXT for c in ("alloy_name", "alloy_fineness", "alloy_material", "alloy_color")}},
    )


def checkout_option_pairs(events: DataFrame, cart_rows: DataFrame | None = None) -> DataFrame:
    """(stone_option, alloy_option) per checkout line, one all-'XNA' pair per empty cart.

    Both slots get the sapphire repair; NULL becomes 'XNA'.
    """
    rows = checkout_cart_rows(events) if cart_rows is None else cart_rows
    stone, alloy = nested.option_slots(F.col("option_1"), F.col("option_2"))
    return rows.select(
        F.coalesce(labels.option_label(stone, True), F.lit(UNKNOWN_TEXT)).alias("stone_option"),
        F.coalesce(labels.option_label(alloy, True), F.lit(UNKNOWN_TEXT)).alias("alloy_option"),
    )


def option_key(stone_key: Column, alloy_key: Column) -> Column:
    """Key of a (stone, alloy) pair from its part keys before defaulting.

    -1 when both parts are the unknown member; NULL when either lookup failed.
    """
    both_unknown = (stone_key == UNKNOWN_KEY) & (alloy_key == UNKNOWN_KEY)
    return F.when(both_unknown, _lit_long(UNKNOWN_KEY)).otherwise(surrogate_key(stone_key, alloy_key))


def _stone_lookup(stones: DataFrame, label_col: str) -> DataFrame:
    return stones.where(F.col("stone_name").isNotNull()).select(F.col("stone_name").alias(label_col), "stone_key")


def _alloy_lookup(alloys: DataFrame, label_col: str) -> DataFrame:
    return alloys.where(F.col("alloy_name").isNotNull()).select(F.col("alloy_name").alias(label_col), "alloy_key")


def stg_option(
    events: DataFrame, stones: DataFrame, alloys: DataFrame, cart_rows: DataFrame | None = None
) -> DataFrame:
    """Keyed (stone, alloy) label pairs seen at checkout.

    Keys are looked up by label; a failed lookup leaves the option key NULL.
    The option key hashes the two part keys before they are defaulted, and is
    -1 for the all-unknown pair.
    """
    pairs = checkout_option_pairs(events, cart_rows).distinct()
    joined = pairs.join(_stone_lookup(stones, "stone_option"), "stone_option", "left").join(
        _alloy_lookup(alloys, "alloy_option"), "alloy_option", "left"
    )
    return joined.select(
        option_key(F.col("stone_key"), F.col("alloy_key")).alias("option_key"),
        F.coalesce("stone_key", _lit_long(UNKNOWN_KEY)).alias("stone_key"),
        F.coalesce("alloy_key", _lit_long(UNKNOWN_KEY)).alias("alloy_key"),
        "stone_option",
        "alloy_option",
    )


# ---------------------------------------------------------------- sales

SALES_COLUMNS = [
    "sales_order_key", "date_key", "user_key", "store_key", "location_key", "order_key", "product_key",
    "option_key", "local_time", "ip_address", "currency_symbol", "product_amount", "product_unit_price",
    "exchange_rate_to_usd", "product_price_usd", "created_at_utc",
]

# The unknown sales line: every key -1, texts 'XNA', measures 0, local time 1900-01-01.
SALES_UNKNOWN_ROW = {
    **{c: UNKNOWN_KEY for c in ("sales_order_key", "date_key", "user_key", "store_key", "location_key", "order_key",
                                "product_key", "option_key")},
    "local_time": UNKNOWN_LOCAL_TIME, "ip_address": UNKNOWN_TEXT, "currency_symbol": UNKNOWN_TEXT,
    "product_amount": 0, "product_unit_price": 0.0, "exchange_rate_to_usd": 0.0, "product_price_usd": 0.0,
    "created_at_utc": None,
}

SALES_GRAIN = [
    "date_key", "user_key", "ip_address", "store_key", "order_key", "product_key", "local_time",
    "stone_option", "alloy_option", "currency_symbol",
]


def collapse_order_lines(lines: DataFrame) -> DataFrame:
    """Checkout lines collapsed to the sales grain.

    Quantities are summed and the unit price is the mean of the non-NULL,
    non-zero prices.  Stones get the sapphire repair, alloys do not; NULL
    labels become 'XNA'.
    """
    stone, alloy = nested.option_slots(F.col("option_1"), F.col("option_2"))
    labelled = lines.select(
        "date_key", "user_key", "ip_address", "store_key", "order_key", "product_key", "local_time",
        F.coalesce(labels.option_label(stone, True), F.lit(UNKNOWN_TEXT)).alias("stone_option"),
        F.coalesce(labels.option_label(alloy, False), F.lit(UNKNOWN_TEXT)).alias("alloy_option"),
        "currency_symbol", "product_amount", "product_price",
    )
    nonzero = F.when(F.col("product_price") != 0, F.col("product_price"))
    return labelled.groupBy(*SALES_GRAIN).agg(
        F.sum("product_amount").alias("product_amount"),
        money_mean(nonzero).alias("product_unit_price"),
    )


def stg_sales_order(
    lines: DataFrame,
    locations: DataFrame,
    rates: DataFrame,
    stones: DataFrame,
    alloys: DataFrame,
    run_ts: dt.datetime,
) -> DataFrame:
    """Sales lines in USD at order-product grain, keyed, defaulted and stamped.

    ``lines`` are checkout lines, ``locations`` stg_location, ``rates``
    rate_lookup (or rates per day, with a ``date_key``), ``stones`` and ``alloys`` stg_stone and stg_alloy.  Lines are
    collapsed first and located, converted and linked afterwards: the location
    of a line depends only on its IP address, so joining after the
    aggregation gives the same rows while the joins see far fewer of them.

    The option key is stg_option's key for the line's label pair.  Every
    line's own pair (both labels sapphire-repaired) is one of stg_option's
    pairs, so that key follows from the two labels and the stone and alloy
    names alone -- except that a sales alloy label still containing
    'saphire' (sales do not repair alloys) matches no pair and has no key.
    The fact therefore joins the two small label tables instead of
    re-reading every checkout cart for the pair table.
    """
    grouped = collapse_order_lines(lines)
    ip_keys = locations.select("ip_address", "location_key").distinct()
    located = grouped.join(ip_keys, "ip_address", "left")
    by = [c for c in ("currency_symbol", "date_key") if c in rates.columns]
    converted = located.join(rates.select(*by, "exchange_rate_to_usd"), by, "left")
    linked = (
        converted.join(_stone_lookup(stones, "stone_option"), "stone_option", "left")
        .join(_alloy_lookup(alloys, "alloy_option"), "alloy_option", "left")
        .withColumn(
            "option_key",
            F.when(F.col("alloy_option").contains("saphire"), F.lit(None).cast("bigint")).otherwise(
                option_key(F.col("stone_key"), F.col("alloy_key"))
            ),
        )
    )
    sales_key = surrogate_key(
        F.col("location_key"), F.col("order_key"), F.col("product_key"), F.date_format("local_time", "HHmmss")
    )
    created = utc_instant(run_ts)
    keyed = linked.select(
        F.coalesce(sales_key, _lit_long(UNKNOWN_KEY)).alias("sales_order_key"),
        *[F.coalesce(c, _lit_long(UNKNOWN_KEY)).alias(c) for c in (
            "date_key", "user_key", "store_key", "location_key", "order_key", "product_key", "option_key")],
        F.coalesce("local_time", F.lit(UNKNOWN_LOCAL_TIME).cast("timestamp_ntz")).alias("local_time"),
        F.coalesce("ip_address", F.lit(UNKNOWN_TEXT)).alias("ip_address"),
        F.coalesce("currency_symbol", F.lit(UNKNOWN_TEXT)).alias("currency_symbol"),
        F.coalesce("product_amount", _lit_long(0)).alias("product_amount"),
        F.coalesce("product_unit_price", F.lit(0.0)).alias("product_unit_price"),
        F.coalesce("exchange_rate_to_usd", F.lit(0.0)).alias("exchange_rate_to_usd"),
        F.coalesce(F.col("product_unit_price") * F.col("exchange_rate_to_usd"), F.lit(0.0)).alias("product_price_usd"),
        created.alias("created_at_utc"),
    )
    return append_unknown_member(keyed.select(*SALES_COLUMNS), SALES_UNKNOWN_ROW).withColumn("created_at_utc", created)
