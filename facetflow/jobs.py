"""Runnable jobs: one function per warehouse table, report or check.

Every job takes a Spark session and the folder holding the raw Parquet
sources (``tracking_events``, ``product_crawl``, ``ip_geo`` and
``currency_rates``) and returns a DataFrame.  Jobs whose output is a stored
table publish it first (see ``facetflow.sources.sinks``) under the
session's warehouse folder and return the stored rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.plans import (
    behaviour,
    diagnostics,
    dimensions,
    estimates,
    explain,
    identity,
    marts,
    propensity,
    quality,
    recommendations,
    reports,
    staging,
    warehouse,
)
from facetflow.plans.facts import with_load_date
from facetflow.plans.inputs import DEFAULT_RUN_TS, Inputs
from facetflow.session import stream_root, warehouse_root
from facetflow.streaming import jobs as streams
from facetflow.sources import readers, sinks

log = logging.getLogger("facetflow")


def source_tag(source_dir: str) -> str:
    """A folder name for one source folder: its base name and a short hash of its path."""
    clean = source_dir.rstrip("/")
    base = clean.rsplit("/", 1)[-1] or "default"
    return f"{base}-{hashlib.md5(clean.encode()).hexdigest()[:8]}"


def _warehouse(spark: SparkSession, source_dir: str) -> str:
    """Per-source warehouse folder, so runs over different sources never mix."""
    return f"{warehouse_root(spark)}/{source_tag(source_dir)}"


def _inputs(spark: SparkSession, source_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> Inputs:
    """The stages over one source folder.

    Sales are converted with the rate table that ``load_currency_rates`` has
    stored, and before its first run with the sheet in the folder.
    """
    return Inputs(spark, source_dir, run_ts=run_ts, rates=sinks.read_current(spark, _warehouse(spark, source_dir), "currency_rates"))


def publish(spark: SparkSession, source_dir: str, name: str, df: DataFrame, partition_by=None, order_by=()) -> DataFrame:
    """Store ``df`` as the new version of table ``name`` and return the stored rows.

    Reading several files back keeps no order, so ``order_by`` sorts them again.
    """
    columns = df.columns
    path = sinks.publish_table(df, _warehouse(spark, source_dir), name, partition_by=partition_by)
    stored = sinks.read_version(spark, path, columns)
    return stored.orderBy(*order_by) if order_by else stored


def _keep_findings(spark: SparkSession, source_dir: str, name: str, staged: readers.Staged) -> None:
    """Store what an ingestion found, and the rows it held back with the reason.

    They become the tables ``<name>_findings`` and ``<name>_quarantine``.
    """
    findings = publish(spark, source_dir, f"{name}_findings", staged.findings)
    if staged.quarantine is not None:
        publish(spark, source_dir, f"{name}_quarantine", staged.quarantine)
    for row in findings.where("failures > 0").collect():
        log.warning("%s: %s = %s", row["table_name"], row["check_name"], row["failures"])


# ------------------------------------------------------------------ sources


def ingest_tracking_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw events under their declared schema; rows without id or time are stored apart, with the reason."""
    staged = readers.ingest_tracking_events(spark, readers.source_path(source_dir, "tracking_events"))
    _keep_findings(spark, source_dir, "tracking_events", staged)
    return sinks.publish_view(staged.data, "stg_events")


def ingest_product_crawl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crawled product pages that carry a product id."""
    staged = readers.ingest_product_crawl(spark, readers.source_path(source_dir, "product_crawl"))
    _keep_findings(spark, source_dir, "product_crawl", staged)
    return sinks.publish_view(staged.data, "stg_crawl")


def ingest_ip_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    """IP geography under its declared schema, with key and field findings."""
    staged = readers.ingest_ip_geo(spark, readers.source_path(source_dir, "ip_geo"))
    _keep_findings(spark, source_dir, "ip_geo", staged)
    return sinks.publish_view(staged.data, "stg_ip_geo")


def load_currency_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rate sheet, stored as the table sales conversion reads."""
    staged = readers.ingest_currency_rates(spark, readers.source_path(source_dir, "currency_rates"))
    _keep_findings(spark, source_dir, "currency_rates", staged)
    return publish(spark, source_dir, "currency_rates", staged.data)


# ------------------------------------------------------------------ staging


def currency_rate_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which USD rate each currency had on which days, from dated quotes."""
    return _inputs(spark, source_dir).rate_history


def rate_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (symbol, USD rate) pairs that sales conversion joins on."""
    return _inputs(spark, source_dir).rate_lookup


def stg_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """One keyed, cleansed place row per resolved IP address."""
    return _inputs(spark, source_dir).locations


def checkout_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, cleansed cart lines of every completed checkout event."""
    return _inputs(spark, source_dir).lines


def stg_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """One email per user over all events, -1 standing for guests."""
    return _inputs(spark, source_dir).users


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product known from events or the crawl, attributes collapsed per combination."""
    return _inputs(spark, source_dir).products


def stg_stone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct normalized stone labels over all carts, keyed."""
    return _inputs(spark, source_dir).stones


def stg_alloy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct normalized alloy labels, classified into fineness, material and colour, keyed."""
    return _inputs(spark, source_dir).alloys


def stg_option(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed (stone, alloy) label pairs seen at checkout."""
    return _inputs(spark, source_dir).options


def stg_sales_order(spark: SparkSession, source_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Sales lines at order-product grain in USD, keyed, defaulted and stamped with ``run_ts``."""
    return _inputs(spark, source_dir, run_ts=run_ts).sales


# ------------------------------------------------------------------ star schema


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free calendar over all event dates plus the unknown member, stored."""
    return publish(spark, source_dir, "dim_date", _inputs(spark, source_dir).dim_date)


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw store ids with display names, stored."""
    return publish(spark, source_dir, "dim_store", _inputs(spark, source_dir).dim_store)


def dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user dimension, stored sorted by key."""
    return publish(spark, source_dir, "dim_user", dimensions.dim_user(_inputs(spark, source_dir).users))


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct places without IPs plus the unknown member, stored."""
    return publish(spark, source_dir, "dim_location", _inputs(spark, source_dir).dim_location)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension with every attribute defaulted, stored."""
    return publish(spark, source_dir, "dim_products", _inputs(spark, source_dir).dim_products)


def dim_stone(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stone dimension, stored."""
    return publish(spark, source_dir, "dim_stone", _inputs(spark, source_dir).dim_stone)


def dim_alloy(spark: SparkSession, source_dir: str) -> DataFrame:
    """The alloy dimension, stored."""
    return publish(spark, source_dir, "dim_alloy", _inputs(spark, source_dir).dim_alloy)


def dim_option(spark: SparkSession, source_dir: str) -> DataFrame:
    """The option dimension (option, stone and alloy keys), stored."""
    return publish(spark, source_dir, "dim_option", _inputs(spark, source_dir).dim_option)


def fact_sales_order(spark: SparkSession, source_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """First full load of the fact at ``run_ts``, stored partitioned by load date."""
    fact = _inputs(spark, source_dir, run_ts=run_ts).fact
    return publish(spark, source_dir, "fact_sales_order", fact, partition_by=["update_date"])


def sales_at_daily_rates(spark: SparkSession, source_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The sales fact with every sale in USD at the rate of its own day, stored."""
    fact = with_load_date(_inputs(spark, source_dir, run_ts=run_ts).sales_at_daily_rates)
    return publish(spark, source_dir, "sales_at_daily_rates", fact, partition_by=["update_date"])


# ------------------------------------------------------------------ marts


def mart_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily USD revenue and lines of external users, stored."""
    w = _inputs(spark, source_dir)
    return publish(spark, source_dir, "mart_daily_revenue", marts.mart_daily_revenue(w.fact, w.dim_date, w.dim_user), order_by=["date"])


def mart_geographic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and lines per known country and product, external users, stored."""
    w = _inputs(spark, source_dir)
    return publish(spark, source_dir, "mart_geographic", marts.mart_geographic(w.fact, w.dim_location, w.dim_user), order_by=[F.desc("revenue_per_country")])


def mart_popular_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most-ordered product(s) per known country, stored."""
    w = _inputs(spark, source_dir)
    df = marts.mart_popular_product(w.fact, w.dim_location, w.dim_user, w.dim_products)
    order = [F.desc("order_distribution_per_country"), "country_name", "product_key"]
    return publish(spark, source_dir, "mart_popular_product", df, order_by=order)


def mart_product_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """USD revenue per product and name over every sales line, stored."""
    w = _inputs(spark, source_dir)
    return publish(spark, source_dir, "mart_product_revenue", marts.mart_product_revenue(w.fact, w.dim_products))


# ------------------------------------------------------------------ reports


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per known order: date, user, country, lines, units, USD value, currencies."""
    w = _inputs(spark, source_dir)
    return reports.order_summary(w.fact, w.dim_date, w.dim_location)


def order_value_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders, revenue and average order value per known country."""
    w = _inputs(spark, source_dir)
    return reports.order_value_by_country(w.fact, w.dim_location, w.dim_user)


def top_products_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten products by USD revenue per known country, ties included."""
    w = _inputs(spark, source_dir)
    return reports.top_products_per_country(w.fact, w.dim_location, w.dim_user)


def weekday_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """USD revenue, lines and active days per weekday name."""
    w = _inputs(spark, source_dir)
    return reports.weekday_revenue(w.fact, w.dim_date, w.dim_user)


def weekly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """USD revenue and lines per calendar year and ISO week."""
    w = _inputs(spark, source_dir)
    return reports.weekly_revenue(w.fact, w.dim_date, w.dim_user)


def country_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """USD revenue, lines and units per known country and day."""
    w = _inputs(spark, source_dir)
    return reports.country_daily_revenue(w.fact, w.dim_date, w.dim_location, w.dim_user)


def internal_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, the lines and revenue the internal-user filter removes."""
    w = _inputs(spark, source_dir)
    return reports.internal_sales_share(w.fact, w.dim_date, w.dim_user)


def revenue_by_alloy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, lines and units per alloy material and colour."""
    w = _inputs(spark, source_dir)
    return reports.revenue_by_alloy(w.fact, w.dim_option, w.dim_alloy)


def revenue_by_stone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, lines and units per stone name."""
    w = _inputs(spark, source_dir)
    return reports.revenue_by_stone(w.fact, w.dim_option, w.dim_stone)


def revenue_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, lines and distinct orders per store."""
    return reports.revenue_by_store(_inputs(spark, source_dir).fact)


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and lines per product category and type."""
    w = _inputs(spark, source_dir)
    return reports.revenue_by_category(w.fact, w.dim_products)


# ------------------------------------------------------------------ diagnostics


def product_universe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product id events mention, from carts or viewed pages."""
    return staging.product_universe(_inputs(spark, source_dir).events)


def price_text_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct cart price text with its numeric value."""
    return explain.price_text_parse(_inputs(spark, source_dir).events)


def currency_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each storefront's raw currency text resolves to a rate symbol."""
    return explain.currency_resolution(_inputs(spark, source_dir).events)


def orphan_catalog_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crawled products that no cart ever contained."""
    w = _inputs(spark, source_dir)
    return diagnostics.orphan_catalog_products(w.events, w.crawl)


def checkout_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checkout lines with missing or unreadable raw fields, per field."""
    w = _inputs(spark, source_dir)
    return diagnostics.checkout_parse_failures(staging.lines_of(w.cart_rows, with_raw=True))


def repeated_order_checkouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders recorded by more than one checkout event."""
    return diagnostics.repeated_order_checkouts(_inputs(spark, source_dir).events)


def duplicate_event_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event ids delivered more than once: exact repeats or conflicting versions."""
    return diagnostics.duplicate_event_ids(_inputs(spark, source_dir).events)


def sales_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the sales key fails to identify one fact row."""
    return diagnostics.sales_key_collisions(_inputs(spark, source_dir).fact)


def ambiguous_rate_symbols(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency symbols with several USD rates and the lines they multiply."""
    w = _inputs(spark, source_dir)
    return diagnostics.ambiguous_rate_symbols(w.rate_lookup, w.lines)


def unmatched_sales_currencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checkout currencies without a USD rate (their sales count as zero)."""
    w = _inputs(spark, source_dir)
    return diagnostics.unmatched_sales_currencies(w.lines, w.rate_lookup)


def zero_value_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines worth nothing in USD, by cause."""
    return diagnostics.zero_value_sales(_inputs(spark, source_dir).fact)


def catalog_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose crawled pages disagree on attributes."""
    return diagnostics.catalog_attribute_conflicts(_inputs(spark, source_dir).products)


def option_lookup_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checkout option pairs whose labels find no stone or alloy."""
    w = _inputs(spark, source_dir)
    return diagnostics.option_lookup_misses(w.events, w.options, w.stones, w.alloys, w.cart_rows)


def location_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct places sharing one location key."""
    return diagnostics.location_key_collisions(_inputs(spark, source_dir).dim_location)


def unresolved_checkout_ips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checkout IP addresses IP geography cannot resolve."""
    w = _inputs(spark, source_dir)
    return diagnostics.unresolved_checkout_ips(w.lines, w.ip_geo)


def multi_email_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered users seen with two or more real email addresses."""
    w = _inputs(spark, source_dir)
    return diagnostics.multi_email_users(w.events, w.users)


# ------------------------------------------------------------------ estimates


def approx_distinct_buyers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct orders and buyers per known country."""
    w = _inputs(spark, source_dir)
    return estimates.approx_distinct_buyers_by_country(w.fact, w.dim_location, w.dim_user)


def approx_line_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of USD line value per country."""
    w = _inputs(spark, source_dir)
    return estimates.approx_line_value_quantiles(w.fact, w.dim_location, w.dim_user)


def approx_heavy_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products carrying at least 1% of all checkout lines."""
    return estimates.heavy_products(_inputs(spark, source_dir).lines)


def approx_daily_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct devices and IPs per day."""
    return estimates.approx_daily_visitors(_inputs(spark, source_dir).events)


# ------------------------------------------------------------------ checks and builds


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The declared data tests as one job: one failure count per check."""
    w = _inputs(spark, source_dir)
    warehouse.share_stages(w)
    staged_events = readers.ingest_tracking_events(spark, readers.source_path(source_dir, "tracking_events")).data
    staged_crawl = readers.ingest_product_crawl(spark, readers.source_path(source_dir, "product_crawl")).data
    return quality.quality_report(w, staged_events, staged_crawl)


def build_warehouse(
    spark: SparkSession, source_dir: str, dest: str | None = None, run_ts: dt.datetime | None = None, full_reload: bool = False
) -> DataFrame:
    """Build all thirteen tables and return their row counts.

    ``dest`` defaults to this source folder's warehouse and ``run_ts`` to the
    current time.  A later build merges its sales into the stored fact, or
    replaces the fact with ``full_reload``.
    """
    w = _inputs(spark, source_dir, run_ts=run_ts or dt.datetime.now(dt.timezone.utc))
    return warehouse.build_warehouse(w, dest or f"{_warehouse(spark, source_dir)}/builds", full_reload)


def update_rate_sheet(spark: SparkSession, source_dir: str, sheet: str, dest: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load the rate sheet at path ``sheet`` into the warehouse in ``dest`` and convert all sales with it.

    A value of another type or a missing rate stops the update before anything
    is written, and a failed one leaves the published tables as they were.
    Returns each currency's lines and its revenue before and after.
    """
    staged = readers.ingest_currency_rates(spark, sheet)
    found = {r["check_name"]: r["failures"] for r in staged.findings.collect()}
    if found["null_exchange_rate_to_usd"]:
        raise ValueError(f"{found['null_exchange_rate_to_usd']} rows of {sheet} have no rate")
    before = warehouse.read_built_table(spark, dest, "fact_sales_order")
    if before is None:
        raise ValueError(f"no complete build in {dest}")
    w = Inputs(spark, source_dir, run_ts=run_ts or dt.datetime.now(dt.timezone.utc), rates=staged.data)
    warehouse.build_warehouse(w, dest, full_reload=True)
    return warehouse.revenue_by_symbol(before, warehouse.read_built_table(spark, dest, "fact_sales_order"))


def publish_reports(spark: SparkSession, dest: str) -> DataFrame:
    """Every mart and sales report from the stored warehouse in ``dest``, published as tables."""
    return warehouse.publish_reports(spark, dest)


def audit_warehouse(spark: SparkSession, dest: str) -> DataFrame:
    """The data tests on the newest complete build in ``dest``, as it is stored."""
    if warehouse.current_build(spark, dest) is None:
        raise ValueError(f"no complete build in {dest}")
    return quality.stored_warehouse_report({table: warehouse.read_built_table(spark, dest, table) for table in warehouse.TABLES})


# ------------------------------------------------------------------ streams


def _stream_dirs(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    """Output and checkpoint folders of one stream over one source; reruns resume there."""
    base = f"{stream_root(spark)}/{source_tag(source_dir)}/{name}"
    return f"{base}/output", f"{base}/checkpoint"


def _events_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.event_stream(spark, readers.source_path(source_dir, "tracking_events"))


def stream_checkout_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consume the event feed into the checkout lines table until caught up; returns the table."""
    out, cp = _stream_dirs(spark, source_dir, "checkout_lines")
    streams.start_checkout_ingest(_events_stream(spark, source_dir), out, cp).awaitTermination()
    return streams.checkout_ingest_result(spark, out)


def stream_dedup_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consume the event feed passing each event id once; returns the de-duplicated events."""
    out, cp = _stream_dirs(spark, source_dir, "dedup_events")
    streams.start_dedup_events(_events_stream(spark, source_dir), out, cp).awaitTermination()
    return streams.dedup_events_result(spark, out)


def stream_event_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly event and distinct-device counts per raw event type, late rows included."""
    out, cp = _stream_dirs(spark, source_dir, "event_type_counts")
    streams.start_event_type_counts(_events_stream(spark, source_dir), out, cp).awaitTermination()
    return streams.event_type_counts_result(spark, out)


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running line-level USD revenue per event day, late rows updating their own day."""
    out, cp = _stream_dirs(spark, source_dir, "daily_revenue")
    lookup = _inputs(spark, source_dir).rate_lookup
    streams.start_daily_revenue(_events_stream(spark, source_dir), lookup, out, cp).awaitTermination()
    return streams.daily_revenue_result(spark, out)


def stream_fact_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the sales fact current from the event feed by replacing affected event days."""
    out, cp = _stream_dirs(spark, source_dir, "fact_upsert")
    lookups = _inputs(spark, source_dir)
    streams.start_fact_upsert(_events_stream(spark, source_dir), lookups, out, cp).awaitTermination()
    return streams.fact_upsert_result(spark, out)


# ------------------------------------------------------------------ visitors


def visitor_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Devices grouped into people through shared user ids and emails."""
    return identity.visitor_identity_groups(_inputs(spark, source_dir).events)


def checkout_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each visitor's modelled chance of completing a checkout."""
    return propensity.checkout_propensity(_inputs(spark, source_dir).events)


def checkout_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct devices per day at each step from product view to completed checkout."""
    return reports.checkout_funnel(_inputs(spark, source_dir).events)


def late_event_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events per arrival day by how many days late they arrive, to size the fact's day-replacement window."""
    return diagnostics.late_event_lag(_inputs(spark, source_dir).events)


def buyer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered external buyers per first-purchase month who buy again N months later, with their revenue."""
    w = _inputs(spark, source_dir)
    return reports.buyer_cohort_retention(w.fact, w.dim_date, w.users)


def product_view_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, views and viewing devices against checkout lines and units."""
    return reports.product_view_conversion(_inputs(spark, source_dir).events)


def session_cart_abandonment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, device sessions (30-minute inactivity gap) with a cart add that completed no checkout."""
    return reports.session_cart_abandonment(_inputs(spark, source_dir).events)


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per registered external buyer: orders, lines, units, USD revenue, first and last purchase day."""
    w = _inputs(spark, source_dir)
    return reports.customer_lifetime_value(w.fact, w.dim_date, w.users)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products in the same order, and how much more often than chance."""
    return behaviour.products_bought_together(_inputs(spark, source_dir).lines)


def recommendation_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per recommended product: shows, clicks, and clicking devices that went on to buy it."""
    return behaviour.recommendation_performance(_inputs(spark, source_dir).events)


def campaign_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and USD revenue per marketing campaign that last brought the buyer's device."""
    w = _inputs(spark, source_dir)
    return behaviour.campaign_attribution(w.events, reports.order_summary(w.fact, w.dim_date, w.dim_location))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products each registered user is most likely to buy next, best first."""
    return recommendations.product_recommendations(_inputs(spark, source_dir).events)
