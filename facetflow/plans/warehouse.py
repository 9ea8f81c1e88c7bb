"""Building the whole warehouse in dependency order.

A build writes all thirteen tables into a fresh build folder and finishes by
writing a manifest of table row counts.  Readers use the newest build that
has a manifest, so a build that fails half-way (for example on a non-integer
user id) publishes nothing, and rerunning it after a stop yields the same
tables.  The fact is loaded in full on the first build and merged into the
previous build's fact on later ones, unless a full reload is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.plans import dimensions, loads, marts, reports
from facetflow.plans.inputs import Inputs
from facetflow.plans.staging import RAW_COLUMNS, event_members, stg_products, stg_user
from facetflow.session import cut_lineage
from facetflow.sources import sinks

MANIFEST = "_manifest"
BUILD_PREFIX = "build="
REPORTS_PREFIX = "reports="

TABLES = [
    "dim_date", "dim_store", "dim_user", "dim_location", "dim_products", "dim_stone", "dim_alloy", "dim_option",
    "fact_sales_order", "mart_daily_revenue", "mart_geographic", "mart_popular_product", "mart_product_revenue",
]


#: Reports that the stored fact and dimensions give, and the column that holds their revenue.
REPORTS = {
    "mart_daily_revenue": (lambda w: marts.mart_daily_revenue(w.fact, w.dim_date, w.dim_user), "daily_revenue"),
    "mart_geographic": (lambda w: marts.mart_geographic(w.fact, w.dim_location, w.dim_user), "revenue_per_country"),
    "mart_popular_product": (lambda w: marts.mart_popular_product(w.fact, w.dim_location, w.dim_user, w.dim_products), None),
    "mart_product_revenue": (lambda w: marts.mart_product_revenue(w.fact, w.dim_products), "revenue_by_product"),
    "revenue_by_alloy": (lambda w: reports.revenue_by_alloy(w.fact, w.dim_option, w.dim_alloy), "revenue"),
    "revenue_by_stone": (lambda w: reports.revenue_by_stone(w.fact, w.dim_option, w.dim_stone), "revenue"),
    "revenue_by_store": (lambda w: reports.revenue_by_store(w.fact), "revenue"),
    "revenue_by_category": (lambda w: reports.revenue_by_category(w.fact, w.dim_products), "revenue"),
    "weekly_revenue": (lambda w: reports.weekly_revenue(w.fact, w.dim_date, w.dim_user), "revenue"),
    "weekday_revenue": (lambda w: reports.weekday_revenue(w.fact, w.dim_date, w.dim_user), "revenue"),
    "country_daily_revenue": (lambda w: reports.country_daily_revenue(w.fact, w.dim_date, w.dim_location, w.dim_user), "revenue"),
    "order_summary": (lambda w: reports.order_summary(w.fact, w.dim_date, w.dim_location), "revenue"),
    "order_value_by_country": (lambda w: reports.order_value_by_country(w.fact, w.dim_location, w.dim_user), "revenue"),
    "top_products_per_country": (lambda w: reports.top_products_per_country(w.fact, w.dim_location, w.dim_user), "revenue_per_country"),
    "internal_sales_share": (lambda w: reports.internal_sales_share(w.fact, w.dim_date, w.dim_user), "internal_revenue"),
}


def current_build(spark: SparkSession, dest: str, prefix: str = BUILD_PREFIX) -> str | None:
    """Newest build folder of ``dest`` whose manifest is complete."""
    builds = sorted((n for n in sinks.list_children(spark, dest) if n.startswith(prefix)), reverse=True)
    for b in builds:
        if sinks.path_exists(spark, f"{dest.rstrip('/')}/{b}/{MANIFEST}/{sinks.SUCCESS}"):
            return f"{dest.rstrip('/')}/{b}"
    return None


def read_built_table(spark: SparkSession, dest: str, table: str) -> DataFrame | None:
    build = current_build(spark, dest)
    if build is None:
        return None
    return loads.read_fact(spark, build) if table == loads.FACT_TABLE else sinks.read_version(spark, f"{build}/{table}")


def stored_inputs(spark: SparkSession, dest: str) -> Inputs:
    """The fact and dimensions of the newest build in ``dest``, for reports and marts.

    Reports on them read the stored tables; asking for a raw source fails.
    """
    if current_build(spark, dest) is None:
        raise ValueError(f"no complete build in {dest}")
    w = Inputs(spark)
    for table in TABLES:
        if table.startswith("dim_"):
            setattr(w, table, read_built_table(spark, dest, table))
    w.fact = read_built_table(spark, dest, "fact_sales_order")
    w.users = w.dim_user
    return w


def share_stages(w: Inputs) -> None:
    """Compute the stages that several tables need once, into the checkpoint folder.

    Checkout cart rows feed the sales lines and the option pairs; the small
    label and user stages feed several tables.  Users, stores, the calendar
    and viewed products come from one scan of the events.
    """
    w.cart_rows = w.cart_rows.drop(*RAW_COLUMNS)
    members = cut_lineage(event_members(w.events))
    stores = members.where("is_store")
    w.users = stg_user(members.where("is_user"))
    w.dim_store = dimensions.dim_store(stores)
    w.dim_date = dimensions.dim_date(stores.select(F.explode(F.array("first_day", "last_day")).alias("time_stamp")))
    w.products = stg_products(w.events, w.crawl, members.where("is_viewed"))
    for stage in ("cart_rows", "option_values", "stones", "alloys", "options", "users"):
        setattr(w, stage, cut_lineage(getattr(w, stage)))


def build_warehouse(w: Inputs, dest: str, full_reload: bool = False) -> DataFrame:
    """Build dimensions, fact and marts from ``w`` into ``dest``; returns (table_name, row_count).

    The stored fact takes in the sales of ``w``, whose load time must be later
    than that of the build before; with ``full_reload`` they replace it.

    Order: the rate sheet is stored first, and sales are converted with it;
    stages shared by several tables are computed once; dimensions and the fact
    are written, and the marts are computed from the written tables rather
    than from their lineage.
    """
    spark = w.spark
    previous = None if full_reload else current_build(spark, dest)
    build = f"{dest.rstrip('/')}/{BUILD_PREFIX}{sinks.new_version_name()[len(sinks.VERSION_PREFIX):]}"

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{build}/{name}")
        return sinks.read_version(spark, f"{build}/{name}", df.columns)

    w.rates = write("currency_rates", w.rates)
    share_stages(w)
    stored = {
        "dim_date": write("dim_date", w.dim_date),
        "dim_store": write("dim_store", w.dim_store),
        "dim_user": write("dim_user", dimensions.dim_user(w.users)),
        "dim_location": write("dim_location", w.dim_location),
        "dim_products": write("dim_products", w.dim_products),
        "dim_stone": write("dim_stone", w.dim_stone),
        "dim_alloy": write("dim_alloy", w.dim_alloy),
        "dim_option": write("dim_option", w.dim_option),
    }
    if previous is None:
        stored["fact_sales_order"] = loads.store_fact(spark, build, w.fact)
    else:
        stored["fact_sales_order"] = loads.merge_fact(spark, build, w.sales, from_root=previous)
    fact = stored["fact_sales_order"]
    stored["mart_daily_revenue"] = write(
        "mart_daily_revenue", marts.mart_daily_revenue(fact, stored["dim_date"], stored["dim_user"])
    )
    stored["mart_geographic"] = write(
        "mart_geographic", marts.mart_geographic(fact, stored["dim_location"], stored["dim_user"])
    )
    stored["mart_popular_product"] = write(
        "mart_popular_product",
        marts.mart_popular_product(fact, stored["dim_location"], stored["dim_user"], stored["dim_products"]),
    )
    stored["mart_product_revenue"] = write(
        "mart_product_revenue", marts.mart_product_revenue(fact, stored["dim_products"])
    )
    counts = [(name, stored[name].count()) for name in TABLES]
    manifest = spark.createDataFrame(counts, "table_name string, row_count bigint")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{build}/{MANIFEST}")
    return sinks.read_version(spark, f"{build}/{MANIFEST}")


def publish_reports(spark: SparkSession, dest: str) -> DataFrame:
    """Write every mart and sales report from the newest build in ``dest`` as a table.

    The raw sources are not read.  All reports become current together when
    the last is written, so a failed run leaves the earlier ones in place.
    Returns report, row_count and revenue (NULL for a report without any).
    """
    w = stored_inputs(spark, dest)
    folder = f"{dest.rstrip('/')}/{REPORTS_PREFIX}{sinks.new_version_name()[len(sinks.VERSION_PREFIX):]}"
    totals = []
    for name, (report, revenue) in REPORTS.items():
        report(w).write.mode("errorifexists").parquet(f"{folder}/{name}")
        total = F.coalesce(F.sum(revenue), F.lit(0)).cast("double") if revenue else F.lit(None).cast("double")
        totals.append((name, *sinks.read_version(spark, f"{folder}/{name}").agg(F.count("*"), total).first()))
    written = spark.createDataFrame(totals, "report string, row_count bigint, revenue double")
    written.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{MANIFEST}")
    return sinks.read_version(spark, f"{folder}/{MANIFEST}")


def read_report(spark: SparkSession, dest: str, name: str) -> DataFrame | None:
    """A report as last published, or None before the first time."""
    folder = current_build(spark, dest, REPORTS_PREFIX)
    return None if folder is None else sinks.read_version(spark, f"{folder}/{name}")


def revenue_by_symbol(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per currency symbol of the fact ``after``, its lines and the USD revenue in both."""
    usd = F.sum(F.col("product_amount") * F.col("product_price_usd"))
    old = before.groupBy("currency_symbol").agg(usd.alias("revenue_before"))
    new = after.groupBy("currency_symbol").agg(F.count("*").alias("line_count"), usd.alias("revenue_after"))
    return new.join(old, "currency_symbol", "left").select("currency_symbol", "line_count", F.coalesce("revenue_before", F.lit(0.0)).alias("revenue_before"), "revenue_after")
