"""Lazily built stages of the warehouse over one set of raw sources.

``Inputs`` reads the four sources from a folder of Parquet tables and exposes
every staging model, dimension and the fact as cached properties, so a job
asks for what it needs and shares the rest of the plan.  Nothing is computed
until a job runs an action.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.operators.joins import broadcast_if_small
from facetflow.plans import dimensions, facts, rates, staging
from facetflow.session import ensure_utc
from facetflow.sources import readers

# Load time used when a job is run without one, so that repeated runs of a
# job over the same sources give the same rows.
DEFAULT_RUN_TS = dt.datetime(2026, 6, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


class Inputs:
    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | None = None,
        run_ts: dt.datetime = DEFAULT_RUN_TS,
        events: DataFrame | None = None,
        crawl: DataFrame | None = None,
        ip_geo: DataFrame | None = None,
        rates: DataFrame | None = None,
    ) -> None:
        ensure_utc(spark)
        self.spark = spark
        self.source_dir = source_dir
        self.run_ts = run_ts
        self._given = {"tracking_events": events, "product_crawl": crawl, "ip_geo": ip_geo, "currency_rates": rates}

    def _source(self, table: str, reader) -> DataFrame:
        given = self._given.get(table)
        if given is not None:
            return given
        if self.source_dir is None:
            raise ValueError(f"no source folder and no DataFrame given for {table}")
        return reader(self.spark, readers.source_path(self.source_dir, table))

    # raw sources
    @cached_property
    def events(self) -> DataFrame:
        return self._source("tracking_events", readers.read_tracking_events)

    @cached_property
    def crawl(self) -> DataFrame:
        return self._source("product_crawl", readers.read_product_crawl)

    @cached_property
    def ip_geo(self) -> DataFrame:
        return self._source("ip_geo", readers.read_ip_geo)

    @cached_property
    def rates(self) -> DataFrame:
        return self._source("currency_rates", readers.read_currency_rates)

    @cached_property
    def rate_quotes(self) -> DataFrame:
        return self._source("currency_rate_quotes", readers.read_currency_rate_quotes)

    # staging
    @cached_property
    def rate_history(self) -> DataFrame:
        return rates.currency_rate_history(self.rate_quotes)

    @cached_property
    def locations(self) -> DataFrame:
        return staging.stg_location(self.ip_geo)

    @cached_property
    def rate_lookup(self) -> DataFrame:
        return staging.rate_lookup(self.rates)

    @cached_property
    def rate_lookup_bcast(self) -> DataFrame:
        return broadcast_if_small(self.rate_lookup)

    @cached_property
    def cart_rows(self) -> DataFrame:
        return staging.checkout_cart_rows(self.events)

    @cached_property
    def lines(self) -> DataFrame:
        return staging.lines_of(self.cart_rows)

    @cached_property
    def option_values(self) -> DataFrame:
        return staging.option_values(self.events)

    @cached_property
    def users(self) -> DataFrame:
        return staging.stg_user(self.events)

    @cached_property
    def products(self) -> DataFrame:
        return staging.stg_products(self.events, self.crawl)

    @cached_property
    def stones(self) -> DataFrame:
        return staging.stg_stone(self.events, self.option_values)

    @cached_property
    def alloys(self) -> DataFrame:
        return staging.stg_alloy(self.events, self.option_values)

    @cached_property
    def options(self) -> DataFrame:
        return staging.stg_option(self.events, self.stones, self.alloys, self.cart_rows)

    @cached_property
    def sales(self) -> DataFrame:
        return staging.stg_sales_order(
            self.lines, self.locations, self.rate_lookup_bcast, self.stones, self.alloys, self.run_ts
        )

    @cached_property
    def sales_at_daily_rates(self) -> DataFrame:
        """Sales lines converted at the rate of their own day."""
        last_day = self.lines.agg(F.max("date_key")).first()[0]  # one number
        day = "1970-01-01" if last_day is None else dt.datetime.strptime(str(last_day), "%Y%m%d").date().isoformat()
        daily = rates.daily_rates(self.rate_history, day)
        return staging.stg_sales_order(self.lines, self.locations, daily, self.stones, self.alloys, self.run_ts)

    # star schema
    @cached_property
    def fact(self) -> DataFrame:
        return facts.fact_sales_order(self.sales)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.events)

    @cached_property
    def dim_store(self) -> DataFrame:
        return dimensions.dim_store(self.events)

    @cached_property
    def dim_user(self) -> DataFrame:
        return self.users

    @cached_property
    def dim_location(self) -> DataFrame:
        return dimensions.dim_location(self.locations)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dimensions.dim_products(self.products)

    @cached_property
    def dim_stone(self) -> DataFrame:
        return dimensions.dim_stone(self.stones)

    @cached_property
    def dim_alloy(self) -> DataFrame:
        return dimensions.dim_alloy(self.alloys)

    @cached_property
    def dim_option(self) -> DataFrame:
        return dimensions.dim_option(self.options)
