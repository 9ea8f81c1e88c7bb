"""Exchange rates that change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetflow.functions import parse
from facetflow.plans.staging import date_key


def currency_rate_history(quotes: DataFrame) -> DataFrame:
    """Which USD rate each currency had on which days, without gaps, from dated quotes.

    A currency is a cleaned symbol and a code.  Of one day's quotes only the
    latest count; each holds until the day before the currency's next quote,
    the last one without end.
    """
    currency = ["currency_symbol", "currency_code"]
    cleaned = quotes.select(
        parse.cleaned_rate_symbol("currency_symbol").alias("currency_symbol"), "currency_code",
        F.to_date("valid_from").alias("day"), "valid_from", "exchange_rate_to_usd",
    ).where("currency_symbol is not null and currency_symbol <> 'RD$'")
    latest = cleaned.withColumn("last_quote", F.max("valid_from").over(Window.partitionBy(*currency, "day")))
    kept = latest.where("valid_from = last_quote").select(*currency, "day", "exchange_rate_to_usd").distinct()
    later = Window.partitionBy(*currency).orderBy(F.unix_date("day")).rangeBetween(1, Window.unboundedFollowing)
    return kept.select(*currency, F.col("day").alias("valid_from"), F.date_sub(F.min("day").over(later), 1).alias("valid_to"), "exchange_rate_to_usd")


def daily_rates(history: DataFrame, last_day: str) -> DataFrame:
    """Distinct (currency_symbol, date_key, exchange_rate_to_usd) for every day up to ``last_day``.

    One row per day lets sales look their rate up by equality.
    """
    until = F.coalesce("valid_to", F.greatest("valid_from", F.lit(last_day).cast("date")))
    return history.select(
        "currency_symbol", F.explode(F.sequence("valid_from", until)).alias("day"), "exchange_rate_to_usd"
    ).select("currency_symbol", date_key(F.col("day")).alias("date_key"), "exchange_rate_to_usd").distinct()
