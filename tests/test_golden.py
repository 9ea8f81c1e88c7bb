"""The whole star schema and the four reports on the hand-computed scenario."""

from __future__ import annotations

import datetime as dt

import pytest

from facetflow.plans import dimensions, marts
from facetflow.plans.inputs import Inputs
from facetflow.plans.quality import quality_report
from tests.golden import golden_crawl, golden_events, golden_geo, golden_rates, line, event, t


def build(spark, **kw):
    return Inputs(
        spark,
        events=kw.get("events") or golden_events(spark),
        crawl=kw.get("crawl") or golden_crawl(spark),
        ip_geo=golden_geo(spark),
        rates=kw.get("rates") or golden_rates(spark),
        run_ts=kw.get("run_ts", dt.datetime(2021, 2, 1, tzinfo=dt.timezone.utc)),
    )


def line_totals(w):
    return sorted(round(r["product_amount"] * r["product_price_usd"], 6) for r in w.fact.collect())


@pytest.fixture(scope="module")
def w(spark):
    return build(spark)


def test_dimension_sizes(w):
    assert w.dim_date.count() == 5
    assert [r["store_name"] for r in w.dim_store.collect()] == ["store-1"]
    assert w.dim_location.count() == 4
    assert w.dim_option.count() == 3


def test_dim_date_rows(w):
    rows = {r["date_key"]: r for r in w.dim_date.collect()}
    assert sorted(rows) == [-1, 20210101, 20210102, 20210103, 20210104]
    jan3 = rows[20210103]
    assert (jan3["day_name"], jan3["week_number"], jan3["year"], jan3["is_weekend"]) == ("Sunday", 53, 2021, True)
    assert rows[20210104]["is_weekend"] is False
    assert rows[-1]["date"] is None and rows[-1]["is_weekend"] is None and rows[-1]["day_name"] == "XNA"


def test_dim_user(w):
    users = {r["user_key"]: r["user_unique_email_address"] for r in dimensions.dim_user(w.users).collect()}
    assert users == {-1: "XNA", 1: "a@example.com", 2: "b@example.com", 3: "qa@staff.example"}


def test_dim_location(w):
    rows = sorted((r["location_key"] == -1, r["country_name"], r["city_name"]) for r in w.dim_location.collect())
    assert rows == [(False, "GERMANY", "BERLIN"), (False, "SWEDEN", "STOCKHOLM"), (False, "XNA", "XNA"), (True, "XNA", "XNA")]


def test_dim_products(w):
    rows = {r["product_key"]: r for r in w.dim_products.collect()}
    assert sorted(rows) == [-1, 10, 20, 30, 40, 50]
    assert rows[10]["product_name"] == "Ring A"
    assert rows[10]["collection_id"] == 4380
    assert rows[40]["gender"] == "XNA" and rows[40]["collection_name"] == "XNA"
    assert rows[30]["product_name"] == "XNA"


def test_stones_and_alloys(w):
    assert sorted(r["stone_name"] for r in w.dim_stone.collect()) == ["XNA", "sapphire"]
    assert sorted(r["alloy_name"] for r in w.dim_alloy.collect()) == ["XNA", "gelbgold 375", "weißgold 585"]


def test_fact_line_totals(w):
    assert line_totals(w) == [0.0, 70.0, 100.0, 100.0, 200.0, 250.0, 500.0, 3750.0]
    e6 = [r for r in w.fact.collect() if r["product_key"] == 30][0]
    assert e6["location_key"] == -1 and e6["sales_order_key"] == -1
    assert {r["update_date"] for r in w.fact.collect()} == {dt.date(2021, 2, 1)}


def test_daily_mart(w):
    rows = [tuple(r) for r in marts.mart_daily_revenue(w.fact, w.dim_date, w.users).collect()]
    assert rows == [(dt.date(2021, 1, 1), 4000.0, "USD", 2), (dt.date(2021, 1, 3), 470.0, "USD", 4)]


def test_geographic_mart(w):
    rows = [tuple(r) for r in marts.mart_geographic(w.fact, w.dim_location, w.users).collect()]
    assert rows == [("GERMANY", 10, 4100.0, 3, 3), ("SWEDEN", 20, 200.0, 1, 1), ("GERMANY", 20, 100.0, 1, 1)]


def test_popular_product_mart(w):
    rows = [tuple(r) for r in marts.mart_popular_product(w.fact, w.dim_location, w.users, w.dim_products).collect()]
    assert rows == [("GERMANY", 10, "Ring A", 3)]


def test_revenue_mart(w):
    rows = sorted(tuple(r) for r in marts.mart_product_revenue(w.fact, w.dim_products).collect())
    assert rows == [(-1, "XNA", 0.0), (10, "Ring A", 4100.0), (20, "Pendant", 800.0), (30, "XNA", 70.0)]


def test_quality_only_sales_key_fails(spark, w):
    report = quality_report(w, w.events, w.crawl.where("product_id is not null"))
    failing = {(r["table_name"], r["column_name"], r["check_name"]) for r in report.collect() if r["failures"]}
    assert ("fact_sales_order", "sales_order_key", "unique") in failing
    keyed = {f for f in failing if f[2] in ("unique", "not_null")}
    assert keyed == {("fact_sales_order", "sales_order_key", "unique")}
    assert report.count() == 42


# Variations: one change each, with the expected effect.


def test_second_dollar_rate_duplicates_line(spark):
    w = build(spark, rates=golden_rates(spark, extra=[("Ecuador", "EC", "$", "US Dollar", 0.5)]))
    assert line_totals(w) == [0.0, 35.0, 70.0, 100.0, 100.0, 200.0, 250.0, 500.0, 3750.0]


def test_unmatched_currency_is_worth_zero(spark):
    e4 = event("e4", t(3, 10), "192.0.2.3", "2", "b@example.com", ".com", "103", [line(20, 1, "1,600.00", "kr")])
    w = build(spark, events=golden_events(spark, replace={"e4": e4}))
    assert line_totals(w) == [0.0, 0.0, 70.0, 100.0, 100.0, 250.0, 500.0, 3750.0]


def test_repeated_event_doubles_quantity(spark):
    e2 = event("e2", t(1, 11), "192.0.2.2", "1", "", ".de", "101", [line(10, 1, "200,00", "", [("alloy", "Gelbgold 375")])])
    w = build(spark, events=golden_events(spark, extra=[e2]))
    assert w.fact.count() == 8
    assert 500.0 in line_totals(w)


def test_internal_guest_email_removes_guest_sales(spark):
    e3 = event("e3", t(3, 9), "192.0.2.1", "", "x@staff.example", ".de", "102", [line(10, 1, "80", "€"), line(20, 2, "40,00", "€")])
    w = build(spark, events=golden_events(spark, replace={"e3": e3}))
    rows = [tuple(r) for r in marts.mart_daily_revenue(w.fact, w.dim_date, w.users).collect()]
    assert rows[1] == (dt.date(2021, 1, 3), 270.0, "USD", 2)


def test_conflicting_catalog_rows(spark):
    w = build(spark, crawl=golden_crawl(spark, ring_b_sku="OTHER"))
    rows = sorted(tuple(r) for r in marts.mart_product_revenue(w.fact, w.dim_products).collect() if r["product_key"] == 10)
    assert rows == [(10, "Ring A", 4100.0), (10, "Ring B", 4100.0)]


def test_swapped_options_leave_option_unknown(spark):
    swapped = [("alloy", "Weißgold 585"), ("diamond", "Pink-Saphire")]
    e1 = event("e1", t(1, 10), "192.0.2.1", "1", "a@example.com", ".de", "100.0",
               [line(10, 1, "1.000,00", "€", swapped), line(10, 2, "", "€", swapped)])
    w = build(spark, events=golden_events(spark, replace={"e1": e1}))
    assert w.dim_option.where("option_key is null").count() == 1
    e1_row = [r for r in w.fact.collect() if r["order_key"] == 100][0]
    assert e1_row["option_key"] == -1


def test_no_events(spark):
    empty = golden_events(spark).where("false")
    w = build(spark, events=empty)
    assert [r["date_key"] for r in w.dim_date.collect()] == [-1]
    assert [r["sales_order_key"] for r in w.fact.collect()] == [-1]


def test_planted_violations_are_counted(spark):
    """Each kind of check fails on purpose: a NULL time, a repeated IP, an orphan crawl row."""
    broken = event("e8", t(4, 9), "192.0.2.1", "4", "c@example.com", ".de", "106", [line(20, 1, "10", "€")])
    broken = tuple(None if i == 1 else v for i, v in enumerate(broken))
    geo = golden_geo(spark).unionByName(golden_geo(spark).where("ip = '192.0.2.3'"))
    w = Inputs(spark, events=golden_events(spark, extra=[broken]), crawl=golden_crawl(spark), ip_geo=geo,
               rates=golden_rates(spark), run_ts=dt.datetime(2021, 2, 1, tzinfo=dt.timezone.utc))
    staged = w.events.where("_id IS NOT NULL AND time_stamp IS NOT NULL")
    report = {(r["table_name"], r["column_name"], r["check_name"]): r["failures"]
              for r in quality_report(w, staged, w.crawl.where("product_id is not null")).collect()}
    assert report[("tracking_events", "time_stamp", "not_null")] == 1
    assert report[("stg_events", "time_stamp", "not_null")] == 0
    assert report[("ip_geo", "ip", "unique")] == 1
    assert report[("stg_location", "ip_address", "unique")] == 1
    assert report[("product_crawl", "product_id", "relationship")] == 1
    assert report[("fact_sales_order", "currency_symbol", "relationship")] == 1


def test_unrepaired_sapphire_alloy_finds_no_option(spark):
    """Sales repair 'saphire' only in stones; an alloy label containing it matches no option pair."""
    odd_alloy = event("e8", t(4, 9), "192.0.2.1", "4", "c@example.com", ".de", "106",
                      [line(20, 1, "10", "€", [("diamond", "Ruby"), ("alloy", "Saphire")])])
    plain_alloy = event("e9", t(4, 10), "192.0.2.1", "4", "c@example.com", ".de", "107",
                        [line(20, 1, "10", "€", [("diamond", "Ruby"), ("alloy", "Sapphire")])])
    w = build(spark, events=golden_events(spark, extra=[odd_alloy, plain_alloy]))
    options = {(r["stone_option"], r["alloy_option"]): r["option_key"] for r in w.options.collect()}
    assert options[("ruby", "sapphire")] is not None
    keys = {r["order_key"]: r["option_key"] for r in w.fact.collect()}
    assert keys[106] == -1
    assert keys[107] == options[("ruby", "sapphire")]
    known = w.fact.where("option_key <> -1")
    by_pair = known.join(w.options.select("option_key").distinct(), "option_key", "left_semi").count()
    assert by_pair == known.count()
