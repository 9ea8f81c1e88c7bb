"""Hand-computed rows for baskets, recommendations, campaigns and dated rates."""

from __future__ import annotations

import datetime as dt

from facetflow.operators.relational import numbered
from facetflow.plans import behaviour, rates, recommendations
from facetflow.plans.inputs import Inputs
from facetflow.sources import schemas
from tests.golden import EVENT_FIELDS, UTC, event, golden_crawl, golden_geo, line, t


def events_of(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.TRACKING_EVENTS)


def with_fields(row, **fields):
    return tuple(fields.get(name, value) for name, value in zip(EVENT_FIELDS, row, strict=True))


def sale(_id, ts, order, products, device="d1"):
    return event(_id, ts, "192.0.2.1", "1", "a@example.com", ".de", order, [line(p, 1, "10", "€") for p in products], device=device)


def test_products_bought_together(spark):
    events = events_of(spark, sale("a", t(1, 1), "1", [10, 20, 10]), sale("b", t(1, 2), "1", [30]), sale("c", t(1, 3), "2", [10]), sale("d", t(1, 4), "3", [20, 10]), sale("e", t(1, 5), None, [20, 30]))
    pairs = {tuple(r) for r in behaviour.products_bought_together(Inputs(spark, events=events).lines).collect()}
    assert pairs == {(10, 20, 2, 3, 2, 1.0), (10, 30, 1, 3, 1, 1.0), (20, 30, 1, 2, 1, 1.5)}


def test_recommendation_performance(spark):
    def shown(_id, hour, product, kind="recommendation_shown", device="d1"):
        return with_fields(event(_id, t(1, hour), "192.0.2.1", "", "", ".de", None, None, collection=kind, device=device), recommendation_product_id=product)

    click = "recommendation_clicked"
    events = events_of(
        spark, shown("s1", 1, " 10"), shown("s1", 1, " 10"), shown("s2", 2, "10"), shown("s3", 2, "x10"), shown("k1", 3, "10", click), shown("k2", 4, "10", click, "d2"),
        shown("k3", 4, "20", click, None), sale("a", t(1, 3), "1", [10]), sale("b", t(1, 2), "2", [10], "d2"),
    )
    rows = {tuple(r) for r in behaviour.recommendation_performance(events).collect()}
    assert rows == {(10, 2, 2, 1.0, 2, 1), (20, 0, 1, None, 0, 0)}


def test_campaign_attribution(spark):
    def visit(_id, hour, source, medium=None, device="d1"):
        return with_fields(event(_id, t(1, hour), "192.0.2.1", "", "", ".de", None, None, collection="listing_view", device=device), utm_source=source, utm_medium=medium)

    events = events_of(
        spark, visit("1", 1, "Mail", "News"), visit("2", 2, " SEARCH "), visit("3", 2, ""), visit("4", 6, "late"), visit("5", 2, "mail", "b", "d3"), visit("6", 2, "mail", "a", "d3"),
        sale("a", t(1, 3), "1", [10]), sale("b", t(1, 7), "1", [10]), sale("c", t(1, 1), "2", [10]), sale("d", t(1, 5), "3", [10], "d2"), sale("e", t(1, 5), "4", [10], "d3"),
    )
    orders = spark.createDataFrame([(k, 10.0 * k) for k in (1, 2, 3, 4)], "order_key long, revenue double")
    rows = {tuple(r) for r in behaviour.campaign_attribution(events, orders).collect()}
    assert rows == {("search", "XNA", 1, 10.0), ("mail", "news", 1, 20.0), ("XNA", "XNA", 1, 30.0), ("mail", "a", 1, 40.0)}


def quote(code, day, hour, symbol, rate, country="X"):
    return (code, dt.datetime(2021, 1, day, hour, tzinfo=UTC), country, "XX", symbol, "Name", rate)


def test_rate_history_and_sales_at_daily_rates(spark):
    quotes = spark.createDataFrame(
        [quote("EUR", 2, 9, "€ ", 1.0), quote("EUR", 2, 15, "€", 2.0), quote("EUR", 2, 15, "€", 2.0, "Y"), quote("EUR", 4, 9, "€", 3.0), quote("EUR", 4, 9, "€", 4.0), quote("XXX", 1, 9, None, 1.0), quote("DOP", 1, 9, "RD$", 1.0)],
        schemas.CURRENCY_RATE_QUOTES,
    )
    day = lambda d: dt.date(2021, 1, d)
    history = rates.currency_rate_history(quotes)
    assert {tuple(r) for r in history.collect()} == {("€", "EUR", day(2), day(3), 2.0), ("€", "EUR", day(4), None, 3.0), ("€", "EUR", day(4), None, 4.0)}
    events = events_of(spark, *[sale(str(d), t(d, 1), str(d), [10]) for d in (1, 3, 6)])
    w = Inputs(spark, events=events, crawl=golden_crawl(spark), ip_geo=golden_geo(spark))
    w.rate_quotes = quotes
    values = sorted((r["order_key"], r["product_price_usd"]) for r in w.sales_at_daily_rates.collect())
    assert values == [(-1, 0.0), (1, 0.0), (3, 20.0), (6, 30.0), (6, 40.0)]


def test_recommendations_follow_taste(spark):
    def view(user, product):
        row = event(f"{user}-{product}", t(1, 1), "192.0.2.1", str(user), "", ".de", None, None, collection="product_view", product=str(product))
        return row

    # Users 1-10 like products 1-6, users 11-20 like 7-12; each has missed one of them.
    rows = [view(u, p) for u in range(1, 21) for p in range(1, 13) if (p <= 6) == (u <= 10) and p != (u - 1) % 6 + (1 if u <= 10 else 7)]
    bought = with_fields(sale("b", t(1, 2), "1", [2]), user_id_db="1")
    found = recommendations.product_recommendations(events_of(spark, *rows, bought), top=6).collect()
    for user in range(1, 21):
        own = [r["product_key"] for r in sorted(found, key=lambda r: r["position"]) if r["user_key"] == user]
        assert all((p <= 6) == (user <= 10) for p in own[:5])
    assert 2 not in {r["product_key"] for r in found if r["user_key"] == 1}
    assert recommendations.product_recommendations(events_of(spark, bought).where("false")).count() == 0


def test_frequent_buyers_get_all_recommendations(spark):
    # User 1 bought 15 of 20 products, more than twice as many as are ranked for others.
    rows = [with_fields(sale(f"b{u}", t(1, 2), str(u), range(1, 16) if u == 1 else range(u, u + 3)), user_id_db=str(u)) for u in range(1, 19)]
    found = recommendations.product_recommendations(events_of(spark, *rows), top=2).collect()
    own = {r["position"]: r["product_key"] for r in found if r["user_key"] == 1}
    assert set(own) == {1, 2} and min(own.values()) > 15
    assert len(found) == 2 * 18


def test_recommendations_for_large_ids(spark):
    big = 1 << 40
    rows = [with_fields(sale(f"b{u}", t(1, 2), str(u), [big + u + k for k in range(3)]), user_id_db=str(big + u)) for u in range(6)]
    found = recommendations.product_recommendations(events_of(spark, *rows), top=2).collect()
    assert {r["user_key"] for r in found} == {big + u for u in range(6)}
    assert all(big <= r["product_key"] < big + 8 for r in found) and len(found) == 12


def test_numbers_have_no_gaps(spark):
    keys = spark.range(0, 3000, 3).selectExpr("id * 10000000000 AS key").unionByName(spark.createDataFrame([(0,), (None,)], "key long"))
    numbers = numbered(keys, "key", "number", groups=7).collect()
    assert sorted(r["number"] for r in numbers) == list(range(1001)) and len({r["key"] for r in numbers}) == 1001
