"""Sketch estimates stay within their stated error against exact counts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from facetflow.functions.measures import line_total
from facetflow.plans import estimates, marts
from facetflow.plans.inputs import Inputs


def within(est, exact, rel):
    return abs(est - exact) <= (1 if exact < 20 else rel * exact)


def test_daily_visitors(spark, sf01):
    events = Inputs(spark, sf01).events
    exact = {
        r["date"]: r
        for r in events.groupBy(F.to_date("time_stamp").alias("date"))
        .agg(F.countDistinct("device_id").alias("d"), F.countDistinct("ip").alias("i"), F.count("*").alias("n"))
        .collect()
    }
    got = estimates.approx_daily_visitors(events).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r["date"]]
        assert within(r["devices_est"], e["d"], 0.03) and within(r["ips_est"], e["i"], 0.03) and r["events"] == e["n"]


def test_buyers_by_country(spark, sf01):
    w = Inputs(spark, sf01)
    got = {r["country_name"]: r for r in estimates.approx_distinct_buyers_by_country(w.fact, w.dim_location, w.users).collect()}
    rows = marts.known_country(
        marts.with_country(marts.external_only(marts.with_email(w.fact, w.users), F.col("email")), w.dim_location)
    )
    exact = rows.groupBy("country_name").agg(
        F.countDistinct(F.when(F.col("order_key") != -1, F.col("order_key"))).alias("o"),
        F.countDistinct(F.when(F.col("user_key") != -1, F.col("user_key"))).alias("b"),
        F.count("*").alias("n"),
    ).collect()
    assert set(got) == {r["country_name"] for r in exact}
    for r in exact:
        g = got[r["country_name"]]
        assert within(g["orders_est"], r["o"], 0.05) and within(g["buyers_est"], r["b"], 0.05) and g["lines"] == r["n"]


def test_line_value_quantiles(spark, sf01):
    w = Inputs(spark, sf01)
    got = {r["country_name"]: r for r in estimates.approx_line_value_quantiles(w.fact, w.dim_location, w.users).collect()}
    rows = marts.known_country(
        marts.with_country(marts.external_only(marts.with_email(w.fact, w.users), F.col("email")), w.dim_location)
    ).select("country_name", line_total(F.col("product_amount"), F.col("product_price_usd")).alias("v"))
    values = {}
    for r in rows.collect():
        values.setdefault(r["country_name"], []).append(r["v"])
    assert set(got) == set(values)
    for country, vs in values.items():
        vs.sort()
        n = len(vs)
        slack = max(1, math.floor(0.01 * n))
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(p * n)
            allowed = {vs[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert got[country][col] in allowed, (country, col)


def test_heavy_products(spark, sf01):
    lines = Inputs(spark, sf01).lines
    counts = {r["product_key"]: r["count"] for r in lines.groupBy("product_key").count().collect()}
    n = sum(counts.values())
    got = {r["product_key"]: r for r in estimates.heavy_products(lines).collect()}
    for p, f in counts.items():
        if f >= 0.01 * n:
            assert p in got and abs(got[p]["line_count_est"] - f) <= 0.001 * n
        if f < 0.009 * n:
            assert p not in got
    assert all(r["total_lines"] == n for r in got.values())
