"""Repeated builds, stored tables and their audit, and rows that once went missing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from facetflow import jobs, session
from facetflow.plans import marts, propensity, quality, reports, warehouse
from facetflow.plans.inputs import Inputs
from facetflow.sources import schemas, sinks
from tests.golden import UTC, crawl_row, event, golden_crawl, golden_events, golden_geo, golden_rates, line, t
from tests.test_golden import build

SOURCES = {"product_crawl": golden_crawl, "ip_geo": golden_geo, "currency_rates": golden_rates}
NEW_SALE = event("e8", t(5, 9), "192.0.2.1", "4", "d@example.com", ".de", "106", [line(20, 2, "80", "€")])


@pytest.fixture
def source_dir(spark, tmp_path):
    for name, rows in SOURCES.items():
        rows(spark).write.parquet(str(tmp_path / f"{name}.parquet"))
    golden_events(spark).write.parquet(str(tmp_path / "tracking_events.parquet"))
    return str(tmp_path)


def days_of(spark, dest):
    return {r["date"].day: r["daily_revenue"] for r in warehouse.read_built_table(spark, dest, "mart_daily_revenue").collect()}


def test_second_build_takes_in_new_sales(spark, source_dir, tmp_path):
    dest = str(tmp_path / "warehouse")
    first = {r["table_name"]: r["row_count"] for r in jobs.build_warehouse(spark, source_dir, dest).collect()}
    spark.createDataFrame([NEW_SALE], schemas.TRACKING_EVENTS).write.mode("append").parquet(f"{source_dir}/tracking_events.parquet")
    second = {r["table_name"]: r["row_count"] for r in jobs.build_warehouse(spark, source_dir, dest).collect()}
    assert second["fact_sales_order"] == first["fact_sales_order"] + 1
    assert days_of(spark, dest) == {1: 4000.0, 3: 470.0, 5: 200.0}
    audit = {(r["table_name"], r["column_name"], r["check_name"]): r["failures"] for r in jobs.audit_warehouse(spark, dest).collect()}
    assert len(audit) == 26
    # Two sales share the unknown key, and the store dimension has no unknown member.
    assert {k for k, n in audit.items() if n} == {("fact_sales_order", "sales_order_key", "unique"), ("fact_sales_order", "store_key", "relationship")}


def test_reports_read_a_stored_build(spark, tmp_path):
    dest = str(tmp_path)
    raw = build(spark)
    expected = sorted(map(tuple, reports.order_summary(raw.fact, raw.dim_date, raw.dim_location).collect()))
    warehouse.build_warehouse(build(spark), dest)
    w = warehouse.stored_inputs(spark, dest)
    assert sorted(map(tuple, reports.order_summary(w.fact, w.dim_date, w.dim_location).collect())) == expected
    with pytest.raises(ValueError, match="tracking_events"):
        w.events
    with pytest.raises(ValueError, match="no complete build"):
        warehouse.stored_inputs(spark, f"{dest}/none")


def test_full_reload_replaces_the_fact(spark, tmp_path):
    dest = str(tmp_path)
    w = lambda events, day: build(spark, events=events, run_ts=dt.datetime(2021, 2, day, tzinfo=UTC))
    warehouse.build_warehouse(w(golden_events(spark), 1), dest)
    late = golden_events(spark).where("time_stamp >= '2021-01-03'")
    warehouse.build_warehouse(w(late, 2), dest)
    assert days_of(spark, dest).keys() == {3}  # the calendar follows the events
    assert warehouse.read_built_table(spark, dest, "fact_sales_order").where("date_key = 20210101").count() == 2
    warehouse.build_warehouse(w(late, 3), dest, full_reload=True)
    assert warehouse.read_built_table(spark, dest, "fact_sales_order").where("date_key = 20210101").count() == 0


def test_audit_counts_broken_links(spark):
    w = build(spark)
    tables = {name: getattr(w, name) for name, _ in quality.WAREHOUSE_LINKS}
    tables["fact_sales_order"] = w.fact
    tables["dim_date"] = w.dim_date.where("date_key <> 20210103")
    failing = {(r["table_name"], r["column_name"], r["check_name"]): r["failures"] for r in quality.stored_warehouse_report(tables).collect() if r["failures"]}
    assert failing[("fact_sales_order", "date_key", "relationship")] == 5


def test_price_of_any_length_passes(spark):
    huge = "9" * 24
    extra = [event(f"h{k}", t(5, k), "192.0.2.1", "4", "d@example.com", ".de", f"20{k}", [line(60 + k, 1, huge, "€")]) for k in (1, 2)]
    w = build(spark, events=golden_events(spark, extra=extra), crawl=golden_crawl(spark))
    assert marts.mart_daily_revenue(w.fact, w.dim_date, w.users).where("date = '2021-01-05'").first()["daily_revenue"] == pytest.approx(2.5e24)
    top = reports.top_products_per_country(w.fact, w.dim_location, w.users).where("country_name = 'GERMANY'").collect()
    assert {r["product_key"]: r["revenue_rank"] for r in top} == {61: 1, 62: 1, 10: 3, 20: 4}


def test_missing_cart_element_is_a_line(spark):
    carts = [event("n1", t(5, 1), "192.0.2.1", "4", "", ".de", "201", [None, line(10, 1, "5", "€")]), event("n2", t(5, 2), "192.0.2.1", "4", "", ".de", "202", [])]
    rows = Inputs(spark, events=spark.createDataFrame(carts, schemas.TRACKING_EVENTS)).lines.collect()
    assert sorted((r["order_key"], r["product_key"] or 0) for r in rows) == [(201, 0), (201, 10)]


def test_trailing_line_breaks_are_not_numbers(spark):
    events = spark.createDataFrame([event("n1", t(5, 1), "192.0.2.1", "4", "", ".de", "201", [line(10, 1, "12.5\n", "€"), line(10, 1, "12.5", "€")])], schemas.TRACKING_EVENTS)
    assert sorted(r["product_price"] or 0 for r in Inputs(spark, events=events).lines.collect()) == [0, 12.5]


def test_stored_marts_come_back_sorted(spark, source_dir):
    days = [event(f"d{k}", t(k, 5), "192.0.2.1", "1", "a@example.com", ".de", str(300 + k), [line(10 + k, 1, str(k * 37 % 23 + 1), "€")]) for k in range(5, 31)]
    spark.createDataFrame(days, schemas.TRACKING_EVENTS).write.mode("append").parquet(f"{source_dir}/tracking_events.parquet")
    stored = jobs.publish(spark, source_dir, "several_files", jobs.mart_daily_revenue(spark, source_dir).repartition(7), order_by=["date"])
    dates = [r["date"] for r in stored.collect()]
    assert len(dates) == 28 and dates == sorted(dates)
    revenue = [r["revenue_per_country"] for r in jobs.mart_geographic(spark, source_dir).collect()]
    assert revenue == sorted(revenue, reverse=True)


def test_ingestion_keeps_what_it_holds_back(spark, source_dir):
    broken = [None, t(5, 1), *NEW_SALE[2:]]
    spark.createDataFrame([tuple(broken)], schemas.TRACKING_EVENTS).write.mode("append").parquet(f"{source_dir}/tracking_events.parquet")
    assert jobs.ingest_tracking_events(spark, source_dir).count() == 7
    root = jobs._warehouse(spark, source_dir)
    assert [r["quarantine_reason"] for r in sinks.read_current(spark, root, "tracking_events_quarantine").collect()] == ["missing _id"]
    findings = {r["check_name"]: r["failures"] for r in sinks.read_current(spark, root, "tracking_events_findings").collect()}
    assert findings["null__id"] == 1 and findings["null_time_stamp"] == 0


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session._fallback_root("spark://host:7077", "file:/home/me/spark-warehouse")
    assert session._fallback_root("yarn", "hdfs://shop/warehouse") == "hdfs://shop/warehouse/_checkpoints"
    assert session._fallback_root("local[4]", "/tmp/wh/") == "/tmp/wh/_checkpoints"


def test_propensity_ignores_what_follows_the_checkout(spark):
    view = lambda k, hour: event(f"v{k}", t(1, hour), "192.0.2.1", "", "", ".de", None, None, collection="product_view", product="1", device="d")
    bought = event("c", t(1, 5), "192.0.2.1", "", "", ".de", "1", [line(1, 1, "5", "€")], device="d")
    events = lambda *rows: spark.createDataFrame(rows, schemas.TRACKING_EVENTS)
    before = propensity.visitor_features(events(view(1, 3), bought)).collect()
    after = propensity.visitor_features(events(view(1, 3), bought, view(2, 6), view(3, 7))).collect()
    assert before == after and before[0]["n_product_view"] == 1 and before[0]["converted"]


def test_crawled_rows_without_product_are_kept_apart(spark, source_dir):
    spark.createDataFrame([crawl_row(None, "Nameless too")], schemas.PRODUCT_CRAWL).write.mode("append").parquet(f"{source_dir}/product_crawl.parquet")
    jobs.ingest_product_crawl(spark, source_dir)
    assert sinks.read_current(spark, jobs._warehouse(spark, source_dir), "product_crawl_quarantine").count() == 2


def test_sales_are_converted_with_the_stored_rate_table(spark, source_dir):
    revenue = lambda: {r["date"].day: r["daily_revenue"] for r in jobs.mart_daily_revenue(spark, source_dir).collect()}
    jobs.load_currency_rates(spark, source_dir)
    before = revenue()
    doubled = golden_rates(spark).withColumn("exchange_rate_to_usd", F.col("exchange_rate_to_usd") * 2)
    jobs.publish(spark, source_dir, "currency_rates", doubled)
    assert revenue() == {day: 2 * value for day, value in before.items()}


def test_new_rate_sheet_changes_fact_and_marts(spark, source_dir, tmp_path):
    dest, sheet = str(tmp_path / "warehouse"), str(tmp_path / "sheet")
    jobs.build_warehouse(spark, source_dir, dest)
    before = days_of(spark, dest)
    dims = lambda: {name: sorted(map(str, warehouse.read_built_table(spark, dest, name).collect())) for name in warehouse.TABLES if name.startswith("dim_")}
    old_dims = dims()
    golden_rates(spark).withColumn("exchange_rate_to_usd", F.col("exchange_rate_to_usd") * 3).write.parquet(sheet)
    rows = jobs.update_rate_sheet(spark, source_dir, sheet, dest).collect()
    assert all(r["revenue_after"] == pytest.approx(3 * r["revenue_before"]) for r in rows)
    assert sum(r["line_count"] for r in rows) == warehouse.read_built_table(spark, dest, "fact_sales_order").count()
    assert days_of(spark, dest) == {day: pytest.approx(3 * value) for day, value in before.items()} and dims() == old_dims

    build = warehouse.current_build(spark, dest)
    golden_rates(spark).withColumn("exchange_rate_to_usd", F.lit(None).cast("double")).write.parquet(f"{sheet}-broken")
    with pytest.raises(ValueError, match="have no rate"):
        jobs.update_rate_sheet(spark, source_dir, f"{sheet}-broken", dest)
    assert warehouse.current_build(spark, dest) == build


def test_reports_are_published_together(spark, tmp_path, monkeypatch):
    dest = str(tmp_path)
    warehouse.build_warehouse(build(spark), dest)
    rows = {r["report"]: r for r in jobs.publish_reports(spark, dest).collect()}
    assert len(rows) == 15 and rows["mart_popular_product"]["revenue"] is None
    assert rows["mart_daily_revenue"]["row_count"] == 2 and rows["mart_daily_revenue"]["revenue"] == 4470.0
    assert rows["weekday_revenue"]["revenue"] == rows["weekly_revenue"]["revenue"] == 4470.0
    stored = sorted(map(tuple, warehouse.read_report(spark, dest, "order_summary").collect()))
    assert len(stored) == rows["order_summary"]["row_count"] > 0
    fails = lambda w: w.fact.select(F.raise_error(F.lit("lost")).alias("revenue"))
    monkeypatch.setitem(warehouse.REPORTS, "internal_sales_share", (fails, "revenue"))
    with pytest.raises(Exception, match="lost"):
        jobs.publish_reports(spark, dest)
    assert sorted(map(tuple, warehouse.read_report(spark, dest, "order_summary").collect())) == stored


def test_users_stores_dates_and_views_share_one_scan_of_the_events(spark, tmp_path):
    nameless = event("n1", t(9, 1), None, None, None, ".de", None, None)
    row = event("n2", t(2, 1), None, "", "", ".de", None, [None], product=" 60 ")
    blank = tuple(None if value == "1" else value for value in row)  # no store either
    path = f"{tmp_path}/tracking_events.parquet"
    golden_events(spark, extra=[nameless, blank, blank]).write.parquet(path)
    plain, shared = (build(spark, events=spark.read.schema(schemas.TRACKING_EVENTS).parquet(path)) for _ in range(2))
    warehouse.share_stages(shared)
    for name, scans in {"dim_user": 0, "dim_store": 0, "dim_date": 0, "dim_products": 1}.items():
        plan = getattr(shared, name)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == scans, name
        assert sorted(map(str, getattr(shared, name).collect())) == sorted(map(str, getattr(plain, name).collect())), name
