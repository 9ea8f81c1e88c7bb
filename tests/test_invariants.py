"""Invariants: partitioning does not change results; collapsing conserves quantity; odd rows are handled."""

from __future__ import annotations

from pyspark.sql import functions as F

from facetflow import jobs
from facetflow.plans import marts
from facetflow.plans.inputs import Inputs
from facetflow.session import cut_lineage


def test_results_do_not_depend_on_partitioning(spark, sf01):
    results = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        w = Inputs(spark, sf01)
        results.append(sorted(map(tuple, marts.mart_geographic(w.fact, w.dim_location, w.users).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_collapsing_conserves_quantity(spark, sf01):
    w = Inputs(spark, sf01)
    rate_count = w.rate_lookup.groupBy("currency_symbol").agg(F.count("*").alias("k"))
    expected = (
        w.lines.join(rate_count, "currency_symbol", "left")
        .select((F.coalesce("product_amount", F.lit(0)) * F.coalesce("k", F.lit(1))).alias("q"))
        .agg(F.sum("q"))
        .first()[0]
    )
    got = w.sales.where(F.col("date_key") != -1).agg(F.sum("product_amount")).first()[0]
    assert got == expected


def test_odd_rows_run_through_the_reports(spark, data_root):
    odd = f"{data_root}/odd"
    for name in ("mart_daily_revenue", "checkout_parse_failures", "quality_report", "visitor_identity_groups"):
        assert getattr(jobs, name)(spark, odd).count() > 0
    w = Inputs(spark, odd)
    assert w.fact.where(F.col("sales_order_key").isNull()).count() == 0
    assert w.fact.where("product_amount IS NULL OR product_price_usd IS NULL").count() == 0


def test_cut_lineage_keeps_rows_and_releases_the_cache(spark):
    df = spark.range(200).withColumn("x", F.col("id") * 2).where(F.col("id") % 3 != 0)
    cut = cut_lineage(df)
    assert sorted(cut.collect()) == sorted(df.collect())
    assert "ExistingRDD" in cut._jdf.queryExecution().executedPlan().toString()
    assert not df.is_cached
