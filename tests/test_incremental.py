"""High-water-mark selection, upsert by key, day replacement and versioned publishing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from facetflow.plans.inputs import Inputs
from facetflow.session import scratch_path
from facetflow.sources import sinks
from tests.golden import golden_crawl, golden_events, golden_geo, golden_rates, t

UTC = dt.timezone.utc
T1, T2, T3 = (dt.datetime(2021, 1, d, tzinfo=UTC) for d in (1, 2, 3))


def frame(spark, rows):
    return spark.createDataFrame(rows, "k string, ts timestamp")


def _inputs(spark, run_ts, events=None):
    return Inputs(spark, events=events or golden_events(spark), crawl=golden_crawl(spark), ip_geo=golden_geo(spark),
                  rates=golden_rates(spark), run_ts=run_ts)


def test_failed_write_is_invisible(spark):
    root = scratch_path(spark, "test-publish")
    good = spark.createDataFrame([(1,)], "x int")
    sinks.publish_table(good, root, "t")
    bad = spark.createDataFrame([("boom",)], "x string").select(F.raise_error(F.col("x")).alias("x"))
    try:
        sinks.publish_table(bad, root, "t")
    except Exception:
        pass
    assert [r["x"] for r in sinks.read_current(spark, root, "t").collect()] == [1]
