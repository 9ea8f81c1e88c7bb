"""Typed reading and ingestion checks of the raw sources."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from facetflow.sources import readers, schemas


def write_text(content: str) -> str:
    folder = tempfile.mkdtemp(prefix="facetflow-src-", dir="/tmp")
    path = os.path.join(folder, "currency_rates.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(content)
    return path


# Rate rows invented for the test: a quoted comma, an exponent, the code NA,
# a repeated country and symbols with non-ASCII and invisible characters.
RATES_CSV = (
    "country_name,country_code,currency_symbol,currency_name,exchange_rate_to_usd\n"
    '"Congo, Democratic Republic of the",CD,FC,Congolese Franc,0.000357\n'
    "Venezuela,VE,Bs.S.,Bolivar Soberano,2.75e-07\n"
    "Namibia,NA,N$,Namibia Dollar,0.05376\n"
    "Germany,DE,€,Euro,1.0871\n"
    "Germany,DE,EUR,Euro,1.0871\n"
    "Kuwait,KW,د.ك‏,Kuwaiti Dinar,3.2468\n"
)


def test_rate_sheet_csv_is_read_exactly(spark):
    rows = readers.read_currency_rates(spark, write_text(RATES_CSV)).collect()
    assert len(rows) == 6
    assert rows[0]["country_name"] == "Congo, Democratic Republic of the"
    assert rows[1]["exchange_rate_to_usd"] == 2.75e-07
    assert rows[2]["country_code"] == "NA"
    assert rows[5]["currency_symbol"] == "د.ك‏"


def test_bad_rate_fails_the_load(spark):
    bad = RATES_CSV + "Nowhere,NW,X,Nothing,not-a-number\n"
    with pytest.raises(Exception):
        readers.read_currency_rates(spark, write_text(bad)).collect()


def test_events_without_id_or_time_are_quarantined(spark):
    fields = [f.name for f in schemas.TRACKING_EVENTS.fields]

    def row(_id, ts):
        r = dict.fromkeys(fields)
        r.update(_id=_id, time_stamp=ts)
        return tuple(r[f] for f in fields)

    ts = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([row("a", ts), row("a", ts), row(None, ts), row("b", None)], schemas.TRACKING_EVENTS)
    folder = tempfile.mkdtemp(prefix="facetflow-ev-", dir="/tmp")
    df.write.parquet(os.path.join(folder, "tracking_events.parquet"))
    staged = readers.ingest_tracking_events(spark, readers.source_path(folder, "tracking_events"))
    assert staged.data.count() == 2
    reasons = sorted(r["quarantine_reason"] for r in staged.quarantine.collect())
    assert reasons == ["missing _id", "missing time_stamp"]
    findings = {r["check_name"]: r["failures"] for r in staged.findings.collect()}
    assert findings["duplicate__id"] == 1 and findings["null__id"] == 1


def test_declared_types_are_enforced(spark):
    folder = tempfile.mkdtemp(prefix="facetflow-geo-", dir="/tmp")
    spark.range(3).select(F.col("id").alias("ip")).write.parquet(os.path.join(folder, "ip_geo.parquet"))
    with pytest.raises(Exception):
        readers.read_ip_geo(spark, readers.source_path(folder, "ip_geo")).collect()


def test_crawl_rows_without_product_are_dropped_and_counted(spark, sf01):
    staged = readers.ingest_product_crawl(spark, readers.source_path(sf01, "product_crawl"))
    dropped = {r["check_name"]: r["failures"] for r in staged.findings.collect()}["dropped_null_product_id"]
    total = readers.read_product_crawl(spark, readers.source_path(sf01, "product_crawl")).count()
    assert staged.data.count() + dropped == total and dropped > 0
