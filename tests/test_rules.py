"""Rule vectors for the column-level cleansing functions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from facetflow.functions import labels, parse
from facetflow.functions.keys import surrogate_key
from facetflow.functions.text import utrim
from facetflow.plans import staging
from facetflow.sources import schemas


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def apply(spark, fn, values, ddl="v string"):
    df = one_col(spark, values, ddl)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_unicode_trim(spark):
    assert apply(spark, utrim, ["\t a b  ", "　x", None, ""]) == ["a b", "x", None, ""]


def test_price_values(spark):
    texts = ["1.234,56", "1,234.56", "12,50", "99", "1,234", "1.234", None, "", "  ",
             "1,234,567", "1.234.567", "1 234,56", "1 234,56", "1'234.50", "-", "12d", "12f", "0,00"]
    expected = [1234.56, 1234.56, 12.5, 99.0, 1.234, 1.234, 0.0, 0.0, 0.0,
                None, None, None, None, None, None, None, None, 0.0]
    assert apply(spark, parse.price_value, texts) == expected


def test_order_numbers(spark):
    texts = ["100.0", "12.7", "12.5", " 42 ", "abc", "", None, "-12.5", "1e3"]
    assert apply(spark, parse.order_number, texts) == [100, 13, 13, 42, None, None, None, -13, None]


def test_user_numbers(spark):
    assert apply(spark, parse.user_number, [" 100 ", "", "-", "0", "1.5", None]) == [100, None, None, 0, None, None]


def test_local_time_shapes(spark):
    texts = ["2026-03-05 01:29:53", "2026-3-5 1:02:03", "2026-03-05T01:29:53.5", "10/03/2026 09:20",
             "2026-03-05 01:29:53+02:00", "2026", "2026-02-30 10:00:00", " 2026-03-05 01:29:53 "]
    got = apply(spark, parse.local_wall_time, texts)
    assert [g is not None for g in got] == [True, True, True, False, False, False, False, True]
    assert str(got[1]) == "2026-03-05 01:02:03"


def test_storefront(spark):
    urls = ["https://shop.example.de/x", "https://shop.example.co.uk/", "https://example.com/fr/",
            "https://shop.example.de", None, "HTTPS://SHOP.EXAMPLE.DE/X"]
    assert apply(spark, parse.storefront, urls) == ["DE", "UK", "COM", None, None, None]


def test_currency_cleaning(spark):
    texts = ["CAD $", "kr.", "1.234,00 €", "Bs.S.", "12,00", None, "1 234 CHF ", "d.ك‏"]
    assert apply(spark, parse.cleaned_currency, texts) == ["CAD$", "kr", "€", "BsS", "", None, "CHF", "dك‏"]


def test_rate_symbol_cleaning_keeps_dots(spark):
    assert apply(spark, parse.cleaned_rate_symbol, ["Bs.S.", "лв.", " R$ ", "د.ك‏"]) == ["Bs.S.", "лв.", "R$", "د.ك‏"]


def test_currency_resolution(spark):
    pairs = [("NO", "kr"), (None, "kr"), ("COM", "kr"), ("DE", ""), ("DE", None), ("FR", ""), ("MX", "MXN$"),
             ("HK", "$"), ("HK", "HKD$"), ("AR", "$"), ("JP", "￥"), ("EC", "USD$"), ("US", "USD$"), ("SE", "Kr")]
    df = spark.createDataFrame(pairs, "front string, sym string")
    got = [r[0] for r in df.select(parse.resolved_currency(F.col("front"), F.col("sym"))).collect()]
    assert got == ["NOkr", "SEKr", "kr", "€", None, "", "MXN", "HK$", "HK$", "AR$", "JP￥", "$", "USD$", "Kr"]


def test_option_labels(spark):
    got = apply(spark, lambda c: labels.option_label(c, True), ["Pink-Saphire", "Pink-Sapphire", "Black_Diamond", " RUBY ", None])
    assert got == ["sapphire", "pink sapphire", "black diamond", "ruby", None]
    assert apply(spark, lambda c: labels.option_label(c, False), ["Blue-Saphire"]) == ["blue saphire"]


ALLOYS = [
    ("Weißgold 585", "585", "Gold", "White"),
    ("Weiß-Gelbgold 375", "375", "Gold", "White Yellow"),
    ("Gelb-Weißgold 750", "750", "Gold", "Yellow White"),
    ("585 White / Red Gold", "585", "Gold", "White Rose"),
    ("Rot_Weißgold 585", "585", "Gold", "Rose White"),
    ("585 Red Gold", "585", "Gold", "XNA"),
    ("925 Silber", "925", "Silver", "White"),
    ("950 Platin", "950", "Platinum", "White"),
    ("Palladium", "XNA", "Palladium", "White"),
    ("Stainless / 585 Yellow Gold", "585", "Stainless Steel /585 Gold", "Yellow"),
    ("Ceramic / 585 Rose Gold", "585", "Ceramic / 585 Gold", "Rose"),
    ("Stainless Gold", "XNA", "XNA", "XNA"),
    ("Titanium", "XNA", "XNA", "XNA"),
]


def _cart_events(spark, options):
    row = dict.fromkeys(f.name for f in schemas.TRACKING_EVENTS.fields)
    row.update(_id="x", collection="checkout_success",
               cart_products=[(1, 1, "1", "€", [(None, lab, None, val) for lab, val in options])])
    return spark.createDataFrame([tuple(row.values())], schemas.TRACKING_EVENTS)


def test_alloy_classification(spark):
    events = _cart_events(spark, [("alloy", raw) for raw, *_ in ALLOYS])
    got = {r["alloy_name"]: (r["alloy_fineness"], r["alloy_material"], r["alloy_color"]) for r in staging.stg_alloy(events).collect()}
    for raw, fineness, material, colour in ALLOYS:
        name = raw.strip().lower().replace("-", " ").replace("_", " ")
        assert got[name] == (fineness, material, colour), raw


# Email addresses below are made up for the test.
@pytest.mark.parametrize(
    "emails, chosen",
    [
        (["b@x", "a@x"], "a@x"),
        (["", "a@x"], "a@x"),
        (["", "-", "a@x"], "a@x"),
        ([None, "", "a@x"], "XNA"),
        ([None, "", "Bob@x"], "Bob@x"),
        ([None], "XNA"),
    ],
)
def test_email_choice(spark, emails, chosen):
    fields = [f.name for f in schemas.TRACKING_EVENTS.fields]
    rows = []
    for i, e in enumerate(emails):
        row = dict.fromkeys(fields)
        row.update(_id=str(i), user_id_db="7", email_address=e)
        rows.append(tuple(row[f] for f in fields))
    users = staging.stg_user(spark.createDataFrame(rows, schemas.TRACKING_EVENTS)).collect()
    assert [(r["user_key"], r["user_unique_email_address"]) for r in users] == [(7, chosen)]


def test_non_integer_user_fails(spark):
    fields = [f.name for f in schemas.TRACKING_EVENTS.fields]
    row = dict.fromkeys(fields)
    row.update(_id="1", user_id_db="12a")
    df = spark.createDataFrame([tuple(row[f] for f in fields)], schemas.TRACKING_EVENTS)
    with pytest.raises(Exception, match="not an integer"):
        staging.stg_user(df).collect()


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None), ("ab", "")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key(F.col("x"), F.col("y"))).collect()]
    assert keys[1] is None
    assert keys[0] == keys[2] and keys[0] >= 0
