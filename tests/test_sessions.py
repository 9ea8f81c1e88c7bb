"""Device sessions split by an inactivity gap, and cart abandonment per day."""

from __future__ import annotations

import datetime as dt

from facetflow.plans.reports import session_cart_abandonment
from facetflow.sources import schemas
from tests.golden import event

UTC = dt.timezone.utc


def at(h, m, s=0, us=0):
    return dt.datetime(2021, 1, 1, h, m, s, us, tzinfo=UTC)


def ev(n, ts, device, collection):
    # Made-up tracker events: only device, time and type matter here.
    return event(f"s{n}", ts, "192.0.2.1", "", "", ".de", None, [], collection=collection, device=device)


def test_gap_boundaries_and_abandonment(spark):
    rows = [
        # device a: added at 10:00, silent for exactly 30 minutes, then a new session that completes
        ev(1, at(10, 0, 1), "a", "product_view"),
        ev(2, at(10, 0, 30), "a", " Cart_Add "),
        ev(3, at(10, 30, 30), "a", "cart_add"),
        ev(4, at(10, 45), "a", "checkout_success"),
        # device b: pauses of 29:59 keep one session; added, never completed
        ev(5, at(11, 0), "b", "cart_add"),
        ev(6, at(11, 29, 59), "b", "product_view"),
        ev(7, at(11, 59, 58), "b", "product_view"),
        # device c: a burst inside one minute, no cart
        *[ev(10 + i, at(12, 0, i), "c", "product_view") for i in range(5)],
        # no device: not part of any session
        ev(20, at(12, 0), None, "cart_add"),
    ]
    events = spark.createDataFrame(rows, schemas.TRACKING_EVENTS)
    got = session_cart_abandonment(events).collect()
    assert len(got) == 1
    r = got[0]
    assert r["date"] == dt.date(2021, 1, 1)
    # a: two sessions (the first abandoned, the second completed); b: one abandoned; c: one
    assert (r["sessions"], r["cart_sessions"], r["completed_sessions"], r["abandoned_sessions"]) == (4, 3, 1, 2)
    assert r["abandonment_rate"] == 2 / 3
