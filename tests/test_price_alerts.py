"""Price alerts: SQL on the test tables, arrival in any order, and made-up landings by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from strataflow.sources import tables
from strataflow.streaming import alerts


def _landing(number: int, day: int, price: object):
    """A made-up landing of coin a for a day of March; higher numbers land later."""
    body = '{"market_data": {"current_price": {"usd": %s}}}' % price
    return number, f"bronze/coin=a/date=2026-03-{day:02d}/raw.json", body, dt.datetime(2026, 3, 1) + dt.timedelta(hours=number)


ROWS = [
    _landing(1, 1, 100),
    _landing(2, 2, 110),  # exactly the threshold: no alert
    _landing(3, 2, 150),  # alerts, against 100
    _landing(4, 2, 160),  # not the day's first alert
    _landing(5, 3, '"160"'),  # against 160, the last landing of the day before
    _landing(6, 2, 10),  # a correction after a later day has landed
    _landing(7, 3, 0),
    _landing(8, 3, 5),  # alerts, against the correction
    _landing(9, 5, 900),  # no price on the day before
]
EXPECTED = [(2, 3, 150.0, 100.0), (3, 8, 5.0, 10.0)]


def _found(df):
    return sorted((r.as_of_date.day, r.landing_id, r.price_usd, r.previous_price) for r in df.collect())


def test_first_alert_of_each_day(spark):
    landed = spark.createDataFrame(ROWS + ROWS[2:4], tables.LANDED_OBJECTS)
    assert _found(alerts.price_alerts(alerts.priced_landings(landed), 0.1000001)) == EXPECTED
    assert _found(alerts.price_alerts(alerts.priced_landings(landed), 20.0)) == []
