"""Fetching snapshots through an injected transport: retries, failures and credentials."""

from __future__ import annotations

import datetime as dt

import pytest

from strataflow.operators import planning
from strataflow.sources.http import api_key, fetch_snapshots

RUNS = "run_id bigint, coin_id string, ds date, run_backfill boolean, backfill_days int, backfill_complete boolean"
# A made-up key for the test; it must never show up in any output column.
FAKE_KEY = "test-key-0000"


def _requests(spark, days=3):
    runs = spark.createDataFrame([(1, "alpha", dt.date(2026, 3, 10), True, days, False)], RUNS)
    plan = planning.batch_dates(planning.plan_dates(runs, dt.date(2026, 3, 10)), size=2)
    return plan.select("run_id", "coin_id", "as_of_date", "position", "batch_id",
                       *planning.request_columns("https://api.example/"))


def ok_transport(request):
    assert request["headers"] == {"x-api-key": FAKE_KEY}
    assert request["url"] == "https://api.example/api/v3/coins/alpha/history"
    return 200, '{"market_data": {"current_price": {"usd": 1.5}}, "date": "%s"}' % request["params"]["date"]


def failing_transport(request):
    return 500, "server error"


def text_transport(request):
    return 200, "<html>not json</html>"


def test_api_key_precedence():
    assert api_key({"x_cg_demo_api_key": "", "api_key": "b", "password": "c"}) == "b"
    assert api_key({"password": "c"}) == "c"
    assert api_key({}) is None


@pytest.mark.parametrize("transport", [failing_transport, text_transport])
def test_fetch_fails_after_retries(spark, transport):
    with pytest.raises(Exception, match="after 3 retries"):
        fetch_snapshots(_requests(spark, 1), transport=transport, backoff_seconds=0.0).collect()


def test_failures_can_be_recorded(spark):
    rows = fetch_snapshots(_requests(spark, 2), transport=failing_transport, backoff_seconds=0.0,
                           raise_on_failure=False).collect()
    assert len(rows) == 2 and all(r.body is None and "HTTP 500" in r.error for r in rows)
