"""Landing history, prices as published and backfill requests: SQL on the test tables, made-up landings by hand."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from strataflow.operators import history, planning
from strataflow.plans import history as jobs
from strataflow.sources import tables
from tests.conftest import duck
from tests.helpers import check

NAMES = ["key_landing_history", "prices_as_published", "gap_backfill_requests"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert check(getattr(jobs, name)(spark, root), duck(root), getattr(jobs, name.upper() + "_SQL"))


def test_a_key_that_fills_several_ranges(spark):
    """Made-up rows: one key has most of them, in several ranges; numbers and neighbours go on across their borders."""
    rows = spark.range(4000).select(
        F.when(F.col("id") % 5 < 4, "hot").otherwise(F.concat(F.lit("k"), (F.col("id") % 35).cast("string"))).alias("key"),
        ((F.col("id") * 7919) % 4000).alias("at"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = history.numbered(rows, "key", ["at"], ["at"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    by_key = {}
    for r in got:
        by_key.setdefault(r.key, []).append((r.version, r.at, r.previous and r.previous.at))
    assert len(got) == 4000 and len(by_key["hot"]) == 3200
    for found in by_key.values():
        found.sort()
        places = [at for _, at, _ in found]
        assert places == sorted(places)
        assert [(v, p) for v, _, p in found] == list(enumerate([None, *places[:-1]], 1))


def _landings(spark, *rows):
    """Made-up landings of (key, time, price or body)."""
    def body(price):
        return price if isinstance(price, str) else json.dumps({"market_data": {"current_price": {"usd": price}}})

    full = [(n, key, body(price), dt.datetime.fromisoformat(at)) for n, (key, at, price) in enumerate(rows)]
    return spark.createDataFrame(full, tables.LANDED_OBJECTS)


def _key(coin, day):
    return f"bronze/marketfeed/coin={coin}/date={day}/raw.json"


def test_published_price_is_the_last_one_by_seven(spark):
    a, b, c = (_key(coin, "2026-03-01") for coin in "abc")
    landed = _landings(
        spark, (a, "2026-03-02 06:00:00", 1.0), (a, "2026-03-02 07:00:00", 2.0), (a, "2026-03-02 07:00:00.000001", 3.0),
        (b, "2026-03-02 05:00:00", 1.0), (b, "2026-03-02 06:00:00", None), (b, "2026-03-02 09:00:00", ""),
        (c, "2026-03-04 00:00:00", 5.0), (_key("d", "2026-02-30"), "2026-03-01 00:00:00", 5.0),
    )  # a null or unreadable price replaces the one before
    got = {r.coin_id: (r.published_price, r.current_price, r.revised) for r in history.published_prices(landed).collect()}
    assert got == {"a": (2.0, 3.0, True), "b": (None, None, False), "c": (None, 5.0, True)}


def test_requests_plan_every_missing_day_once(spark):
    days = {"a": [1, 2, 5, 6, 20], "b": [3], "0c": [1, 3, 5, 9, 10]}
    rows = [(_key(coin, f"2026-03-{d:02}"), "2026-03-25 00:00:00", 1.0) for coin, own in days.items() for d in own]
    rows += [(_key("a", "2026-03-04"), "2026-03-25 00:00:00", ""), (_key("a", "2026-03-20") + ".old", "2026-03-25 00:00:00", 1.0)]
    today = dt.date(2026, 3, 20)
    requests = history.backfill_requests(history.stored_days(_landings(spark, *rows), today))
    runs = requests.withColumns({"run_id": F.monotonically_increasing_id(), "backfill_complete": F.lit(False)})
    planned = sorted((r.coin_id, r.as_of_date.day) for r in planning.plan_dates(runs, today).collect())
    assert planned == [("0c", 2), ("0c", 4), ("0c", 6), ("0c", 7), ("0c", 8), ("a", 3), ("a", 4)]
