"""The load from landed objects: each run's gates, what reaches gold, and the command's exit code."""

from __future__ import annotations

import datetime as dt
import json
import re
from strataflow.operators import current
from strataflow.sources import tables

RUNS = "run_id bigint, coin_id string, ds date, run_backfill boolean, backfill_days int, backfill_complete boolean, requested_at timestamp"
LANDED = "landing_id bigint, object_key string, body string, landed_at timestamp"
SILVER = "file_path string, coin_id string, as_of_date date, ingested_at timestamp, price_usd double, market_cap_usd double, volume_usd double, payload string"
GOLD = "coin_id string, as_of_date date, price_usd double, market_cap_usd double, volume_usd double"
TODAY = dt.date(2026, 3, 10)
STAMP = dt.datetime(2026, 3, 10, 1)


def test_no_body_is_shuffled(spark, small_dir, capsys):
    landed = tables.landed_objects(spark, small_dir)
    keys = landed.select("object_key").distinct()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        objects = current.planned_objects(landed, keys)
        objects.explain(mode="formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = [part for part in capsys.readouterr().out.split("\n\n") if re.match(r"\(\d+\) Exchange", part.strip())]
    assert shuffled and not any("body" in part for part in shuffled)
    assert sorted(map(str, objects.collect())) == sorted(map(str, current.current_objects(landed).select(objects.columns).collect()))
