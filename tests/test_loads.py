"""Jobs that write the layers: results, gating, idempotent reruns and untouched partitions."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from strataflow.operators import incremental
from tests.compare import  sql_rows


GOLD = "coin_id string, as_of_date date, price_usd double, market_cap_usd double, volume_usd double"


def _d(s):
    return dt.date.fromisoformat(s)


def _expected_silver_load(spark, tables_dir, con):
    """Silver after the load, stated in SQL (ingested_at left out: it is the write time)."""
    from strataflow.plans.bronze import _CURRENT_SQL
    from strataflow.plans.planning import PLAN_CTE

    sql = (
        "WITH "
        + PLAN_CTE
        + ","
        + _CURRENT_SQL
        + """,
k AS (SELECT DISTINCT run_id, coin_id, as_of_date,
        'bronze/marketfeed/coin=' || coin_id || '/date=' || strftime(as_of_date, '%Y-%m-%d') || '/raw.json' AS object_key
      FROM plan),
bad AS (SELECT DISTINCT run_id FROM k LEFT JOIN typed t USING (object_key) WHERE t.object_key IS NULL OR t.is_empty),
loaded AS (SELECT DISTINCT k.coin_id, k.as_of_date, k.object_key FROM k WHERE run_id NOT IN (SELECT run_id FROM bad)),
fresh AS (SELECT l.coin_id, l.as_of_date, t.price_usd, t.market_cap_usd, t.volume_usd
          FROM loaded l JOIN typed t USING (object_key)),
old AS (SELECT *, regexp_extract(file_path, 'coin=([^/]*)', 1) AS pc,
          CASE WHEN regexp_matches(regexp_extract(file_path, 'as_of_date=([^/]*)', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
               THEN TRY_CAST(regexp_extract(file_path, 'as_of_date=([^/]*)', 1) AS DATE) END AS pd
        FROM silver_files)
SELECT coalesce(coin_id, pc) AS coin_id, coalesce(as_of_date, pd) AS as_of_date, price_usd, market_cap_usd, volume_usd
FROM old WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.coin_id = old.pc AND f.as_of_date = old.pd)
UNION ALL SELECT * FROM fresh
"""
    )
    return sql_rows(con, sql)


def _replay_by_hand(gold_rows, silver_rows, first, last, lookback=35):
    """The daily delete-insert load run once per day, on plain Python rows."""
    gold = [tuple(r) for r in gold_rows]
    day = first
    while day <= last:
        dates = [r[1] for r in gold if r[1] is not None]
        latest = max(dates) if dates else dt.date(1900, 1, 1)
        cutoff = latest - dt.timedelta(days=lookback)
        limit = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        batch = [
            (c, d, p, m, v)
            for c, d, ing, p, m, v in silver_rows
            if d is not None and d >= cutoff and ing is not None and ing < limit
        ]
        keys = {(c, d) for c, d, *_ in batch if c is not None}
        gold = [r for r in gold if r[0] is None or r[1] is None or (r[0], r[1]) not in keys] + batch
        day += dt.timedelta(days=1)
    return gold


def test_replay_with_null_coins(spark):
    # made-up rows: a null coin is inserted once per day that loads it and never deleted
    gold = spark.createDataFrame([("a", _d("2026-02-01"), 1.0, None, None)], GOLD)
    silver = spark.createDataFrame(
        [(None, _d("2026-02-01"), dt.datetime(2026, 2, 1, 5), 2.0, None, None),
         ("a", _d("2026-02-01"), dt.datetime(2026, 2, 2, 5), 3.0, None, None)],
        "coin_id string, as_of_date date, ingested_at timestamp, price_usd double, market_cap_usd double, volume_usd double",
    )
    got = sorted(
        (r.coin_id or "", r.price_usd)
        for r in incremental.replay_daily(gold, silver, _d("2026-02-01"), _d("2026-02-03")).collect()
    )
    assert got == [("", 2.0), ("", 2.0), ("", 2.0), ("a", 3.0)]
