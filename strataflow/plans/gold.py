"""Gold-layer jobs that read the fact table: lookback planning, upsert preview, audit and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataflow.functions.paths import utc_day_of
from strataflow.operators import incremental, quality, reports, stages
from strataflow.plans.silver import SILVER_STAGE_CTE
from strataflow.sources import tables

LOOKBACK = incremental.DEFAULT_LOOKBACK_DAYS

# DuckDB: the lookback cutoff from gold and the batch it selects from the silver stage.
BATCH_CTE = (
    SILVER_STAGE_CTE
    + """,
cutoff AS (SELECT coalesce(max(as_of_date), DATE '1900-01-01') - INTERVAL 35 DAY AS c FROM gold_metrics),
batch AS (
  SELECT coin_id, as_of_date, price_usd, market_cap_usd, volume_usd FROM silver_stage
  WHERE as_of_date >= (SELECT CAST(c AS DATE) FROM cutoff)),
incremental AS (
  SELECT g.coin_id, g.as_of_date, g.price_usd, g.market_cap_usd, g.volume_usd FROM gold_metrics g
  WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.coin_id = g.coin_id AND b.as_of_date = g.as_of_date)
  UNION ALL SELECT * FROM batch)
"""
)


def gold_high_water_mark(spark: SparkSession, tables_dir: str, lookback_days: int = LOOKBACK) -> DataFrame:
    """Gold's latest date (1900-01-01 when empty) and the cutoff of the next incremental load."""
    return incremental.high_water_mark(tables.gold_metrics(spark, tables_dir), lookback_days)


GOLD_HIGH_WATER_MARK_SQL = """
SELECT coalesce(max(as_of_date), DATE '1900-01-01') AS latest_date,
       CAST(coalesce(max(as_of_date), DATE '1900-01-01') - INTERVAL 35 DAY AS DATE) AS cutoff
FROM gold_metrics
"""


def _batch(spark: SparkSession, tables_dir: str, lookback_days: int) -> DataFrame:
    gold = tables.gold_metrics(spark, tables_dir)
    cutoff = incremental.cutoff_date(gold, lookback_days)
    silver = stages.conform_silver(tables.silver_files(spark, tables_dir))
    return incremental.lookback_batch(silver, cutoff)


def lookback_batch(spark: SparkSession, tables_dir: str, lookback_days: int = LOOKBACK) -> DataFrame:
    """Silver rows the next incremental gold load must reprocess: on or after the cutoff."""
    return _batch(spark, tables_dir, lookback_days)


LOOKBACK_BATCH_SQL = "WITH " + BATCH_CTE + "SELECT * FROM batch"


def delete_insert_upsert(spark: SparkSession, tables_dir: str, lookback_days: int = LOOKBACK) -> DataFrame:
    """Gold merged with the lookback batch: unmatched gold rows plus every batch row."""
    gold = tables.gold_metrics(spark, tables_dir)
    return incremental.delete_insert(gold, _batch(spark, tables_dir, lookback_days))


DELETE_INSERT_UPSERT_SQL = "WITH " + BATCH_CTE + "SELECT * FROM incremental"


def audit_gold_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checks declared for gold (key columns not null, unique grain) with verdicts."""
    return quality.audit(tables.gold_metrics(spark, tables_dir), "gold", quality.GOLD_CHECKS)


AUDIT_GOLD_LAYER_SQL = """
WITH counts AS (
  SELECT 'not_null' AS "check", 'coin_id' AS "column", count(*) FILTER (WHERE coin_id IS NULL) AS failures FROM gold_metrics
  UNION ALL SELECT 'not_null', 'as_of_date', count(*) FILTER (WHERE as_of_date IS NULL) FROM gold_metrics
  UNION ALL SELECT 'unique', 'coin_id|as_of_date', (
    SELECT count(*) FROM (SELECT coin_id, as_of_date FROM gold_metrics
                          WHERE coin_id IS NOT NULL AND as_of_date IS NOT NULL
                          GROUP BY 1, 2 HAVING count(*) > 1)))
SELECT 'gold' AS "table", "check", "column", failures, failures = 0 AS passed FROM counts
"""


def price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coin, date and price for all of gold in date order, for charts."""
    return reports.price_series(tables.gold_metrics(spark, tables_dir))


PRICE_SERIES_SQL = """
SELECT coin_id, as_of_date, price_usd FROM gold_metrics
ORDER BY as_of_date ASC NULLS LAST, coin_id ASC NULLS LAST, price_usd ASC NULLS LAST
"""


def report_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report caption: first row's coin, first and last dates, row count."""
    return reports.report_header(tables.gold_metrics(spark, tables_dir))


REPORT_HEADER_SQL = """
SELECT (SELECT min(coin_id) FROM gold_metrics
        WHERE as_of_date = (SELECT min(as_of_date) FROM gold_metrics)) AS first_coin,
       min(as_of_date) AS first_date, max(as_of_date) AS last_date, count(*) AS row_count
FROM gold_metrics
"""


def coin_coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin: how much of its date range gold covers."""
    return reports.coverage(tables.gold_metrics(spark, tables_dir))


COIN_COVERAGE_SUMMARY_SQL = """
SELECT coin_id, min(as_of_date) AS first_date, max(as_of_date) AS last_date,
       count(DISTINCT as_of_date) AS days,
       (max(as_of_date) - min(as_of_date)) + 1 - count(DISTINCT as_of_date) AS missing_days
FROM gold_metrics WHERE coin_id IS NOT NULL AND as_of_date IS NOT NULL GROUP BY coin_id
"""


def gold_date_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day missing from a coin's gold history between its first and last date."""
    return reports.date_gaps(tables.gold_metrics(spark, tables_dir))


GOLD_DATE_GAPS_SQL = """
WITH k AS (SELECT DISTINCT coin_id, as_of_date FROM gold_metrics WHERE coin_id IS NOT NULL AND as_of_date IS NOT NULL),
b AS (SELECT coin_id, min(as_of_date) AS lo, max(as_of_date) AS hi FROM k GROUP BY coin_id),
cal AS (SELECT coin_id, CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS missing_date
        FROM b WHERE hi - lo > 1)
SELECT coin_id, missing_date FROM cal
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.coin_id = cal.coin_id AND k.as_of_date = cal.missing_date)
"""


def grain_key_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gold row's grain key as text, ``coin|YYYY-MM-DD``."""
    return reports.grain_key_strings(tables.gold_metrics(spark, tables_dir))


GRAIN_KEY_STRINGS_SQL = """
SELECT coin_id, as_of_date, coin_id || '|' || strftime(as_of_date, '%Y-%m-%d') AS grain_key FROM gold_metrics
"""


def gold_freshness(spark: SparkSession, tables_dir: str, expected_date: dt.date | None = None) -> DataFrame:
    """Whether gold holds data up to ``expected_date`` (default: yesterday, UTC)."""
    expected = expected_date if expected_date is not None else F.date_sub(utc_day_of(F.current_timestamp()), 1)
    return quality.freshness(tables.gold_metrics(spark, tables_dir), expected)


GOLD_FRESHNESS_SQL = """
SELECT max(as_of_date) AS latest_date,
       CAST(CAST(timezone('UTC', now()) AS DATE) - INTERVAL 1 DAY AS DATE) AS expected_date,
       coalesce(max(as_of_date) >= CAST(CAST(timezone('UTC', now()) AS DATE) - INTERVAL 1 DAY AS DATE), false) AS fresh
FROM gold_metrics
"""
