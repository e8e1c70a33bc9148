"""Planning and run-monitoring jobs over the load requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strataflow.operators import monitoring, planning
from strataflow.sources import tables

# Base URL of the market data API used when none is given.
DEFAULT_BASE_URL = "https://api.marketfeed.example/"


def load_plan(spark: SparkSession, tables_dir: str, today: dt.date | None = None) -> DataFrame:
    """The plan rows of every load request (see ``plan_load_dates``)."""
    return planning.plan_dates(tables.run_requests(spark, tables_dir), today)


def plan_load_dates(spark: SparkSession, tables_dir: str, today: dt.date | None = None) -> DataFrame:
    """Every date each load request must load, with backfill rules (``today`` defaults to the UTC date)."""
    return load_plan(spark, tables_dir, today)


# DuckDB form of the plan; {today} is replaced by a date expression.
_PLAN_CTE = """
r AS (SELECT run_id, coin_id, ds, backfill_complete, run_backfill,
             coalesce((NOT backfill_complete) AND coalesce(run_backfill, true), false) AS backfill,
             coalesce(backfill_days, 30) AS n,
             least(ds, CAST({today} - INTERVAL 1 DAY AS DATE)) AS anchor
      FROM run_requests),
plan AS (
  SELECT run_id, coin_id, CAST(anchor - CAST(i AS INTEGER) AS DATE) AS as_of_date,
         CAST(i - 1 AS INTEGER) AS position, backfill
  FROM r, generate_series(1, greatest(r.n, 0)) AS t(i) WHERE backfill AND n >= 1
  UNION ALL
  SELECT run_id, coin_id, ds, 0, backfill FROM r WHERE NOT backfill)
"""
_TODAY = "CAST(timezone('UTC', now()) AS DATE)"
PLAN_CTE = _PLAN_CTE.replace("{today}", _TODAY)

PLAN_LOAD_DATES_SQL = "WITH " + PLAN_CTE + "SELECT run_id, coin_id, as_of_date, position, backfill FROM plan"


def batch_load_dates(
    spark: SparkSession, tables_dir: str, today: dt.date | None = None, size: int = planning.DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Each run's planned dates grouped into fetch batches of ``size``."""
    return planning.batch_dates(load_plan(spark, tables_dir, today), size)


BATCH_LOAD_DATES_SQL = (
    "WITH "
    + PLAN_CTE
    + "SELECT run_id, coin_id, as_of_date, position, CAST(floor(position / 20) AS INTEGER) AS batch_id FROM plan"
)


def api_request_urls(
    spark: SparkSession, tables_dir: str, today: dt.date | None = None, base_url: str = DEFAULT_BASE_URL
) -> DataFrame:
    """The market API request (URL and date parameter) of every planned coin and date."""
    return planning.request_urls(load_plan(spark, tables_dir, today), base_url)


API_REQUEST_URLS_SQL = (
    "WITH "
    + PLAN_CTE
    + f"""
SELECT run_id, position, '{DEFAULT_BASE_URL.rstrip("/")}' || '/api/v3/coins/' || coin_id || '/history' AS url,
       strftime(as_of_date, '%Y-%m-%d') AS date_param
FROM plan
"""
)


def partition_paths(spark: SparkSession, tables_dir: str, today: dt.date | None = None) -> DataFrame:
    """Bronze object key and silver partition prefix of every planned key."""
    return planning.partition_paths(load_plan(spark, tables_dir, today))


PARTITION_PATHS_SQL = (
    "WITH "
    + PLAN_CTE
    + """
SELECT run_id, position,
  'bronze/marketfeed/coin=' || coin_id || '/date=' || strftime(as_of_date, '%Y-%m-%d') || '/raw.json' AS bronze_key,
  'silver/marketfeed_history/coin=' || coin_id || '/as_of_date=' || strftime(as_of_date, '%Y-%m-%d') || '/' AS silver_prefix
FROM plan
"""
)


def missing_planned_objects(spark: SparkSession, tables_dir: str, today: dt.date | None = None) -> DataFrame:
    """Planned keys whose bronze object is missing or zero bytes."""
    plan = load_plan(spark, tables_dir, today)
    return monitoring.missing_objects(plan, tables.landed_objects(spark, tables_dir))


_CURRENT_EMPTY_CTE = """
cur AS (
  SELECT object_key, body = '' AS is_empty FROM (
    SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, landing_id DESC) AS rn
    FROM landed_objects) WHERE rn = 1)
"""

MISSING_PLANNED_OBJECTS_SQL = (
    "WITH "
    + PLAN_CTE
    + ","
    + _CURRENT_EMPTY_CTE
    + """,
k AS (SELECT DISTINCT run_id, coin_id, as_of_date,
        'bronze/marketfeed/coin=' || coin_id || '/date=' || strftime(as_of_date, '%Y-%m-%d') || '/raw.json' AS object_key
      FROM plan)
SELECT run_id, coin_id, as_of_date, CASE WHEN cur.object_key IS NULL THEN 'missing' ELSE 'empty' END AS reason
FROM k LEFT JOIN cur USING (object_key)
WHERE cur.object_key IS NULL OR cur.is_empty
"""
)


def _completeness(spark: SparkSession, tables_dir: str, today: dt.date | None) -> DataFrame:
    runs = tables.run_requests(spark, tables_dir)
    return monitoring.completeness(
        runs,
        planning.plan_dates(runs, today),
        tables.landed_objects(spark, tables_dir),
        tables.silver_files(spark, tables_dir),
    )


def run_completeness(spark: SparkSession, tables_dir: str, today: dt.date | None = None) -> DataFrame:
    """Per run: every planned key stored in bronze and in silver?"""
    return _completeness(spark, tables_dir, today).select(
        "run_id", "expected", "bronze_found", "silver_found", "passed"
    )


_COMPLETENESS_CTE = (
    PLAN_CTE
    + ","
    + _CURRENT_EMPTY_CTE
    + """,
b AS (SELECT DISTINCT regexp_extract(object_key, 'coin=([^/]*)', 1) AS coin,
                      regexp_extract(object_key, 'date=([^/]*)', 1) AS day
      FROM cur WHERE NOT is_empty),
s AS (SELECT DISTINCT regexp_extract(file_path, 'coin=([^/]*)', 1) AS coin,
                      regexp_extract(file_path, 'as_of_date=([^/]*)', 1) AS day FROM silver_files),
p AS (SELECT DISTINCT run_id, coin_id, as_of_date FROM plan),
per_run AS (
  SELECT run_id, count(DISTINCT as_of_date) AS expected,
    count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM b WHERE b.coin = p.coin_id
                                      AND b.day = strftime(p.as_of_date, '%Y-%m-%d')) THEN as_of_date END) AS bronze_found,
    count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.coin = p.coin_id
                                      AND s.day = strftime(p.as_of_date, '%Y-%m-%d')) THEN as_of_date END) AS silver_found,
    min(as_of_date) AS min_date, max(as_of_date) AS max_date
  FROM p GROUP BY run_id),
comp AS (
  SELECT r.run_id, r.coin_id, r.backfill_complete,
    coalesce(expected, 0) AS expected, coalesce(bronze_found, 0) AS bronze_found,
    coalesce(silver_found, 0) AS silver_found, min_date, max_date,
    coalesce(bronze_found, 0) = coalesce(expected, 0) AND coalesce(silver_found, 0) = coalesce(expected, 0) AS passed
  FROM run_requests r LEFT JOIN per_run USING (run_id))
"""
)

RUN_COMPLETENESS_SQL = (
    "WITH " + _COMPLETENESS_CTE + "SELECT run_id, expected, bronze_found, silver_found, passed FROM comp"
)


def run_summary(spark: SparkSession, tables_dir: str, today: dt.date | None = None) -> DataFrame:
    """Per run: counts, planned date range and the next backfill-complete flag."""
    return monitoring.run_summary(_completeness(spark, tables_dir, today))


RUN_SUMMARY_SQL = (
    "WITH "
    + _COMPLETENESS_CTE
    + """
SELECT run_id, coin_id, expected, bronze_found, silver_found, min_date, max_date,
       coalesce(backfill_complete OR (passed AND expected > 1), false) AS backfill_complete_after
FROM comp
"""
)
