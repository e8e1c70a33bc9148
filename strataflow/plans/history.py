"""Jobs over all landings of the bronze keys: corrections, prices as published, missing days, coin names and the fields of the responses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strataflow.operators import history, responses
from strataflow.sources import tables


def key_landing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze object key's landings in order, with the value changes between them, to audit corrections."""
    return history.landing_versions(tables.landed_objects(spark, tables_dir))


def prices_as_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coin's daily price as known at 07:00 UTC the next day beside today's, so that backtests avoid hindsight."""
    return history.published_prices(tables.landed_objects(spark, tables_dir))


def gap_backfill_requests(spark: SparkSession, tables_dir: str, today: dt.date | None = None) -> DataFrame:
    """Load requests for exactly the days missing inside each coin's bronze history."""
    return history.backfill_requests(history.stored_days(tables.landed_objects(spark, tables_dir), today))


def coin_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coin's name and symbol with the days they were valid, so that reports can label coins."""
    return responses.coin_names(tables.landed_objects(spark, tables_dir))


def payload_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field and type found in the landed API responses and when each was seen, to notice a changed API early."""
    return responses.payload_structure(tables.landed_objects(spark, tables_dir))


_LANDINGS_CTE = """
landings AS (
  SELECT DISTINCT ON (landing_id) landing_id, object_key, landed_at,
    regexp_extract(object_key, 'coin=([^/]*)', 1) AS coin_id,
    CASE WHEN regexp_matches(regexp_extract(object_key, 'date=([^/]*)', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN TRY_CAST(regexp_extract(object_key, 'date=([^/]*)', 1) AS DATE) END AS as_of_date,
    body = '' AS is_empty,
    CASE WHEN json_valid(body) THEN TRY_CAST(json_extract_string(body, '$.market_data.current_price.usd') AS DOUBLE) END AS price_usd,
    CASE WHEN json_valid(body) THEN TRY_CAST(json_extract_string(body, '$.market_data.market_cap.usd') AS DOUBLE) END AS market_cap_usd,
    CASE WHEN json_valid(body) THEN TRY_CAST(json_extract_string(body, '$.market_data.total_volume.usd') AS DOUBLE) END AS volume_usd
  FROM landed_objects)
"""

KEY_LANDING_HISTORY_SQL = (
    "WITH "
    + _LANDINGS_CTE
    + """
SELECT object_key, CAST(row_number() OVER k AS INTEGER) AS version, landing_id, landed_at, lag(landed_at) OVER k AS previous_landed_at,
  price_usd, market_cap_usd, volume_usd,
  price_usd - lag(price_usd) OVER k AS price_change,
  market_cap_usd - lag(market_cap_usd) OVER k AS market_cap_change,
  volume_usd - lag(volume_usd) OVER k AS volume_change,
  CASE WHEN row_number() OVER k > 1 THEN price_usd IS DISTINCT FROM lag(price_usd) OVER k
    OR market_cap_usd IS DISTINCT FROM lag(market_cap_usd) OVER k OR volume_usd IS DISTINCT FROM lag(volume_usd) OVER k END AS changed
FROM landings WINDOW k AS (PARTITION BY object_key ORDER BY landed_at, landing_id)
"""
)

PRICES_AS_PUBLISHED_SQL = (
    "WITH "
    + _LANDINGS_CTE
    + """,
latest AS (
  SELECT object_key, coin_id, as_of_date,
    first(price_usd ORDER BY landed_at DESC, landing_id DESC)
      FILTER (WHERE epoch_us(landed_at) <= epoch_us(CAST(as_of_date AS TIMESTAMP) + INTERVAL 31 HOUR)) AS published_price,
    first(price_usd ORDER BY landed_at DESC, landing_id DESC) AS current_price
  FROM landings WHERE as_of_date IS NOT NULL GROUP BY ALL)
SELECT *, published_price IS DISTINCT FROM current_price AS revised FROM latest
"""
)

GAP_BACKFILL_REQUESTS_SQL = (
    "WITH "
    + _LANDINGS_CTE
    + """,
current AS (SELECT DISTINCT ON (object_key) * FROM landings ORDER BY object_key, landed_at DESC, landing_id DESC),
stored AS (
  SELECT coin_id, as_of_date, lag(as_of_date) OVER (PARTITION BY coin_id ORDER BY as_of_date) AS before FROM current
  WHERE NOT is_empty AND coin_id <> '' AND as_of_date < CAST(timezone('UTC', now()) AS DATE)
    AND object_key = 'bronze/marketfeed/coin=' || coin_id || '/date=' || strftime(as_of_date, '%Y-%m-%d') || '/raw.json')
SELECT coin_id, as_of_date AS ds, true AS run_backfill, CAST(as_of_date - before - 1 AS INTEGER) AS backfill_days
FROM stored WHERE as_of_date - before > 1
"""
)

COIN_DIMENSION_SQL = """
WITH cur AS (
  SELECT * FROM landed_objects QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, landing_id DESC) = 1),
named AS (
  SELECT regexp_extract(object_key, 'coin=([^/]*)', 1) AS coin_id, object_key,
    CASE WHEN regexp_matches(regexp_extract(object_key, 'date=([^/]*)', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN TRY_CAST(regexp_extract(object_key, 'date=([^/]*)', 1) AS DATE) END AS day,
    CASE WHEN json_valid(body) AND json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS name,
    CASE WHEN json_valid(body) AND json_type(body, '$.symbol') = 'VARCHAR' THEN json_extract_string(body, '$.symbol') END AS symbol
  FROM cur),
daily AS (
  SELECT * FROM named WHERE coin_id <> '' AND day IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coin_id, day ORDER BY object_key DESC) = 1),
starts AS (
  SELECT * FROM daily
  QUALIFY (name, symbol) IS DISTINCT FROM lag((name, symbol)) OVER (PARTITION BY coin_id ORDER BY day))
SELECT coin_id, CAST(row_number() OVER c AS INTEGER) AS version, name, symbol, day AS valid_from, lead(day) OVER c - 1 AS valid_to
FROM starts WINDOW c AS (PARTITION BY coin_id ORDER BY day)
"""

PAYLOAD_STRUCTURE_SQL = """
WITH RECURSIVE bodies AS (SELECT DISTINCT landing_id, landed_at, CAST(body AS JSON) AS doc FROM landed_objects WHERE json_valid(body)),
found AS (
  SELECT landing_id, landed_at, '' AS path, doc AS value FROM bodies
  UNION ALL
  SELECT landing_id, landed_at, path || '/' || step, inner_value FROM (
    SELECT landing_id, landed_at, path, unnest(list_transform(json_keys(value), lambda k: replace(replace(k, '~', '~0'), '/', '~1'))) AS step,
      unnest(list_transform(json_keys(value), lambda k: json_extract(value, '/' || replace(replace(k, '~', '~0'), '/', '~1')))) AS inner_value
    FROM found WHERE json_type(value) = 'OBJECT'
    UNION ALL
    SELECT landing_id, landed_at, path, '*', unnest(CAST(value AS JSON[])) FROM found WHERE json_type(value) = 'ARRAY')),
typed AS (
  SELECT DISTINCT landing_id, landed_at, path, CASE json_type(value) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type
  FROM found)
SELECT path, type, count(*) AS landings, count(*) / (SELECT count(*) FROM bodies) AS share, min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM typed GROUP BY path, type
"""
