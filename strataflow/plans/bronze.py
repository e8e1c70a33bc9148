"""Bronze-layer jobs: current objects, key parsing, measure extraction and the bronze audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataflow.functions.json import with_document, with_measures
from strataflow.functions.json_text import exact_market_data
from strataflow.functions.paths import coin_segment, date_segment, iso_day, utc_day_start_micros
from strataflow.operators import current, quality, stages
from strataflow.sources import tables

# Hours after the end of a snapshot's day by which its object should have landed (07:00 UTC next day).
AVAILABILITY_HOUR_UTC = 7


def current_bronze_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current landing of every object key with its first landing time and landing count."""
    return current.landing_history(tables.landed_objects(spark, tables_dir))


CURRENT_BRONZE_OBJECTS_SQL = """
WITH l AS (SELECT DISTINCT landing_id, object_key, landed_at FROM landed_objects),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, landing_id DESC) AS rn
  FROM l)
SELECT object_key,
       max(CASE WHEN rn = 1 THEN landing_id END) AS current_landing_id,
       max(CASE WHEN rn = 1 THEN landed_at END) AS current_landed_at,
       min(landed_at) AS first_landed_at,
       count(DISTINCT landing_id) AS landings
FROM ranked GROUP BY object_key
"""


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landings written after 07:00 UTC on the day after their snapshot date, with hours late."""
    landed = tables.landed_objects(spark, tables_dir).select("landing_id", "object_key", "landed_at")
    day = iso_day(date_segment("object_key"))
    deadline = utc_day_start_micros(day) + F.lit((24 + AVAILABILITY_HOUR_UTC) * 3_600_000_000)
    late = landed.select(
        "landing_id",
        "object_key",
        day.alias("as_of_date"),
        "landed_at",
        ((F.unix_micros("landed_at") - deadline) / F.lit(3_600_000_000.0)).alias("hours_late"),
    ).where(F.col("hours_late") > 0)
    return late.dropDuplicates(["landing_id"])


LATE_LANDINGS_SQL = """
WITH l AS (
  SELECT DISTINCT landing_id, object_key, landed_at,
    CASE WHEN regexp_matches(regexp_extract(object_key, 'date=([^/]*)', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN TRY_CAST(regexp_extract(object_key, 'date=([^/]*)', 1) AS DATE) END AS d
  FROM landed_objects)
SELECT landing_id, object_key, d AS as_of_date, landed_at,
       (epoch_us(landed_at) - epoch_us(CAST(d AS TIMESTAMP) + INTERVAL 31 HOUR)) / 3600000000.0 AS hours_late
FROM l
WHERE d IS NOT NULL AND epoch_us(landed_at) > epoch_us(CAST(d AS TIMESTAMP) + INTERVAL 31 HOUR)
"""


def unparseable_bronze_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current objects that cannot give a complete typed row, with the first problem found."""
    measures = current.current_measures(tables.landed_objects(spark, tables_dir))
    t = stages.measured_rows(measures, "object_key", "is_empty", "valid", "has_market_data")
    any_missing = F.col("price_usd").isNull() | F.col("market_cap_usd").isNull() | F.col("volume_usd").isNull()
    problem = (
        F.when(F.col("as_of_date").isNull(), "bad_date")
        .when(F.col("is_empty"), "empty")
        .when(~F.col("valid"), "invalid_json")
        .when(~F.col("has_market_data"), "no_market_data")
        .when(any_missing, "missing_measure")
    )
    return t.select("object_key", problem.alias("problem")).where(F.col("problem").isNotNull())


# Shared DuckDB fragments: the current object per key and its typed columns.
_CURRENT_SQL = """
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, landing_id DESC) AS rn
    FROM (SELECT DISTINCT landing_id, object_key, body, landed_at FROM landed_objects))
  WHERE rn = 1),
typed AS (
  SELECT object_key, landing_id, body,
    regexp_extract(object_key, 'coin=([^/]*)', 1) AS coin_id,
    CASE WHEN regexp_matches(regexp_extract(object_key, 'date=([^/]*)', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN TRY_CAST(regexp_extract(object_key, 'date=([^/]*)', 1) AS DATE) END AS as_of_date,
    body = '' AS is_empty,
    body <> '' AND json_valid(body) AS valid,
    CASE WHEN body <> '' AND json_valid(body) THEN json_extract(body, '$.market_data') END AS md,
    CASE WHEN body <> '' AND json_valid(body)
         THEN TRY_CAST(json_extract_string(body, '$.market_data.current_price.usd') AS DOUBLE) END AS price_usd,
    CASE WHEN body <> '' AND json_valid(body)
         THEN TRY_CAST(json_extract_string(body, '$.market_data.market_cap.usd') AS DOUBLE) END AS market_cap_usd,
    CASE WHEN body <> '' AND json_valid(body)
         THEN TRY_CAST(json_extract_string(body, '$.market_data.total_volume.usd') AS DOUBLE) END AS volume_usd
  FROM cur)
"""

UNPARSEABLE_BRONZE_OBJECTS_SQL = (
    "WITH "
    + _CURRENT_SQL
    + """
SELECT object_key, problem FROM (
  SELECT object_key,
    CASE WHEN as_of_date IS NULL THEN 'bad_date'
         WHEN is_empty THEN 'empty'
         WHEN NOT valid THEN 'invalid_json'
         WHEN md IS NULL OR json_type(md) = 'NULL' THEN 'no_market_data'
         WHEN price_usd IS NULL OR market_cap_usd IS NULL OR volume_usd IS NULL THEN 'missing_measure'
    END AS problem
  FROM typed)
WHERE problem IS NOT NULL
"""
)


def bronze_stage_rows(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """The bronze stage over the landed objects, without registering a view."""
    cur = current.current_objects(tables.landed_objects(spark, tables_dir))
    return stages.bronze_stage(cur, now)


def bronze_stage(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Typed bronze stage, also registered as the SQL view ``bronze_stage``."""
    df = bronze_stage_rows(spark, tables_dir, now)
    stages.register_stage_views(spark, bronze=df)
    return df


def bronze_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze stage rows with a null in a required column, naming the null columns."""
    cols = ["coin_id", "as_of_date", "price_usd", "market_cap_usd", "volume_usd", "payload"]
    return quality.null_rows(bronze_stage_rows(spark, tables_dir).select(*cols), cols)


BRONZE_NULL_ROWS_SQL = (
    "WITH "
    + _CURRENT_SQL
    + """,
stage AS (
  SELECT coin_id, as_of_date, price_usd, market_cap_usd, volume_usd,
         CASE WHEN md IS NULL OR json_type(md) = 'NULL' THEN NULL ELSE CAST(md AS VARCHAR) END AS payload
  FROM typed WHERE NOT is_empty)
SELECT coin_id, as_of_date, price_usd, market_cap_usd, volume_usd, payload,
  list_filter([CASE WHEN coin_id IS NULL THEN 'coin_id' END,
               CASE WHEN as_of_date IS NULL THEN 'as_of_date' END,
               CASE WHEN price_usd IS NULL THEN 'price_usd' END,
               CASE WHEN market_cap_usd IS NULL THEN 'market_cap_usd' END,
               CASE WHEN volume_usd IS NULL THEN 'volume_usd' END,
               CASE WHEN payload IS NULL THEN 'payload' END], lambda x: x IS NOT NULL) AS null_columns
FROM stage
WHERE coin_id IS NULL OR as_of_date IS NULL OR price_usd IS NULL OR market_cap_usd IS NULL
   OR volume_usd IS NULL OR payload IS NULL
"""
)


def audit_bronze_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every check declared for the bronze stage, with failures and verdict."""
    measures = current.current_measures(tables.landed_objects(spark, tables_dir)).where(~F.col("is_empty"))
    rows = stages.measured_rows(measures, "has_payload").withColumn("ingested_at", stages.load_time())
    # the checks only ask whether there is a payload, so a flag stands for its text
    rows = rows.withColumn("payload", F.when(F.col("has_payload"), F.lit(True)))
    return quality.audit(rows, "bronze_stage", quality.BRONZE_CHECKS)


AUDIT_BRONZE_LAYER_SQL = (
    "WITH "
    + _CURRENT_SQL
    + """,
stage AS (
  SELECT coin_id, as_of_date, now() AS ingested_at, price_usd, market_cap_usd, volume_usd,
         CASE WHEN md IS NULL OR json_type(md) = 'NULL' THEN NULL ELSE CAST(md AS VARCHAR) END AS payload
  FROM typed WHERE NOT is_empty),
counts AS (
  SELECT 'not_null' AS "check", 'coin_id' AS "column", count(*) FILTER (WHERE coin_id IS NULL) AS failures FROM stage
  UNION ALL SELECT 'not_null', 'as_of_date', count(*) FILTER (WHERE as_of_date IS NULL) FROM stage
  UNION ALL SELECT 'not_null', 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL) FROM stage
  UNION ALL SELECT 'not_null', 'price_usd', count(*) FILTER (WHERE price_usd IS NULL) FROM stage
  UNION ALL SELECT 'not_null', 'market_cap_usd', count(*) FILTER (WHERE market_cap_usd IS NULL) FROM stage
  UNION ALL SELECT 'not_null', 'volume_usd', count(*) FILTER (WHERE volume_usd IS NULL) FROM stage
  UNION ALL SELECT 'not_null', 'payload', count(*) FILTER (WHERE payload IS NULL) FROM stage
  UNION ALL SELECT 'unique', 'coin_id|as_of_date', (
    SELECT count(*) FROM (SELECT coin_id, as_of_date FROM stage
                          WHERE coin_id IS NOT NULL AND as_of_date IS NOT NULL
                          GROUP BY 1, 2 HAVING count(*) > 1)))
SELECT 'bronze_stage' AS "table", "check", "column", failures, failures = 0 AS passed FROM counts
"""
)


def object_path_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coin and date parsed out of every distinct object key."""
    keys = tables.landed_objects(spark, tables_dir).select("object_key").distinct()
    return stages.object_keys(keys)


OBJECT_PATH_KEYS_SQL = """
SELECT object_key,
  regexp_extract(object_key, 'coin=([^/]*)', 1) AS coin_id,
  regexp_extract(object_key, 'date=([^/]*)', 1) AS date_text,
  CASE WHEN regexp_matches(regexp_extract(object_key, 'date=([^/]*)', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       THEN TRY_CAST(regexp_extract(object_key, 'date=([^/]*)', 1) AS DATE) END AS as_of_date
FROM (SELECT DISTINCT object_key FROM landed_objects)
"""


def usd_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three USD measures of every landing (not only current ones)."""
    parsed = with_document(tables.landed_objects(spark, tables_dir), "body", keep=("landing_id",))
    measures = with_measures(parsed).select("landing_id", "price_usd", "market_cap_usd", "volume_usd")
    # copies of a landing are identical rows, so any one of them will do
    return measures.dropDuplicates(["landing_id"])


USD_MEASURES_SQL = """
SELECT landing_id,
  CASE WHEN body <> '' AND json_valid(body)
       THEN TRY_CAST(json_extract_string(body, '$.market_data.current_price.usd') AS DOUBLE) END AS price_usd,
  CASE WHEN body <> '' AND json_valid(body)
       THEN TRY_CAST(json_extract_string(body, '$.market_data.market_cap.usd') AS DOUBLE) END AS market_cap_usd,
  CASE WHEN body <> '' AND json_valid(body)
       THEN TRY_CAST(json_extract_string(body, '$.market_data.total_volume.usd') AS DOUBLE) END AS volume_usd
FROM (SELECT DISTINCT landing_id, body FROM landed_objects)
"""


def market_data_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``market_data`` subtree of every landing exactly as written, for audit."""
    parsed = with_document(tables.landed_objects(spark, tables_dir), "body", keep=("landing_id", "body"))
    # the scanner's text is used only for bodies known to be valid and to hold the member
    payload = parsed.select("landing_id", exact_market_data("body", F.col("market_data").isNotNull()).alias("payload"))
    return payload.dropDuplicates(["landing_id"])


def approx_keys_per_day(spark: SparkSession, tables_dir: str, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct coins landed per valid snapshot date (HyperLogLog++, about 1% error)."""
    landed = tables.landed_objects(spark, tables_dir).select("object_key")
    keyed = landed.select(
        iso_day(date_segment("object_key")).alias("as_of_date"), coin_segment("object_key").alias("coin_id")
    ).where(F.col("as_of_date").isNotNull())
    return keyed.groupBy("as_of_date").agg(
        F.approx_count_distinct("coin_id", relative_sd).cast("double").alias("approx_coins")
    )


APPROX_KEYS_PER_DAY_SQL = """
SELECT as_of_date, CAST(count(DISTINCT coin_id) AS DOUBLE) AS approx_coins FROM (
  SELECT regexp_extract(object_key, 'coin=([^/]*)', 1) AS coin_id,
    CASE WHEN regexp_matches(regexp_extract(object_key, 'date=([^/]*)', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN TRY_CAST(regexp_extract(object_key, 'date=([^/]*)', 1) AS DATE) END AS as_of_date
  FROM landed_objects)
WHERE as_of_date IS NOT NULL GROUP BY as_of_date
"""
