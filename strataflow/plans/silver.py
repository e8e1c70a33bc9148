"""Silver-layer jobs over the existing silver rows: the conformed stage, partition stats and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataflow.functions.paths import coin_segment, date_segment
from strataflow.operators import quality, stages
from strataflow.sources import tables

# DuckDB form of the silver stage, shared by the SQL of the jobs below.
SILVER_STAGE_CTE = """
silver_stage AS (
  SELECT coalesce(coin_id, regexp_extract(file_path, 'coin=([^/]*)', 1)) AS coin_id,
    coalesce(as_of_date,
      CASE WHEN regexp_matches(regexp_extract(file_path, 'as_of_date=([^/]*)', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           THEN TRY_CAST(regexp_extract(file_path, 'as_of_date=([^/]*)', 1) AS DATE) END) AS as_of_date,
    ingested_at, price_usd, market_cap_usd, volume_usd
  FROM silver_files)
"""


def silver_stage_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conformed silver stage, without registering a view."""
    return stages.conform_silver(tables.silver_files(spark, tables_dir))


def silver_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed silver stage, also registered as the SQL view ``silver_stage``."""
    df = silver_stage_rows(spark, tables_dir)
    stages.register_stage_views(spark, silver=df)
    return df


SILVER_STAGE_SQL = (
    "WITH "
    + SILVER_STAGE_CTE
    + "SELECT coin_id, as_of_date, price_usd, market_cap_usd, volume_usd FROM silver_stage"
)


def silver_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, rows and last write of each silver partition, to spot duplicates and small files."""
    files = tables.silver_files(spark, tables_dir).select("file_path", "ingested_at")
    keyed = files.select(
        coin_segment("file_path").alias("coin"),
        date_segment("file_path", "as_of_date=").alias("as_of_date"),
        "file_path",
        "ingested_at",
    )
    return keyed.groupBy("coin", "as_of_date").agg(
        F.countDistinct("file_path").alias("files"),
        F.count(F.lit(1)).alias("row_count"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


SILVER_PARTITION_STATS_SQL = """
SELECT regexp_extract(file_path, 'coin=([^/]*)', 1) AS coin,
       regexp_extract(file_path, 'as_of_date=([^/]*)', 1) AS as_of_date,
       count(DISTINCT file_path) AS files, count(*) AS row_count, max(ingested_at) AS last_ingested_at
FROM silver_files GROUP BY 1, 2
"""


def audit_silver_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every check declared for the silver stage, with failures and verdict."""
    return quality.audit(silver_stage_rows(spark, tables_dir), "silver_stage", quality.SILVER_CHECKS)


AUDIT_SILVER_LAYER_SQL = (
    "WITH "
    + SILVER_STAGE_CTE
    + """,
counts AS (
  SELECT 'not_null' AS "check", 'coin_id' AS "column", count(*) FILTER (WHERE coin_id IS NULL) AS failures FROM silver_stage
  UNION ALL SELECT 'not_null', 'as_of_date', count(*) FILTER (WHERE as_of_date IS NULL) FROM silver_stage
  UNION ALL SELECT 'not_null', 'price_usd', count(*) FILTER (WHERE price_usd IS NULL) FROM silver_stage
  UNION ALL SELECT 'not_null', 'market_cap_usd', count(*) FILTER (WHERE market_cap_usd IS NULL) FROM silver_stage
  UNION ALL SELECT 'not_null', 'volume_usd', count(*) FILTER (WHERE volume_usd IS NULL) FROM silver_stage
  UNION ALL SELECT 'unique', 'coin_id|as_of_date', (
    SELECT count(*) FROM (SELECT coin_id, as_of_date FROM silver_stage
                          WHERE coin_id IS NOT NULL AND as_of_date IS NOT NULL
                          GROUP BY 1, 2 HAVING count(*) > 1))
  UNION ALL SELECT 'min_value', 'price_usd',
    count(*) FILTER (WHERE price_usd < 0 AND NOT isnan(price_usd)) FROM silver_stage)
SELECT 'silver_stage' AS "table", "check", "column", failures, failures = 0 AS passed FROM counts
"""
)


def negative_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver stage rows priced below zero (zero, null and NaN pass)."""
    return quality.below_minimum(silver_stage_rows(spark, tables_dir), "price_usd", 0.0)


NEGATIVE_PRICE_ROWS_SQL = (
    "WITH "
    + SILVER_STAGE_CTE
    + """
SELECT coin_id, as_of_date, price_usd, market_cap_usd, volume_usd FROM silver_stage
WHERE price_usd < 0 AND NOT isnan(price_usd)
"""
)
