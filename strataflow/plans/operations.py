"""Operational views for running the load at scale: where landings pile up and how silver is laid out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataflow.functions.paths import coin_segment, date_segment
from strataflow.sources import tables


def coin_landing_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin: distinct landings and keys, landings per key and the coin's share of all landings.

    A coin that is re-polled all day shows a high share; per-key work on it
    (current objects, duplicate checks) relies on partial aggregation, and
    this view tells how much.  The total is one collected value, so the
    per-coin rows never meet in one task.
    """
    landed = tables.landed_objects(spark, tables_dir).select("landing_id", "object_key")
    keyed = landed.select("landing_id", "object_key", coin_segment("object_key").alias("coin_id"))
    total = keyed.agg(F.countDistinct("landing_id").alias("n")).first()["n"] or 0
    per_coin = keyed.groupBy("coin_id").agg(
        F.countDistinct("landing_id").alias("landings"),
        F.countDistinct("object_key").alias("keys"),
    )
    return per_coin.select(
        "coin_id",
        "landings",
        "keys",
        (F.col("landings") / F.col("keys")).alias("landings_per_key"),
        (F.col("landings") / F.lit(total) if total else F.lit(None).cast("double")).alias("share"),
    )


COIN_LANDING_LOAD_SQL = """
WITH k AS (SELECT DISTINCT landing_id, object_key, regexp_extract(object_key, 'coin=([^/]*)', 1) AS coin_id
           FROM landed_objects),
t AS (SELECT count(DISTINCT landing_id) AS n FROM k)
SELECT coin_id, count(DISTINCT landing_id) AS landings, count(DISTINCT object_key) AS keys,
       count(DISTINCT landing_id) / count(DISTINCT object_key) AS landings_per_key,
       count(DISTINCT landing_id) / (SELECT n FROM t) AS share
FROM k GROUP BY coin_id
"""


def silver_layout_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per silver day (path text): partitions, files, rows and the most files in one partition.

    Two aggregation levels, partition then day, each with partial
    aggregation; used to decide when the coin/day layout needs compaction.
    """
    files = tables.silver_files(spark, tables_dir).select("file_path")
    parts = files.select(
        coin_segment("file_path").alias("coin"),
        date_segment("file_path", "as_of_date=").alias("as_of_date"),
        "file_path",
    ).groupBy("coin", "as_of_date").agg(
        F.countDistinct("file_path").alias("files"), F.count(F.lit(1)).alias("rows")
    )
    return parts.groupBy("as_of_date").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("files").cast("long").alias("files"),
        F.sum("rows").cast("long").alias("row_count"),
        F.max("files").alias("max_files_per_partition"),
    )


SILVER_LAYOUT_BY_DAY_SQL = """
WITH p AS (
  SELECT regexp_extract(file_path, 'coin=([^/]*)', 1) AS coin,
         regexp_extract(file_path, 'as_of_date=([^/]*)', 1) AS as_of_date,
         count(DISTINCT file_path) AS files, count(*) AS rows
  FROM silver_files GROUP BY 1, 2)
SELECT as_of_date, count(*) AS partitions, CAST(sum(files) AS BIGINT) AS files,
       CAST(sum(rows) AS BIGINT) AS row_count, max(files) AS max_files_per_partition
FROM p GROUP BY as_of_date
"""
