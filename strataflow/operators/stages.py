"""Typed stages of the bronze and silver layers.

* bronze stage: one typed row per current, non-empty bronze object;
* silver stage: the silver rows with keys conformed from the file path when the
  file lacks them.

Both are lazy DataFrames; ``register_stage_views`` exposes them to SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strataflow.functions.json import with_measures
from strataflow.functions.paths import coin_segment, date_segment, iso_day

MEASURE_COLUMNS = ("price_usd", "market_cap_usd", "volume_usd")
BRONZE_STAGE_COLUMNS = ("coin_id", "as_of_date", "ingested_at", *MEASURE_COLUMNS, "payload")
SILVER_STAGE_COLUMNS = ("coin_id", "as_of_date", *MEASURE_COLUMNS)
GOLD_COLUMNS = ("coin_id", "as_of_date", *MEASURE_COLUMNS)


def load_time(now: dt.datetime | None = None) -> Column:
    """The load timestamp: the query's current time, or an injected clock."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def object_keys(keys: DataFrame) -> DataFrame:
    """``object_key, coin_id, date_text, as_of_date`` parsed from bronze object keys."""
    text = date_segment("object_key")
    return keys.select(
        "object_key",
        coin_segment("object_key").alias("coin_id"),
        text.alias("date_text"),
        iso_day(text).alias("as_of_date"),
    )


def typed_rows(current: DataFrame, *extra: str) -> DataFrame:
    """Typed columns of bronze objects parsed by ``landing_facts`` (empty bodies included).

    Gives ``coin_id, as_of_date, price_usd, market_cap_usd, volume_usd, payload``
    after any ``extra`` columns kept from the input.
    """
    return with_measures(current).select(
        *extra,
        coin_segment("object_key").alias("coin_id"),
        iso_day(date_segment("object_key")).alias("as_of_date"),
        *MEASURE_COLUMNS,
        F.col("market_data").alias("payload"),
    )


def measured_rows(measures: DataFrame, *extra: str | Column) -> DataFrame:
    """Keys and measures of ``current_measures`` rows, for jobs that do not need the payload's text."""
    return measures.select(
        *extra,
        coin_segment("object_key").alias("coin_id"),
        iso_day(date_segment("object_key")).alias("as_of_date"),
        *MEASURE_COLUMNS,
    )


def bronze_stage(current: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Bronze stage over current objects: one row per non-empty object, no filter, no dedup."""
    rows = typed_rows(current.where(~F.col("is_empty")))
    return rows.select("coin_id", "as_of_date", load_time(now).alias("ingested_at"), *MEASURE_COLUMNS, "payload")


def conform_silver(files: DataFrame) -> DataFrame:
    """Silver stage: stored keys, else keys parsed from ``file_path``; measures unchanged."""
    return files.select(
        F.coalesce(F.col("coin_id"), coin_segment("file_path")).alias("coin_id"),
        F.coalesce(F.col("as_of_date"), iso_day(date_segment("file_path", "as_of_date="))).alias("as_of_date"),
        *MEASURE_COLUMNS,
    )


def conform_silver_with_ingest(files: DataFrame) -> DataFrame:
    """Silver stage plus ``ingested_at``, for loads that filter on write time."""
    return files.select(
        F.coalesce(F.col("coin_id"), coin_segment("file_path")).alias("coin_id"),
        F.coalesce(F.col("as_of_date"), iso_day(date_segment("file_path", "as_of_date="))).alias("as_of_date"),
        "ingested_at",
        *MEASURE_COLUMNS,
    )


def register_stage_views(spark: SparkSession, bronze: DataFrame | None = None, silver: DataFrame | None = None) -> None:
    """Expose the stages to SQL as ``bronze_stage`` and ``silver_stage``."""
    if bronze is not None:
        bronze.createOrReplaceTempView("bronze_stage")
    if silver is not None:
        silver.createOrReplaceTempView("silver_stage")
