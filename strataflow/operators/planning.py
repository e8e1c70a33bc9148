"""Load planning: which (coin, date) keys each run request must load, and how to fetch them.

Every request row expands into its dates with one ``posexplode`` over a
generated ``sequence``; no driver-side date loop, so any number of runs and
coins is planned in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataflow.functions.paths import (
    bronze_object_key,
    day_text,
    shift_and_clamp_date,
    silver_partition_prefix,
    utc_day_of,
)

DEFAULT_BACKFILL_DAYS = 30
DEFAULT_BATCH_SIZE = 20
# Path of the market API's per-day history endpoint, appended to the base URL.
HISTORY_ENDPOINT = "/api/v3/coins/{coin}/history"


def today_utc() -> Column:
    """The current UTC date, whatever the session time zone."""
    return utc_day_of(F.current_timestamp())


def _day(today: dt.date | Column | None) -> Column:
    if today is None:
        return today_utc()
    return today if isinstance(today, Column) else F.lit(today).cast("date")


def plan_dates(runs: DataFrame, today: dt.date | Column | None = None) -> DataFrame:
    """One row per run and planned date: ``run_id, coin_id, as_of_date, position, backfill``.

    A run backfills when ``backfill_complete`` is false and ``run_backfill`` is
    true or null; it then plans ``anchor-1`` down to ``anchor-N`` (newest first,
    never the anchor) with ``N = backfill_days`` (default 30) and
    ``anchor = least(ds, today - 1)``; ``N <= 0`` plans nothing.  Any other run
    plans ``ds`` alone, unclamped.
    """
    backfill = (~F.col("backfill_complete")) & F.coalesce(F.col("run_backfill"), F.lit(True))
    n = F.coalesce(F.col("backfill_days"), F.lit(DEFAULT_BACKFILL_DAYS))
    offsets = F.when(
        backfill,
        F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>")),
    ).otherwise(F.array(F.lit(0)))
    anchor = shift_and_clamp_date("ds", 0, F.date_sub(_day(today), 1))
    expanded = runs.select(
        "run_id",
        "coin_id",
        "ds",
        F.coalesce(backfill, F.lit(False)).alias("backfill"),
        anchor.alias("anchor"),
        F.posexplode(offsets).alias("position", "offset"),
    )
    day = F.when(F.col("backfill"), F.date_sub("anchor", F.col("offset"))).otherwise(F.col("ds"))
    return expanded.select(
        "run_id", "coin_id", day.alias("as_of_date"), F.col("position").cast("int").alias("position"), "backfill"
    )


def batch_dates(plan: DataFrame, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Fetch batches of ``size`` consecutive planned dates per run (the last may be short)."""
    if size < 1:
        raise ValueError("batch size must be positive")
    return plan.select(
        "run_id", "coin_id", "as_of_date", "position", F.floor(F.col("position") / size).cast("int").alias("batch_id")
    )


def request_columns(base_url: str) -> list[Column]:
    """``url`` (history endpoint of the row's coin, trailing slashes of the host removed) and ``date_param``."""
    prefix, suffix = HISTORY_ENDPOINT.split("{coin}")
    host = base_url.rstrip("/")
    url = F.concat(F.lit(host + prefix), F.col("coin_id"), F.lit(suffix))
    return [url.alias("url"), day_text("as_of_date").alias("date_param")]


def request_urls(plan: DataFrame, base_url: str) -> DataFrame:
    """The API request of each plan row: history URL of the coin and the day parameter."""
    return plan.select("run_id", "position", *request_columns(base_url))


def partition_paths(plan: DataFrame) -> DataFrame:
    """Bronze object key and silver partition prefix of every plan row."""
    return plan.select(
        "run_id",
        "position",
        bronze_object_key("coin_id", "as_of_date").alias("bronze_key"),
        silver_partition_prefix("coin_id", "as_of_date").alias("silver_prefix"),
    )
