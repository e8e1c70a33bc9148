"""Read-side views of gold: the price series for charts, the report caption and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.functions.paths import grain_key


def price_series(gold: DataFrame) -> DataFrame:
    """Coin, date and price of every gold row, ordered by date, coin and price (nulls last)."""
    return gold.select("coin_id", "as_of_date", "price_usd").orderBy(
        F.asc_nulls_last("as_of_date"), F.asc_nulls_last("coin_id"), F.asc_nulls_last("price_usd")
    )


def report_header(gold: DataFrame) -> DataFrame:
    """One row: coin of the earliest row (smallest on ties), first and last date, row count.

    A single aggregate: ``min(struct(date, coin is null, coin))`` orders the
    earliest date's non-null coins first, so no second pass is needed.
    """
    d, c = F.col("as_of_date"), F.col("coin_id")
    first = F.min(F.when(d.isNotNull(), F.struct(d.alias("d"), c.isNull().alias("n"), c.alias("c"))))
    agg = gold.agg(first.alias("f"), F.max(d).alias("last_date"), F.count(F.lit(1)).alias("row_count"))
    return agg.select(
        F.col("f.c").alias("first_coin"),
        F.col("f.d").alias("first_date"),
        "last_date",
        "row_count",
    )


def _keyed(gold: DataFrame) -> DataFrame:
    return gold.where(F.col("coin_id").isNotNull() & F.col("as_of_date").isNotNull())


def coverage(gold: DataFrame) -> DataFrame:
    """Per coin: first and last date, distinct days and days missing in between."""
    agg = _keyed(gold).groupBy("coin_id").agg(
        F.min("as_of_date").alias("first_date"),
        F.max("as_of_date").alias("last_date"),
        F.countDistinct("as_of_date").alias("days"),
    )
    span = F.datediff("last_date", "first_date") + 1
    return agg.select("coin_id", "first_date", "last_date", "days", (span - F.col("days")).cast("long").alias("missing_days"))


def date_gaps(gold: DataFrame) -> DataFrame:
    """Every day strictly inside a coin's date range on which the coin has no row.

    The calendar of each coin is generated from its (first, last) pair, whose
    size is bounded by the date span rather than the row count, then the days
    present are removed with an anti join on ``(coin_id, day)``; no window
    sorts a whole coin's history in one task.
    """
    keyed = _keyed(gold).select("coin_id", "as_of_date")
    bounds = keyed.groupBy("coin_id").agg(F.min("as_of_date").alias("lo"), F.max("as_of_date").alias("hi"))
    inner = bounds.where(F.datediff("hi", "lo") > 1).select(
        "coin_id",
        F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("missing_date"),
    )
    present = keyed.select("coin_id", F.col("as_of_date").alias("missing_date"))
    return inner.join(present, on=["coin_id", "missing_date"], how="left_anti")


def grain_key_strings(gold: DataFrame) -> DataFrame:
    return gold.select("coin_id", "as_of_date", grain_key("coin_id", "as_of_date").alias("grain_key"))
