"""Choosing one silver row per coin and day, and setting the others aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key rank by these columns in turn; null is lowest and NaN highest.
RANKED_BY = ("ingested_at", "file_path", "price_usd", "market_cap_usd", "volume_usd")


def one_row_per_key(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest row of every (coin, day), and the rows that give way or have no complete key.

    ``rows`` has the stored key (``coin_id``, ``stored_date``), the key of its
    place (``coin``, ``as_of_date``), the file, the measures and the payload.  A
    kept row has its key in all four columns and ``superseded``, the number of
    the key's other rows.  A row set aside has ``reason`` and ``copies``, how
    often it occurred; equal rows are counted before they are shuffled, so a
    much repeated one is no hot spot.
    """
    columns = rows.columns
    coin, day = F.nullif(F.coalesce("coin_id", "coin"), F.lit("")), F.coalesce("stored_date", "as_of_date")
    counted = rows.groupBy(*columns).agg(F.count("*").alias("copies"))
    keyed = counted.withColumns({"_coin": coin, "_day": day})
    complete = F.col("_coin").isNotNull() & F.col("_day").isNotNull()
    others = [c for c in columns if c not in RANKED_BY]
    best = F.max(F.struct(*RANKED_BY, *others)).alias("best")
    winners = keyed.where(complete).groupBy("_coin", "_day").agg(best, F.sum("copies").alias("_rows"))
    key = {"coin_id": F.col("_coin"), "coin": F.col("_coin"), "stored_date": F.col("_day"), "as_of_date": F.col("_day")}
    kept = winners.select("best.*", "_coin", "_day", (F.col("_rows") - 1).alias("superseded")).withColumns(key).select(*columns, "superseded")

    beaten = keyed.where(complete).join(winners.select("_coin", "_day", "best"), ["_coin", "_day"])
    left = F.col("copies") - F.when(F.struct(*RANKED_BY, *others).eqNullSafe(F.col("best")), 1).otherwise(0)
    superseded = beaten.withColumn("copies", left).where("copies > 0").select(*columns, "copies", F.lit("superseded").alias("reason"))
    keyless = keyed.where(~complete).select(*columns, "copies", F.lit("no_key").alias("reason"))
    return kept, superseded.unionByName(keyless)
