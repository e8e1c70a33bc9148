"""The history of bronze keys: numbered landings, prices as they were known, and days never stored."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strataflow.functions.json import with_measures
from strataflow.functions.paths import bronze_object_key, coin_segment, date_segment, iso_day, utc_day_start_micros
from strataflow.operators.current import landing_facts
from strataflow.operators.monitoring import current_emptiness
from strataflow.operators.planning import _day
from strataflow.operators.stages import MEASURE_COLUMNS
from strataflow.session import shared_root

#: Hour (UTC) of the day after a snapshot's day by which its price is published.
PUBLISHED_HOUR = 7


def numbered(rows: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Add ``version`` (1, 2, ... per ``key`` in ``order``) and ``previous``, the ``values`` of the key's row before.

    The rows are sorted over all tasks by key and order, so a key with a great
    share of them spans several ranges.  What each range passes on to the next,
    the count and the last row of the key that goes on there, is one small row
    per range.  ``order`` must tell all rows of a key apart.
    """
    shared_root(rows.sparkSession)
    ranged = rows.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_range", key).orderBy(*order)
    placed = ranged.withColumns({"_place": F.row_number().over(within), "_before": F.lag(F.struct(*values)).over(within)})

    # at most one key crosses each border between two ranges
    crossing = ranged.groupBy(key).agg(F.min("_range").alias("_first"), F.max("_range").alias("_last")).where("_first < _last").select(key)
    pieces = ranged.join(F.broadcast(crossing), key).groupBy(key, "_range")
    pieces = pieces.agg(F.count("*").alias("_rows"), F.max(F.struct(*order, F.struct(*values).alias("_values"))).alias("_end"))
    earlier = Window.partitionBy(key).orderBy("_range")
    carried = pieces.select(
        key,
        "_range",
        F.sum("_rows").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("_count"),
        F.lag("_end._values").over(earlier).alias("_carried"),
    )
    joined = placed.join(F.broadcast(carried), [key, "_range"], "left")
    version = (F.col("_place") + F.coalesce("_count", F.lit(0))).cast("int")
    previous = F.when(F.col("_place") == 1, F.col("_carried")).otherwise(F.col("_before"))
    return joined.select(*rows.columns, version.alias("version"), previous.alias("previous"))


def landing_versions(landed: DataFrame) -> DataFrame:
    """Every landing with its version of its key and what changed since the one before.

    Copies of a landing count once.  ``changed`` is null for a key's first
    landing; a measure that became null, or was null before, has changed but
    gives no difference.
    """
    facts = with_measures(landing_facts(landed)).select("object_key", "landing_id", "landed_at", *MEASURE_COLUMNS)
    rows = numbered(facts.dropDuplicates(["landing_id"]), "object_key", ["landed_at", "landing_id"], ["landed_at", *MEASURE_COLUMNS])
    changes = {name: F.col(name) - F.col(f"previous.{name}") for name in MEASURE_COLUMNS}
    same = F.lit(True)
    for name in MEASURE_COLUMNS:
        same = same & F.col(name).eqNullSafe(F.col(f"previous.{name}"))
    return rows.select(
        "object_key",
        "version",
        "landing_id",
        "landed_at",
        F.col("previous.landed_at").alias("previous_landed_at"),
        *MEASURE_COLUMNS,
        *[change.alias(name.removesuffix("_usd") + "_change") for name, change in changes.items()],
        F.when(F.col("version") > 1, ~same).alias("changed"),
    )


def published_prices(landed: DataFrame) -> DataFrame:
    """Each key's price as known at 07:00 UTC on the day after its snapshot day, beside the price known today.

    Both come from one aggregate over all landings; a later landing replaces an
    earlier one even with a null price.  Keys without a valid day are left out.
    """
    day = iso_day(date_segment("object_key"))
    facts = with_measures(landing_facts(landed.where(day.isNotNull()))).withColumn("as_of_date", day)
    deadline = utc_day_start_micros("as_of_date") + (24 + PUBLISHED_HOUR) * 3_600_000_000
    landing = F.struct("landed_at", "landing_id", "price_usd")
    latest = facts.groupBy("object_key", "as_of_date").agg(
        F.max(F.when(F.unix_micros("landed_at") <= deadline, landing)).alias("published"), F.max(landing).alias("current")
    )
    published, current = F.col("published.price_usd"), F.col("current.price_usd")
    return latest.select(
        "object_key",
        coin_segment("object_key").alias("coin_id"),
        "as_of_date",
        published.alias("published_price"),
        current.alias("current_price"),
        (~published.eqNullSafe(current)).alias("revised"),
    )


def stored_days(landed: DataFrame, today: dt.date | None = None) -> DataFrame:
    """(coin_id, as_of_date) of every day before ``today`` (default: the UTC date) whose bronze object is not empty."""
    days = current_emptiness(landed).where(~F.col("is_empty")).select(
        "object_key", coin_segment("object_key").alias("coin_id"), iso_day(date_segment("object_key")).alias("as_of_date")
    )
    own_key = F.col("object_key") == bronze_object_key("coin_id", "as_of_date")
    return days.where((F.col("coin_id") != "") & own_key & (F.col("as_of_date") < _day(today))).select("coin_id", "as_of_date")


def backfill_requests(stored: DataFrame) -> DataFrame:
    """One load request per hole in a coin's ``stored`` days (coin_id, as_of_date; each once), for exactly its missing days.

    A backfill of n days loads those before its date, so each request is dated
    on the stored day after the hole.
    """
    before = F.lag("as_of_date").over(Window.partitionBy("coin_id").orderBy("as_of_date"))
    holes = stored.withColumn("backfill_days", F.datediff("as_of_date", before) - 1).where("backfill_days > 0")
    return holes.select("coin_id", F.col("as_of_date").alias("ds"), F.lit(True).alias("run_backfill"), "backfill_days")
