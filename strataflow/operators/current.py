"""The current object of every bronze key.

A key may be landed many times (re-polls, late corrections, exact copies of a
row).  The current object is the landing with the latest ``landed_at``, ties
going to the larger ``landing_id``.  Picking it is one aggregation of
``max(struct(landed_at, landing_id, ...))`` per key: the partial aggregate
runs before the shuffle, so a key landed millions of times (a hot coin that is
re-polled all day) still sends one row per map task, never one task's worth of
history, and the exact copies collapse for free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.functions.json import with_document, with_measures
from strataflow.functions.paths import date_segment

_ORDER = ("landed_at", "landing_id")


def landing_facts(landed: DataFrame) -> DataFrame:
    """One row per landing with the small facts parsed from its body.

    Parsing happens before any shuffle, so the large bodies (descriptions of
    several KB) never cross the network: only the flags and the ``market_data``
    text travel on.
    """
    return with_document(landed, "body", keep=("object_key", "landed_at", "landing_id"))


def latest_per_key(df: DataFrame, key: str = "object_key", payload: tuple[str, ...] = ()) -> DataFrame:
    """Keep, per ``key``, the row with the latest (landed_at, landing_id) and its ``payload`` columns."""
    winner = F.max(F.struct(*[F.col(c) for c in (*_ORDER, *payload)])).alias("w")
    return df.groupBy(key).agg(winner).select(key, *[F.col("w").getField(c).alias(c) for c in (*_ORDER, *payload)])


def current_objects(landed: DataFrame) -> DataFrame:
    """Current object per key: ``object_key, landed_at, landing_id, is_empty, valid, market_data``."""
    return latest_per_key(landing_facts(landed), payload=("is_empty", "valid", "market_data"))


def planned_objects(landed: DataFrame, keys: DataFrame) -> DataFrame:
    """``current_objects`` of the given ``keys`` (column ``object_key``, each once).

    Landings of days without a key are passed over first (the days are few, so
    they are broadcast).  The others are parsed before they meet the keys, so
    that no body is shuffled however many keys there are.
    """
    days = keys.select(date_segment("object_key").alias("_day")).distinct()
    near = landed.withColumn("_day", date_segment("object_key")).join(F.broadcast(days), on="_day", how="left_semi")
    # an inner join, since Spark would move a semi join below the parse
    return latest_per_key(landing_facts(near).join(keys, on="object_key"), payload=("is_empty", "valid", "market_data"))


def current_measures(landed: DataFrame) -> DataFrame:
    """Current object per key with its measures: ``object_key, is_empty, valid, has_market_data, has_payload`` and three doubles.

    Everything is read from the body before the shuffle, which then carries
    flags and numbers but no text beside the key.
    """
    facts = with_measures(landing_facts(landed)).withColumn("has_payload", F.col("market_data").isNotNull())
    payload = ("is_empty", "valid", "has_market_data", "has_payload", "price_usd", "market_cap_usd", "volume_usd")
    return latest_per_key(facts, payload=payload).select("object_key", *payload)


def current_bodies(landed: DataFrame) -> DataFrame:
    """Current object per key with its whole body: ``object_key, landed_at, landing_id, body``."""
    return latest_per_key(landed.select("object_key", *_ORDER, "body"), payload=("body",))


def landing_history(landed: DataFrame) -> DataFrame:
    """Per key: the current landing, the first landing time and the number of distinct landings.

    Columns ``object_key, current_landing_id, current_landed_at, first_landed_at, landings``.
    The distinct count is planned by Spark as a first shuffle on
    ``(object_key, landing_id)`` and a second on ``object_key`` with partial
    counts, so a key with a third of all landings is spread over many tasks.
    """
    agg = landed.groupBy("object_key").agg(
        F.max(F.struct(*[F.col(c) for c in _ORDER])).alias("w"),
        F.min("landed_at").alias("first_landed_at"),
        F.countDistinct("landing_id").alias("landings"),
    )
    return agg.select(
        "object_key",
        F.col("w.landing_id").alias("current_landing_id"),
        F.col("w.landed_at").alias("current_landed_at"),
        "first_landed_at",
        "landings",
    )
