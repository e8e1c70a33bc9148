"""Price alerts from a stream of landings: a new snapshot far from the coin's price of the day before.

The changes kept per micro-batch are the priced landings.  Alerts follow from
their order of landing alone, so landings that arrive out of order, or twice,
give the same alerts in the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strataflow.functions.json import with_measures
from strataflow.functions.paths import coin_segment, date_segment, iso_day
from strataflow.operators.current import landing_facts
from strataflow.streaming.landings import StreamLayout, add_changes, run_stream

PRICED = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("coin_id", T.StringType()),
        T.StructField("as_of_date", T.DateType()),
        T.StructField("price_usd", T.DoubleType()),
    ]
)


def priced_landings(landed: DataFrame) -> DataFrame:
    """Landings with a coin, a real day and a finite price above 0, each once.

    The price is tested after copies are dropped: a test before that would be moved
    down to the table's scan and parse every body again.
    """
    facts = with_measures(landing_facts(landed)).withColumns(
        {"coin_id": coin_segment("object_key"), "as_of_date": iso_day(date_segment("object_key"))}
    )
    priced = (F.col("price_usd") > 0) & (F.col("price_usd") < float("inf"))
    keyed = facts.where((F.col("coin_id") != "") & F.col("as_of_date").isNotNull())
    return _once(keyed.select(*PRICED.names)).where(priced)


def _once(landings: DataFrame) -> DataFrame:
    return landings.dropDuplicates(["landing_id"])


def price_alerts(landings: DataFrame, threshold: float = 0.1) -> DataFrame:
    """The first alerting landing of each coin and day among priced ``landings``.

    A landing alerts if its price differs by more than ``threshold`` from the one
    landed last before it for the preceding calendar day, and nothing landed
    before it for a later day of the coin.  Each landing is compared within its
    own day and the next, so a coin with many landings is spread over its days.
    """
    order = F.struct("landed_at", "landing_id")
    later_days = Window.partitionBy("coin_id").orderBy(F.desc("as_of_date")).rowsBetween(Window.unboundedPreceding, -1)
    first = landings.groupBy("coin_id", "as_of_date").agg(F.min(order).alias("_first"))
    overtaken = first.select("coin_id", "as_of_date", F.min("_first").over(later_days).alias("_overtaken"))

    by_day = landings.withColumn("_day", F.explode(F.array("as_of_date", F.date_add("as_of_date", 1))))
    own = F.col("as_of_date") == F.col("_day")
    earlier = Window.partitionBy("coin_id", "_day").orderBy("landed_at", "landing_id").rowsBetween(Window.unboundedPreceding, -1)
    compared = by_day.withColumn("previous_price", F.last(F.when(~own, F.col("price_usd")), ignorenulls=True).over(earlier)).where(own)
    compared = compared.withColumn("change", F.col("price_usd") / F.col("previous_price") - 1)
    far = compared.where(F.abs("change") > threshold).join(overtaken, ["coin_id", "as_of_date"])
    alerts = far.where(F.col("_overtaken").isNull() | (order < F.col("_overtaken")))
    columns = ("landed_at", "landing_id", "price_usd", "previous_price", "change")
    earliest = alerts.groupBy("coin_id", "as_of_date").agg(F.min(F.struct(*columns)).alias("a"))
    return earliest.select("coin_id", "as_of_date", "a.landing_id", "a.landed_at", "a.price_usd", "a.previous_price", "a.change")


def price_alert_stream(spark: SparkSession, feed: DataFrame, layout: StreamLayout, threshold: float = 0.1) -> DataFrame:
    """Keep the priced landings of the feed; returns the alerts once it is drained.

    While the stream runs, ``current_alerts`` gives those up to the last micro-batch.
    """
    store = layout.store(spark)
    run_stream(feed, layout, lambda batch, _: add_changes(store, priced_landings(batch), _once, PRICED))
    return current_alerts(spark, layout, threshold)


def current_alerts(spark: SparkSession, layout: StreamLayout, threshold: float = 0.1) -> DataFrame:
    """The alerts of all landings that the stream has taken in so far."""
    return price_alerts(_once(layout.store(spark).read("changes", PRICED)), threshold)
