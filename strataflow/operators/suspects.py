"""Silver prices that break with the coin's surrounding days, kept apart from the rows that feed gold.

A wrong snapshot can pass every declared rule: its price is present and above
zero, only far from that of the days around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strataflow.functions.paths import coin_segment, date_segment, iso_day
from strataflow.session import shared_root
from strataflow.sources.tables import SILVER_FILES
from strataflow.sources.versions import VersionedStore

#: Days before and after a row whose prices tell what is usual.
NEAR_DAYS = 15
#: A suspect price is further from the usual one than so many times the usual distance ...
MOST_SPREADS = 6
#: ... and than this share of the usual price.
LEAST_SHARE = 0.1

QUARANTINE = T.StructType([*SILVER_FILES.fields, T.StructField("usual_price", T.DoubleType()), T.StructField("spread", T.DoubleType())])

_KEY = ["_coin", "_day", "price_usd"]


def _keyed(files: DataFrame) -> DataFrame:
    """The rows with the coin and day they stand for: as stored, else from the path."""
    day = F.coalesce("as_of_date", iso_day(date_segment("file_path", "as_of_date=")))
    return files.withColumns({"_coin": F.coalesce("coin_id", coin_segment("file_path")), "_day": day})


def unusual_prices(rows: DataFrame) -> DataFrame:
    """The distinct (``_coin``, ``_day``, ``price_usd``) of ``rows`` that are suspect, with ``usual_price`` and ``spread``.

    Both are exact medians over the coin's rows of the days around: of the
    prices, and of their distances from that median.  Equal rows are counted
    first and weigh in by their number.  Each count is then sent to the days it
    is near to, so the work is grouped by coin and day and a coin with a great
    share of the rows is spread over as many groups as it has days.
    """
    sound = (F.col("_coin") != "") & F.col("_day").isNotNull() & ~F.isnan("price_usd") & (F.abs("price_usd") < float("inf"))
    counted = rows.where(sound).groupBy(*_KEY).agg(F.count("*").alias("copies"))
    days = F.sequence(F.date_sub("_day", NEAR_DAYS), F.date_add("_day", NEAR_DAYS))
    near = counted.select("_coin", F.explode(days).alias("_day"), F.col("price_usd").alias("near_price"), "copies")
    usual = near.groupBy("_coin", "_day").agg(F.percentile("near_price", 0.5, F.col("copies")).alias("usual_price"))
    distance = F.abs(F.col("near_price") - F.col("usual_price"))
    spread = near.join(usual, ["_coin", "_day"]).groupBy("_coin", "_day", "usual_price").agg(F.percentile(distance, 0.5, F.col("copies")).alias("spread"))
    off = F.abs(F.col("price_usd") - F.col("usual_price"))
    suspect = (off > MOST_SPREADS * F.col("spread")) & (off > LEAST_SHARE * F.abs("usual_price"))
    return counted.join(spread, ["_coin", "_day"]).where(suspect).select(*_KEY, "usual_price", "spread")


def quarantine(files: DataFrame, store: VersionedStore) -> None:
    """Split silver rows (``silver_files`` form) into the store's parts ``quarantine`` and ``accepted``, published together.

    Rows without a coin, a day or a finite price are accepted: the declared
    checks deal with those.
    """
    shared_root(files.sparkSession)
    rows = _keyed(files)
    unusual = unusual_prices(rows).checkpoint()
    suspects = store.write("quarantine", rows.join(unusual, _KEY).select(*QUARANTINE.names))
    accepted = store.write("accepted", rows.join(unusual, _KEY, "left_anti").select(*SILVER_FILES.names))
    store.publish(quarantine=[suspects], accepted=[accepted])


def quarantined(store: VersionedStore) -> DataFrame:
    """The suspect rows with the coin and day they stand for."""
    held = _keyed(store.read("quarantine", QUARANTINE))
    return held.select("file_path", F.col("_coin").alias("coin_id"), F.col("_day").alias("as_of_date"), "price_usd", "usual_price", "spread")
