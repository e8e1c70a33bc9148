"""Metrics of coins and of the whole market from the gold fact table.

Gold is first reduced to one value per coin and day, so a coin never has more
rows than the calendar has days; the windows then look back by days, not rows,
and missing days stay missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _days(first: int, last: int) -> WindowSpec:
    """A coin's rows dated ``first`` to ``last`` days from the current one (0 is the same day)."""
    return Window.partitionBy("coin_id").orderBy(F.unix_date("as_of_date")).rangeBetween(first, last)


def _finite(value: str) -> Column:
    return ~F.isnan(value) & (F.abs(value) < float("inf"))


def coin_trends(gold: DataFrame) -> DataFrame:
    """Per coin and day: price, change over 1 and 30 days, weekly mean, monthly volatility and distance from the peak.

    Only finite prices above 0 of named coins count; several of one day are
    averaged.  ``ratio_1d`` and ``ratio_30d`` need a price exactly that many days
    before, ``volatility_30d`` (the sample deviation of ``ratio_1d``) two of them.
    """
    sound = gold.where(F.col("coin_id").isNotNull() & (F.col("price_usd") > 0) & _finite("price_usd"))
    prices = sound.groupBy("coin_id", "as_of_date").agg(F.avg("price_usd").alias("price_usd"))
    price = F.col("price_usd")
    trends = prices.select(
        "coin_id",
        "as_of_date",
        "price_usd",
        (price / F.max(price).over(_days(-1, -1))).alias("ratio_1d"),
        (price / F.max(price).over(_days(-30, -30))).alias("ratio_30d"),
        F.avg(price).over(_days(-6, 0)).alias("avg_7d"),
        (price / F.max(price).over(_days(Window.unboundedPreceding, 0))).alias("peak_ratio"),
    )
    volatility = F.when(F.count("ratio_1d").over(_days(-29, 0)) > 1, F.stddev_samp("ratio_1d").over(_days(-29, 0)))
    return trends.withColumn("volatility_30d", volatility).select(
        "coin_id", "as_of_date", "price_usd", "ratio_1d", "ratio_30d", "avg_7d", "volatility_30d", "peak_ratio"
    )


def market_overview(gold: DataFrame) -> DataFrame:
    """Per day: number of coins, market cap and volume, the largest coin with its share, and how many coins rose or fell.

    A measure counts if it is finite and not below 0; a coin's several values of
    one day are averaged.  Of equally large coins the smallest id leads.  A coin
    rose or fell if it has a price on the preceding calendar day too.
    """
    measures = ("price_usd", "market_cap_usd", "volume_usd")
    means = [F.avg(F.when((F.col(m) >= 0) & _finite(m), F.col(m))).alias(m) for m in measures]
    coins = gold.where(F.col("coin_id").isNotNull()).groupBy("coin_id", "as_of_date").agg(*means)
    before = F.max("price_usd").over(_days(-1, -1))
    coins = coins.withColumn("change", F.col("price_usd") - before)
    largest = F.min(F.when(F.col("market_cap_usd").isNotNull(), F.struct((-F.col("market_cap_usd")).alias("negative"), F.col("coin_id").alias("coin"))))
    days = coins.groupBy("as_of_date").agg(
        F.count("*").alias("coins"),
        F.sum("market_cap_usd").alias("market_cap_usd"),
        F.sum("volume_usd").alias("volume_usd"),
        largest.alias("largest"),
        F.count_if(F.col("change") > 0).alias("rising"),
        F.count_if(F.col("change") < 0).alias("falling"),
    )
    share = F.when(F.col("market_cap_usd") > 0, -F.col("largest.negative") / F.col("market_cap_usd"))
    return days.select(
        "as_of_date", "coins", "market_cap_usd", "volume_usd", F.col("largest.coin").alias("leader"), share.alias("leader_share"), "rising", "falling"
    )


def daily_returns(gold: DataFrame) -> DataFrame:
    """Per coin and day the natural logarithm of its price over that of the preceding calendar day, as ``return``.

    Prices count as in ``coin_trends``; days without a price on either day are left out.
    """
    trends = coin_trends(gold).where(F.col("ratio_1d").isNotNull())
    return trends.select("coin_id", "as_of_date", F.ln("ratio_1d").alias("return"))


def market_index(gold: DataFrame, size: int = 20, start: float = 1000.0) -> DataFrame:
    """One level per day of an index of the ``size`` largest coins, weighted by market cap and recomposed every month.

    A month's basket is fixed on its last day with both a price and a market cap
    of some coin, and holds from the next day on.  The level moves with the
    basket's prices since then; a coin without a price keeps its latest.  The
    index begins at ``start`` on the first such day.

    Only coins' daily means and one row per calendar day are sorted; the basket
    is found by a ranking that keeps ``size`` coins per task before the shuffle.
    """
    means = [F.avg(F.when((F.col(m) > 0) & _finite(m), F.col(m))).alias(m) for m in ("price_usd", "market_cap_usd")]
    priced = gold.where(F.col("coin_id").isNotNull()).groupBy("coin_id", "as_of_date").agg(*means).where(F.col("price_usd").isNotNull())

    earlier = Window.orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, -1)  # over one row per day
    month = Window.partitionBy(F.trunc("as_of_date", "month"))
    days = priced.groupBy("as_of_date").agg((F.count("market_cap_usd") > 0).alias("complete"))
    days = days.withColumn("fixes", F.coalesce(F.col("as_of_date") == F.max(F.when(F.col("complete"), F.col("as_of_date"))).over(month), F.lit(False)))
    fixing = F.when(F.col("fixes"), F.col("as_of_date"))
    days = days.select("as_of_date", "fixes", F.coalesce(F.last(fixing, ignorenulls=True).over(earlier), fixing).alias("fixing"))

    largest = Window.partitionBy("as_of_date").orderBy(F.desc("market_cap_usd"), "coin_id")
    candidates = priced.where(F.col("market_cap_usd").isNotNull()).join(days.where("fixes"), "as_of_date", "left_semi")
    basket = candidates.withColumn("place", F.row_number().over(largest)).where(F.col("place") <= size)
    basket = basket.select(F.col("as_of_date").alias("fixing"), "coin_id", F.col("market_cap_usd").alias("weight"), F.col("price_usd").alias("base"))

    followed = days.join(basket, "fixing").join(priced.select("coin_id", "as_of_date", "price_usd"), ["coin_id", "as_of_date"], "left")
    latest = F.last("price_usd", ignorenulls=True).over(Window.partitionBy("fixing", "coin_id").orderBy("as_of_date"))
    followed = followed.withColumn("growth", F.coalesce(latest, "base") / F.col("base"))
    growth = (F.sum(F.col("weight") * F.col("growth")) / F.sum("weight")).alias("growth")
    moves = followed.groupBy("as_of_date", "fixes").agg(growth, F.count("*").cast("int").alias("members"))
    before = F.coalesce(F.product(F.when(F.col("fixes"), F.col("growth"))).over(earlier), F.lit(1.0))
    return moves.select("as_of_date", (start * before * F.col("growth")).alias("level"), "members")
