"""Jobs that describe coins and the whole market from gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strataflow.operators import comovement, market
from strataflow.sources import tables


def coin_trend_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coin's daily price change, moving average, volatility and distance from its peak."""
    return market.coin_trends(tables.gold_metrics(spark, tables_dir))


def market_overview_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole market per day: size, trading volume, largest coin with its share, and how many coins rose or fell."""
    return market.market_overview(tables.gold_metrics(spark, tables_dir))


def market_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole market as one number per day: an index of the largest coins, recomposed every month."""
    return market.market_index(tables.gold_metrics(spark, tables_dir))


def co_moving_coins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each coin the five coins whose prices move most like its own, to reveal hidden concentration in a portfolio."""
    return comovement.co_moving(market.daily_returns(tables.gold_metrics(spark, tables_dir)))


COIN_TREND_METRICS_SQL = """
WITH prices AS (
  SELECT coin_id, as_of_date, avg(price_usd) AS price_usd FROM gold_metrics
  WHERE coin_id IS NOT NULL AND isfinite(price_usd) AND price_usd > 0 GROUP BY ALL),
ratios AS (
  SELECT p.*, p.price_usd / d.price_usd AS ratio_1d, p.price_usd / m.price_usd AS ratio_30d
  FROM prices p LEFT JOIN prices d ON d.coin_id = p.coin_id AND d.as_of_date = p.as_of_date - 1
    LEFT JOIN prices m ON m.coin_id = p.coin_id AND m.as_of_date = p.as_of_date - 30)
SELECT coin_id, as_of_date, price_usd, ratio_1d, ratio_30d,
  avg(price_usd) OVER (c RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS avg_7d,
  stddev_samp(ratio_1d) OVER (c RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS volatility_30d,
  price_usd / max(price_usd) OVER (c RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_ratio
FROM ratios WINDOW c AS (PARTITION BY coin_id ORDER BY as_of_date)
"""

MARKET_OVERVIEW_DAILY_SQL = """
WITH coins AS (
  SELECT coin_id, as_of_date,
    avg(price_usd) FILTER (WHERE isfinite(price_usd) AND price_usd >= 0) AS price,
    avg(market_cap_usd) FILTER (WHERE isfinite(market_cap_usd) AND market_cap_usd >= 0) AS cap,
    avg(volume_usd) FILTER (WHERE isfinite(volume_usd) AND volume_usd >= 0) AS volume
  FROM gold_metrics WHERE coin_id IS NOT NULL GROUP BY ALL),
days AS (
  SELECT c.as_of_date, count(*) AS coins, sum(c.cap) AS market_cap_usd, sum(c.volume) AS volume_usd,
    first(c.coin_id ORDER BY c.cap DESC, c.coin_id) FILTER (WHERE c.cap IS NOT NULL) AS leader, max(c.cap) AS largest,
    count(*) FILTER (WHERE c.price > b.price) AS rising, count(*) FILTER (WHERE c.price < b.price) AS falling
  FROM coins c LEFT JOIN coins b ON b.coin_id = c.coin_id AND b.as_of_date = c.as_of_date - 1 GROUP BY c.as_of_date)
SELECT as_of_date, coins, market_cap_usd, volume_usd, leader,
  CASE WHEN market_cap_usd > 0 THEN largest / market_cap_usd END AS leader_share, rising, falling
FROM days
"""

MARKET_INDEX_SQL = """
WITH coins AS (
  SELECT coin_id, as_of_date AS day, avg(price_usd) FILTER (WHERE isfinite(price_usd) AND price_usd > 0) AS price,
    avg(market_cap_usd) FILTER (WHERE isfinite(market_cap_usd) AND market_cap_usd > 0) AS cap
  FROM gold_metrics WHERE coin_id IS NOT NULL GROUP BY ALL),
priced AS (SELECT * FROM coins WHERE price IS NOT NULL),
fixings AS (SELECT max(day) AS fixing FROM priced WHERE cap IS NOT NULL GROUP BY date_trunc('month', day)),
basket AS (
  SELECT fixing, coin_id, cap, price AS base FROM priced JOIN fixings ON day = fixing WHERE cap IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fixing ORDER BY cap DESC, coin_id) <= 20),
days AS (
  SELECT day, coalesce(max(fixing), day) AS fixing FROM (SELECT DISTINCT day FROM priced) LEFT JOIN fixings ON fixing < day
  WHERE day >= (SELECT min(fixing) FROM fixings) GROUP BY day),
followed AS (SELECT day, coin_id, cap, base FROM days JOIN basket USING (fixing)),
growth AS (
  SELECT f.day, sum(f.cap * p.price / f.base) / sum(f.cap) AS growth, count(*) AS members
  FROM followed f ASOF JOIN priced p ON p.coin_id = f.coin_id AND f.day >= p.day GROUP BY f.day)
SELECT g.day AS as_of_date, 1000 * any_value(g.growth) * coalesce(product(b.growth), 1) AS level, CAST(any_value(g.members) AS INTEGER) AS members
FROM growth g LEFT JOIN (SELECT * FROM growth WHERE day IN (SELECT fixing FROM fixings)) b ON b.day < g.day GROUP BY g.day
"""

CO_MOVING_COINS_SQL = """
WITH prices AS (
  SELECT coin_id, as_of_date, avg(price_usd) AS price FROM gold_metrics
  WHERE coin_id IS NOT NULL AND isfinite(price_usd) AND price_usd > 0 GROUP BY ALL),
returns AS (
  SELECT p.coin_id, p.as_of_date, ln(p.price / b.price) AS r
  FROM prices p JOIN prices b ON b.coin_id = p.coin_id AND b.as_of_date = p.as_of_date - 1),
pairs AS (
  SELECT a.coin_id, b.coin_id AS peer_id, count(*) AS common_days, corr(a.r, b.r) AS correlation
  FROM returns a JOIN returns b ON b.as_of_date = a.as_of_date AND b.coin_id <> a.coin_id GROUP BY ALL
  HAVING count(*) >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))
SELECT coin_id, CAST(row_number() OVER (PARTITION BY coin_id ORDER BY correlation DESC, peer_id) AS INTEGER) AS rank,
  peer_id, common_days, correlation
FROM pairs QUALIFY rank <= 5
"""
