"""Coins whose prices move alike: correlations of daily returns between all coins, block by block.

Every coin is compared with every other, so the work is cut into pairs of
blocks of coins.  A task gets the returns of two blocks and correlates them by
a few matrix products; only each coin's best peers leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Coins in a block; two blocks of ten years of returns take about 60 MB.
BLOCK_COINS = 1024

_PEERS = "coin_id string, peer_id string, common_days long, correlation double"


def _matrix(coins: pd.DataFrame, first: int, days: int) -> np.ndarray:
    """One row of returns per coin and one column per day, NaN where there is none."""
    table = np.full((len(coins), days), np.nan)
    for row, (places, values) in enumerate(zip(coins["days"], coins["returns"])):
        table[row, np.asarray(places) - first] = values
    return table


def correlations(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days and Pearson correlation of each row of ``left`` with each of ``right``.

    The correlation is NaN where either row's values on the common days are all
    equal.  Values are taken from their row's mean, which keeps the sums small;
    where a variance still is a small difference of large sums, the pair is
    computed again from its own values.
    """
    has_left, has_right = ~np.isnan(left), ~np.isnan(right)
    x = np.where(has_left, left - np.nanmean(left, axis=1, keepdims=True), 0.0)
    y = np.where(has_right, right - np.nanmean(right, axis=1, keepdims=True), 0.0)
    a, b = has_left.astype(float), has_right.astype(float)
    common = a @ b.T
    sum_x, sum_y, squares_x, squares_y = x @ b.T, a @ y.T, (x * x) @ b.T, a @ (y * y).T
    spread_x, spread_y = common * squares_x - sum_x**2, common * squares_y - sum_y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        result = (common * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x) / np.sqrt(spread_y)
    unsure = (spread_x <= 1e-3 * common * squares_x) | (spread_y <= 1e-3 * common * squares_y)
    for i, j in np.argwhere(unsure & (common > 1)):
        both = has_left[i] & has_right[j]
        p, q = left[i, both], right[j, both]
        if np.ptp(p) == 0 or np.ptp(q) == 0:
            result[i, j] = np.nan
        else:
            p, q = (p - p.mean()) / np.ptp(p), (q - q.mean()) / np.ptp(q)
            result[i, j] = (p @ q) / np.sqrt((p @ p) * (q @ q))
    return common.astype(int), np.clip(result, -1.0, 1.0)


def _best_peers(coins: pd.DataFrame, others: pd.DataFrame, peers: int, least_days: int) -> Iterator[tuple]:
    """Each coin's ``peers`` most correlated of the ``others``, equal ones by id."""
    others = others.sort_values("coin_id")
    ends = [(days[0], days[-1]) for table in (coins, others) for days in table["days"]]
    first = min(e[0] for e in ends)
    width = max(e[1] for e in ends) - first + 1
    common, correlation = correlations(_matrix(coins, first, width), _matrix(others, first, width))
    ids = others["coin_id"].to_numpy()
    for row, coin in enumerate(coins["coin_id"]):
        comparable = np.flatnonzero((common[row] >= least_days) & ~np.isnan(correlation[row]) & (ids != coin))
        best = comparable[np.argsort(-correlation[row, comparable], kind="stable")[:peers]]
        yield from ((coin, ids[k], int(common[row, k]), float(correlation[row, k])) for k in best)


def co_moving(returns: DataFrame, peers: int = 5, least_days: int = 60, block_coins: int = BLOCK_COINS) -> DataFrame:
    """For each coin the ``peers`` coins with the most correlated ``returns`` (coin_id, as_of_date, return; one a day).

    Two coins are comparable if they share ``least_days`` days with returns and
    neither's returns are all equal on those.
    """
    day = F.unix_date("as_of_date").alias("day")
    series = returns.groupBy("coin_id").agg(F.sort_array(F.collect_list(F.struct(day, F.col("return").alias("value")))).alias("s"))
    series = series.where(F.size("s") >= least_days).select("coin_id", F.col("s.day").alias("days"), F.col("s.value").alias("returns"))
    blocks = max(1, -(-series.count() // block_coins))
    own = F.pmod(F.xxhash64("coin_id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    coins = series.withColumn("block", own).withColumn("other", every)
    others = series.withColumn("other", own).withColumn("block", every)

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        found = _best_peers(a, b, peers, least_days) if len(a) and len(b) else ()
        return pd.DataFrame(found, columns=["coin_id", "peer_id", "common_days", "correlation"])

    pairs = coins.groupBy("block", "other").cogroup(others.groupBy("block", "other")).applyInPandas(compare, _PEERS)
    rank = F.row_number().over(Window.partitionBy("coin_id").orderBy(F.desc("correlation"), "peer_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= peers).select("coin_id", "rank", "peer_id", "common_days", "correlation")
