"""Incremental maintenance of the gold fact table.

The load follows a delete-insert strategy: a batch of silver rows dated on or
after a cutoff (the table's latest date minus a lookback window, shared by all
coins) replaces every target row with the same grain key, and all batch rows
are inserted.  Null key parts never match, so such rows are kept and inserted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_LOOKBACK_DAYS = 35
# Latest date assumed for a table with no rows, so that the first load takes everything.
EMPTY_TABLE_DATE = dt.date(1900, 1, 1)
GRAIN = ("coin_id", "as_of_date")


def high_water_mark(df: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS, column: str = "as_of_date") -> DataFrame:
    """One row: ``latest_date`` (1900-01-01 when empty) and ``cutoff`` = latest minus the lookback."""
    latest = df.agg(F.coalesce(F.max(column), F.lit(EMPTY_TABLE_DATE)).alias("latest_date"))
    return latest.select("latest_date", F.date_sub("latest_date", lookback_days).alias("cutoff"))


def cutoff_date(df: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS, column: str = "as_of_date") -> dt.date:
    """The lookback cutoff as a value: one aggregate row is collected, so the batch filter
    becomes a literal that prunes partitions of a stored table."""
    return high_water_mark(df, lookback_days, column).first()["cutoff"]


def lookback_batch(silver: DataFrame, cutoff: dt.date, column: str = "as_of_date") -> DataFrame:
    """Silver rows dated on or after ``cutoff``; no upper bound, rows without a date left out."""
    return silver.where(F.col(column) >= F.lit(cutoff))


def delete_insert(target: DataFrame, batch: DataFrame, keys: Sequence[str] = GRAIN) -> DataFrame:
    """Target rows whose key equals no batch key, followed by every batch row (duplicates kept).

    The anti join uses plain equality, so a null key part never matches; the
    adaptive planner broadcasts the batch keys at run time when they are small
    and otherwise shuffles both sides on the key.
    """
    survivors = target.join(batch.select(*keys), on=list(keys), how="left_anti")
    return survivors.unionByName(batch.select(*target.columns) if set(batch.columns) == set(target.columns) else batch)


def schema_changes(target: T.StructType, batch: T.StructType) -> list[tuple[str, str, str | None, str | None]]:
    """``(column, change, old_type, new_type)`` for columns added, dropped or retyped by ``batch``."""
    old = {f.name: f.dataType for f in target.fields}
    new = {f.name: f.dataType for f in batch.fields}
    changes = []
    for name, dtype in new.items():
        if name not in old:
            changes.append((name, "added", None, dtype.simpleString()))
        elif old[name] != dtype:
            changes.append((name, "retyped", old[name].simpleString(), dtype.simpleString()))
    for name, dtype in old.items():
        if name not in new:
            changes.append((name, "dropped", dtype.simpleString(), None))
    return changes


def sync_columns(target: DataFrame, batch_schema: T.StructType) -> DataFrame:
    """Align ``target`` to ``batch_schema``: new columns null, dropped ones removed, types cast."""
    have = set(target.columns)
    cols = []
    for f in batch_schema.fields:
        if f.name in have:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return target.select(*cols)


def delete_insert_synced(target: DataFrame, batch: DataFrame, keys: Sequence[str] = GRAIN) -> DataFrame:
    """Delete-insert where the result takes exactly the batch's columns and types."""
    return delete_insert(sync_columns(target, batch.schema), batch, keys)


def replay_daily(
    gold: DataFrame,
    silver: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Gold after replaying the daily delete-insert load for every day of ``[first_day, last_day]``.

    Day ``d`` sees the silver rows written before ``d + 1`` 00:00 UTC and
    uses the cutoff of the gold it starts from.  Instead of running the load
    once per day (each run rewriting the table), the replay is solved in one
    pass:

    * gold's latest date only grows, and after day ``d`` it is the larger of
      the starting latest date and the latest snapshot date written by then,
      so every day's cutoff follows from one small aggregate per write day;
    * cutoffs never decrease, so the last day whose cutoff admits a snapshot
      date ``x`` is a step function ``last(x)``, looked up by an equality join
      with one row per snapshot date;
    * a key's final rows are those of the last day that loads it: the silver
      rows of the key written by ``last(x)``; keys never loaded keep their
      starting gold rows, and rows with a null coin are inserted once per day
      that loads them, as delete-insert never matches them.

    ``silver`` holds ``coin_id, as_of_date, ingested_at`` and the measures.
    """
    spark = gold.sparkSession
    cols = list(gold.columns)
    if last_day < first_day:
        return gold
    start = gold.agg(F.max("as_of_date").alias("m")).first()["m"] or EMPTY_TABLE_DATE
    written_day = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / F.lit(86_400_000_000)).cast("int"))
    per_day = (
        silver.where(F.col("as_of_date").isNotNull() & F.col("ingested_at").isNotNull())
        .select(written_day.alias("d"), "as_of_date")
        .where(F.col("d") <= F.lit(last_day))
        .groupBy("d")
        .agg(F.max("as_of_date").alias("m"))
        .collect()
    )
    latest_by_day = sorted((r["d"], r["m"]) for r in per_day)
    cutoffs: list[tuple[dt.date, dt.date]] = []
    latest, i, written_max = start, 0, None
    day = first_day
    while day <= last_day:
        cutoffs.append((day, latest - dt.timedelta(days=lookback_days)))
        while i < len(latest_by_day) and latest_by_day[i][0] <= day:
            written_max = latest_by_day[i][1] if written_max is None else max(written_max, latest_by_day[i][1])
            i += 1
        if written_max is not None:
            latest = max(latest, written_max)
        day += dt.timedelta(days=1)
    # step function: snapshot dates in [lo, hi] are last admitted on day ``last``
    # no row to load is dated after ``end``, the latest snapshot date written by the last day
    end = max((m for _, m in latest_by_day), default=start)
    last_by_cutoff = {cutoff: day for day, cutoff in cutoffs}  # days ascend, so the last day of each cutoff stays
    los = sorted(last_by_cutoff)
    steps = [
        (lo, min(end, hi - dt.timedelta(days=1)), last_by_cutoff[lo])
        for lo, hi in zip(los, [*los[1:], end + dt.timedelta(days=1)])
        if lo <= end
    ]
    days = spark.createDataFrame(steps, "lo date, hi date, last date").select(
        F.explode(F.sequence("lo", "hi")).alias("as_of_date"), "last"
    )
    # one row per calendar day, so its size does not follow the data
    admitted = silver.where(F.col("as_of_date") >= F.lit(los[0])).join(F.broadcast(days), on="as_of_date")
    since = F.greatest(F.lit(first_day), written_day)
    loaded = admitted.where(written_day <= F.col("last"))
    keyed = loaded.where(F.col("coin_id").isNotNull()).select(*cols)
    repeated = loaded.where(F.col("coin_id").isNull()).select(
        *cols, (F.datediff("last", since) + 1).alias("times")
    )
    repeated = repeated.select(F.explode(F.array_repeat(F.struct(*cols), F.col("times"))).alias("r")).select("r.*")
    survivors = gold.join(keyed.select(*GRAIN).distinct(), on=list(GRAIN), how="left_anti")
    return survivors.unionByName(keyed).unionByName(repeated)
