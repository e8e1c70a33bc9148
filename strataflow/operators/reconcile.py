"""Cross-layer reconciliation: key presence, value agreement and multiset differences.

Multisets of measure tuples are compared per key without collecting any group:
each side is reduced to ``(key, values) -> count`` with a partial aggregate,
the two are full-outer joined on key and values (null-safe, and Spark treats
NaN as equal to NaN), and a key differs when any tuple's counts disagree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.operators.incremental import GRAIN

MEASURES = ("price_usd", "market_cap_usd", "volume_usd")


def _present(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def tuple_counts(df: DataFrame, name: str, keys: Sequence[str] = GRAIN, values: Sequence[str] = MEASURES) -> DataFrame:
    """``keys, values, name``: how often each value tuple occurs per non-null key."""
    return df.where(_present(keys)).groupBy(*keys, *values).agg(F.count(F.lit(1)).alias(name))


def multiset_compare(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = GRAIN,
    values: Sequence[str] = MEASURES,
) -> DataFrame:
    """Per key present on either side: ``left_rows``, ``right_rows`` and ``differs``."""
    a = tuple_counts(left, "n_left", keys, values)
    b = tuple_counts(right, "n_right", keys, values)
    b = b.select(*[F.col(c).alias(f"r_{c}") for c in (*keys, *values)], "n_right")
    cond = [a[k] == b[f"r_{k}"] for k in keys] + [a[v].eqNullSafe(b[f"r_{v}"]) for v in values]
    j = a.join(b, on=cond, how="full")
    key_cols = [F.coalesce(a[k], b[f"r_{k}"]).alias(k) for k in keys]
    nl = F.coalesce(F.col("n_left"), F.lit(0))
    nr = F.coalesce(F.col("n_right"), F.lit(0))
    return (
        j.select(*key_cols, nl.alias("nl"), nr.alias("nr"))
        .groupBy(*keys)
        .agg(
            F.sum("nl").alias("left_rows"),
            F.sum("nr").alias("right_rows"),
            F.max(F.col("nl") != F.col("nr")).alias("differs"),
        )
    )


def key_counts(df: DataFrame, name: str, keys: Sequence[str] = GRAIN) -> DataFrame:
    return df.where(_present(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def orphan_keys(target: DataFrame, source: DataFrame, keys: Sequence[str] = GRAIN) -> DataFrame:
    """Target keys (non-null) with no source row of the same key, with their target row count."""
    return key_counts(target, "gold_rows", keys).join(source.select(*keys), on=list(keys), how="left_anti")


def presence_and_match(
    bronze: DataFrame, silver: DataFrame, keys: Sequence[str] = GRAIN, value: str = "price_usd"
) -> DataFrame:
    """Per key in either layer: ``in_bronze``, ``in_silver`` and ``price_match``.

    ``price_match`` is null unless both layers hold the key; then it tells
    whether some silver value equals a bronze value (null equal to null, NaN
    to NaN).  Both layers are tagged and unioned, grouped once by key and
    value (grouping compares values exactly that way) and once by key.
    """
    tagged = [
        df.where(_present(keys)).select(*keys, F.col(value).alias("v"), F.lit(b).alias("b"), F.lit(not b).alias("s"))
        for df, b in ((bronze, True), (silver, False))
    ]
    per_value = tagged[0].unionByName(tagged[1]).groupBy(*keys, "v").agg(
        F.max("b").alias("b"), F.max("s").alias("s")
    )
    per_key = per_value.groupBy(*keys).agg(
        F.max("b").alias("in_bronze"),
        F.max("s").alias("in_silver"),
        F.max(F.col("b") & F.col("s")).alias("matched"),
    )
    both = F.col("in_bronze") & F.col("in_silver")
    return per_key.select(*keys, "in_bronze", "in_silver", F.when(both, F.col("matched")).alias("price_match"))


def below_zero_counts(df: DataFrame, layer: str, columns: Sequence[str] = MEASURES) -> DataFrame:
    """``layer, column, violations``: rows strictly below zero per column (null and NaN pass)."""
    counts = df.agg(*[F.count_if(F.col(c) < 0).alias(f"v{i}") for i, c in enumerate(columns)])
    entries = ", ".join(f"'{c}', v{i}" for i, c in enumerate(columns))
    return counts.select(
        F.lit(layer).alias("layer"),
        F.expr(f"stack({len(columns)}, {entries}) as (column, violations)"),
    ).select("layer", "column", F.col("violations").cast("long").alias("violations"))
