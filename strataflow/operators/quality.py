"""Data-quality checks and the audit report that gates each layer.

A check is declarative; ``audit`` runs all the row-level checks of a table in
one aggregation (``count_if`` per check) and each uniqueness check as one
grouped count with map-side partial aggregation, then reports one row per
check: ``table, check, column, failures, passed``.  Violations are also
available as DataFrames for drill-down.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("table", "check", "column", "failures", "passed")


@dataclass(frozen=True)
class Check:
    """One declared check: ``not_null`` or ``min_value`` on a column, or ``unique`` on keys."""

    kind: str
    column: str
    keys: tuple[str, ...] = ()
    minimum: float = 0.0

    def failing(self) -> Column:
        """Condition true on a failing row (row-level checks only)."""
        if self.kind == "not_null":
            return F.col(self.column).isNull()
        if self.kind == "min_value":
            # null and NaN pass: a comparison with null is null, and NaN sorts above every number
            return F.col(self.column) < F.lit(self.minimum)
        raise ValueError(f"{self.kind} is not a row-level check")


def not_null(*columns: str) -> list[Check]:
    return [Check("not_null", c) for c in columns]


def unique(*keys: str) -> Check:
    return Check("unique", "|".join(keys), tuple(keys))


def min_value(column: str, minimum: float = 0.0) -> Check:
    return Check("min_value", column, minimum=minimum)


def null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a null in any of ``columns``, plus ``null_columns``: the names of those nulls in order."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    return df.where(any_null).withColumn("null_columns", F.array_compact(names))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys (all parts non-null) occurring more than once, with ``row_count``."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (
        df.where(present)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_predicate(df: DataFrame, failing: Column) -> DataFrame:
    """Whole rows for which the ``failing`` condition holds (a check written as a query)."""
    return df.where(F.coalesce(failing, F.lit(False)))


def below_minimum(df: DataFrame, column: str, minimum: float = 0.0) -> DataFrame:
    """Rows whose ``column`` is strictly below ``minimum`` (null and NaN pass)."""
    return check_predicate(df, min_value(column, minimum).failing())


def audit(df: DataFrame, table: str, checks: Iterable[Check]) -> DataFrame:
    """Run ``checks`` over ``df`` and report ``table, check, column, failures, passed``.

    With a uniqueness check, everything is computed in one pass: rows are
    grouped by the unique keys with partial aggregation (per-group row count
    and per-check failure counts), and one global aggregate then sums the
    failures and counts the keys seen more than once.  ``df`` is scanned once
    and shuffled once, on the keys.
    """
    checks = list(checks)
    row_checks = [c for c in checks if c.kind != "unique"]
    uniques = [c for c in checks if c.kind == "unique"]
    names = [f"f{i}" for i in range(len(row_checks))]
    failing = [F.count_if(c.failing()).alias(n) for c, n in zip(row_checks, names)]
    if uniques:
        first = uniques[0]
        present = F.lit(True)
        for k in first.keys:
            present = present & F.col(k).isNotNull()
        groups = df.groupBy(*first.keys).agg(F.count(F.lit(1)).alias("_rows"), *failing)
        totals = groups.agg(
            *[F.sum(n).alias(n) for n in names],
            F.count_if(present & (F.col("_rows") > 1)).alias("u0"),
        )
    else:
        totals = df.agg(*failing)
    entries = [f"'{c.kind}', '{c.column}', {n}" for c, n in zip(row_checks, names)]
    if uniques:
        entries.append(f"'unique', '{uniques[0].column}', u0")
    report = totals.select(F.expr(f"stack({len(entries)}, {', '.join(entries)}) as (check, column, failures)"))
    for c in uniques[1:]:
        dups = duplicate_keys(df, c.keys).agg(F.count(F.lit(1)).alias("failures"))
        report = report.unionByName(
            dups.select(F.lit("unique").alias("check"), F.lit(c.column).alias("column"), "failures")
        )
    return report.select(
        F.lit(table).alias("table"),
        "check",
        "column",
        F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"),
        (F.coalesce(F.col("failures"), F.lit(0)) == 0).alias("passed"),
    )


def verdict(report: DataFrame) -> bool:
    """True when every check of an audit report passed (collects one boolean)."""
    row = report.agg(F.coalesce(F.min(F.col("passed").cast("int")), F.lit(1)).alias("ok")).first()
    return bool(row["ok"])


def freshness(df: DataFrame, expected: dt.date | Column, column: str = "as_of_date") -> DataFrame:
    """One row: ``latest_date``, ``expected_date`` and ``fresh`` (latest on or after expected)."""
    exp = expected if isinstance(expected, Column) else F.lit(expected).cast("date")
    latest = df.agg(F.max(column).alias("latest_date"))
    return latest.select(
        "latest_date",
        exp.alias("expected_date"),
        F.coalesce(F.col("latest_date") >= exp, F.lit(False)).alias("fresh"),
    )


# Checks declared for each layer of the load.
BRONZE_CHECKS = [
    *not_null("coin_id", "as_of_date", "ingested_at", "price_usd", "market_cap_usd", "volume_usd", "payload"),
    unique("coin_id", "as_of_date"),
]
SILVER_CHECKS = [
    *not_null("coin_id", "as_of_date", "price_usd", "market_cap_usd", "volume_usd"),
    unique("coin_id", "as_of_date"),
    min_value("price_usd", 0.0),
]
GOLD_CHECKS = [
    *not_null("coin_id", "as_of_date"),
    unique("coin_id", "as_of_date"),
]
