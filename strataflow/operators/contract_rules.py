"""Rules that contracts declare for the columns of stored tables, tested against the data."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns that a least value can be declared for.
MEASURES = ("price_usd", "market_cap_usd", "volume_usd")
COLUMNS = ("path", "model", "column", "layer", "rule", "failures", "passed")


def declared_rules(columns: DataFrame, layers: dict[str, list[str]]) -> DataFrame:
    """One row per rule that the catalog's ``columns`` declare for a table of ``layers`` (columns by layer).

    ``minimum`` belongs to ``min_value``; a column that the table lacks gives the single rule ``no_such_column``.
    """
    names = F.create_map(*[x for layer, has in layers.items() for x in (F.lit(layer), F.array(*map(F.lit, has)))])
    entries = columns.where(F.col("layer").isin(*layers))
    missing = ~F.coalesce(F.array_contains(names[F.col("layer")], F.col("column")), F.lit(False))
    least = F.when(F.col("column").isin(*MEASURES) & F.col("valid_min").isNotNull(), F.lit("min_value"))
    rules = F.when(missing, F.array(F.lit("no_such_column"))).otherwise(
        F.array_compact(F.array(F.when(F.col("not_null"), F.lit("not_null")), least))
    )
    exploded = entries.select("path", "model", "column", "layer", "valid_min", F.explode(rules).alias("rule"))
    return exploded.withColumn("minimum", F.when(F.col("rule") == "min_value", F.col("valid_min"))).drop("valid_min")


def count_failures(rows: DataFrame, rules: Iterable[tuple[str, str, float | None]]) -> dict[tuple[str, str, float | None], int]:
    """How many of ``rows`` break each different (column, rule, minimum), in one aggregate; null and NaN are below nothing."""
    rules = list(rules)
    if not rules:
        return {}
    failing = [F.col(c).isNull() if rule == "not_null" else F.col(c) < F.lit(minimum) for c, rule, minimum in rules]
    counts = rows.agg(*[F.count_if(f).alias(f"rule_{k}") for k, f in enumerate(failing)]).first()
    return dict(zip(rules, counts, strict=True))


def check_rules(columns: DataFrame, tables: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Report ``path, model, column, layer, rule, failures, passed`` for every rule declared for the ``tables`` by layer.

    Each table is read once, for all of its different rules together; only
    those and their counts reach the driver, as few as contracts differ.
    Entries declared twice are reported twice.
    """
    rows = {layer: make() for layer, make in tables.items()}
    rules = declared_rules(columns, {layer: table.columns for layer, table in rows.items()})
    different = rules.where("rule != 'no_such_column'").select("layer", "column", "rule", "minimum").distinct().collect()
    found = []
    for layer, table in rows.items():
        counts = count_failures(table, [(r.column, r.rule, r.minimum) for r in different if r.layer == layer])
        found += [(layer, *rule, failures) for rule, failures in counts.items()]
    schema = "_layer string, _column string, _rule string, _minimum double, failures bigint"
    counted = F.broadcast(columns.sparkSession.createDataFrame(found, schema))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("layer", "column", "rule", "minimum")]
    report = rules.join(counted, same, "left").withColumn("passed", F.coalesce(F.col("failures") == 0, F.lit(False)))
    return report.select(*COLUMNS)


class ContractBroken(RuntimeError):
    """Stored data break a rule that a contract declares."""


def enforce(report: DataFrame) -> None:
    """Fail if any rule is broken, naming each different one."""
    broken = report.where(~F.col("passed")).groupBy("layer", "column", "rule").agg(F.max("failures").alias("failures"), F.count("*").alias("declared"))
    lines = [f"{r.layer}.{r.column} {r.rule}: {r.failures} rows, declared {r.declared} times" for r in broken.orderBy("layer", "column", "rule").collect()]
    if lines:
        raise ContractBroken(f"{len(lines)} broken rules:\n" + "\n".join(lines))
