"""Cutting lineage: intermediate tables written once to the shared folder and read back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataflow.session import run_folder, shared_root


def saved(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back, so later steps never redo its work.

    Parquet holds a row group in memory and looks at its size only every hundred rows.  For rows of
    several MB ``rows_at_once`` is the number of rows of a group, which bounds what writing and reading hold.
    """
    folder = run_folder(df.sparkSession, name)
    options = {"parquet.block.row.count.limit": rows_at_once} if rows_at_once else {}
    df.write.options(**options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint in the shared folder; keeps partitions and their order."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def bounded_literal(values: list[int]) -> Column:
    """A constant array of bigints for values whose number has a fixed bound (one at least)."""
    return F.split(F.lit(",".join(str(int(v)) for v in values)), ",").cast("array<bigint>")


def with_position(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Number the rows 0, 1, 2, ... in ``order`` without bringing them into one task.

    Range partitioning puts the rows in order; the row counts of the
    partitions (one number each) then give every partition its first number.
    """
    ranged = checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order))
    counts = dict(ranged.groupBy(F.spark_partition_id().alias("part")).count().collect())
    starts, total = [], 0
    for part in range(max(counts, default=0) + 1):
        starts.append(total)
        total += counts.get(part, 0)
    in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return ranged.withColumn(name, F.element_at(bounded_literal(starts), F.spark_partition_id() + 1) + in_partition)
