"""Dividing documents into shards of nearly equal size by longest-processing-time scheduling."""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataflow.llm.storage import bounded_literal, checkpointed, with_position

#: Bytes that a stored row takes besides its text.
ROW_BYTES = 16

#: Units per shard into which small groups are bundled; also how many times smaller than a shard a group must be for that.
FINENESS = 256


def schedule(sizes: Iterable[tuple[int, int]], shards: int) -> dict[int, int]:
    """Give each (unit, size), largest first, to the shard with the least load; ties go to the lowest number."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes, key=lambda u: (-u[1], u[0])):
        load, shard = loads[0]
        placed[unit] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return placed


def assign_shards(rows: DataFrame, group: Column, size: Column, shards: int, order: str = "doc_id") -> DataFrame:
    """Add shard (0 to shards - 1) and slot (0, 1, ... within it, in ``order``) so that groups stay together.

    Large groups are scheduled one by one.  The others are first bundled by a
    hash of the group, so at most ``2 * FINENESS * shards`` units reach the
    driver, however many groups there are, and a shard's size is off by no
    more than the largest unit placed last.  A group larger than a shard's
    even part gets a shard to itself.  An empty table gives an empty result.
    """
    bundles = FINENESS * shards
    kept = checkpointed(rows.withColumns({"_group": F.xxhash64(group), "_size": size}))
    total = kept.agg(F.sum("_size")).first()[0] or 0
    sums = kept.groupBy("_group").agg(F.sum("_size").alias("_size"))
    large = [tuple(r) for r in sums.where(F.col("_size") * bundles > total).collect()]
    names = {key: bundles + k for k, (key, _) in enumerate(sorted(large))}
    bundle = F.pmod(F.col("_group"), F.lit(bundles))
    spark = rows.sparkSession
    known = F.broadcast(spark.createDataFrame(sorted(names.items()), "_group bigint, _unit bigint"))
    kept = kept.join(known, "_group", "left").withColumn("_unit", F.coalesce("_unit", bundle))
    units = [tuple(r) for r in kept.groupBy("_unit").agg(F.sum("_size")).collect()]
    placed = schedule(units, shards)
    lookup = bounded_literal([placed.get(unit, 0) for unit in range(bundles + len(names))])
    sharded = kept.withColumn("shard", F.element_at(lookup, F.col("_unit").cast("int") + 1).cast("int"))
    numbered = with_position(sharded.drop("_group", "_unit", "_size"), ["shard", order], "_position")
    counts = dict(numbered.groupBy("shard").count().collect())
    starts = bounded_literal([sum(n for other, n in counts.items() if other < shard) for shard in range(shards)])
    return numbered.withColumn("slot", F.col("_position") - F.element_at(starts, F.col("shard") + 1)).drop("_position")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Return (doc_id, size, text_crc32, shard, slot): shards of nearly equal bytes, equal texts together.

    A document's size is its text's UTF-8 bytes plus ``ROW_BYTES``.  A null
    text counts as an empty one.  Repeated rows are placed as often as they
    occur.  Columns other than doc_id and text are not read.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("bigint") + ROW_BYTES
    rows = docs.select("doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_text"))
    return assign_shards(rows, F.col("_text"), F.col("size"), shards).select("doc_id", "size", "text_crc32", "shard", "slot")
