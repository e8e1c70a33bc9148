"""Connected components of a graph given as a table of links, with alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.llm.storage import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    larger = both.where("other > node").join(least, "node")
    return larger.select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.toDF("high", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of a link; root is the smallest node it can reach.

    ``links`` has two columns of one orderable type.  Loops and repeated
    links are harmless, an empty table gives an empty result.  Two star
    steps per pass shrink every path quickly, so the number of passes grows
    with the logarithm of the nodes; every pass is checkpointed.  Minima are
    aggregated before the shuffle, so a node with many links is no hot spot.
    """
    a, b = links.columns
    state = checkpointed(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    seen = None
    while True:
        # equal row sets give equal counts and sums of hashes
        now = state.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == seen or now[0] == 0:
            break
        seen = now
        state = checkpointed(_small_star(_large_star(state)))
    roots = state.select("low").distinct()
    return state.select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots.select("low", "low"))
