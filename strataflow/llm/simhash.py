"""Near-duplicate texts by SimHash, with candidates pruned by pigeonring filtering.

A fingerprint has 64 bits.  Cut into a ring of m segments, two fingerprints
with at most d differing bits have a segment from which every chain of l
consecutive segments differs in at most ``floor(l * d / m)`` bits.  Chains with
a budget of zero must be equal, and chains with a budget of one leave all
segments but one equal: those equal bits are the key under which candidates meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.llm.components import connected_components
from strataflow.llm.storage import saved

BITS = 64
SHINGLES_AT_ONCE = 1 << 16

#: Fingerprints that one task compares under one key; a larger group is cut into chunks, compared pair by pair of chunks.
CHUNK = 4096


def shingle_hashes(text: str, length: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``length`` words, repeats included.

    Words are runs without ASCII white space, A-Z lower-cased.  A shorter text
    is one shingle; a text without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.concatenate(([0], ends[:-1] + 1))
    shingles = max(1, len(words) - length + 1)
    digest = xxhash.xxh64_intdigest
    pairs = zip(begins[:shingles].tolist(), ends[-shingles:].tolist(), strict=True)
    return np.array([digest(line[a:b], 42) for a, b in pairs], np.uint64)


def simhash(text: str | None, length: int) -> int:
    """A bit of the fingerprint is 1 when more than half of the shingle hashes have it; 0 without words."""
    hashes = shingle_hashes(text or "", length)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[at : at + SHINGLES_AT_ONCE].astype("<u8")
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_length: int) -> DataFrame:
    """(doc_id, fingerprint as a signed bigint) of every whole text."""

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((simhash(t.as_py(), shingle_length) for t in texts), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def chain_budgets(distance: int, segments: int) -> list[int]:
    """Most differing bits of the first 1, 2, ... segments of a viable chain."""
    return [n * distance // segments for n in range(1, segments + 1)]


def chain_masks(distance: int, segments: int) -> list[int]:
    """Bits, counted from the chain's first segment, that are equal in every candidate pair: one mask per
    choice of the segment that may differ among those with a budget of one."""
    width = BITS // segments
    budgets = chain_budgets(distance, segments)
    zero, one = budgets.count(0), budgets.count(1)
    full = (1 << width * (zero + one)) - 1
    if not one:
        return [full]
    return [full & ~(((1 << width) - 1) << width * (zero + k)) for k in range(one)]


def _rotated(prints: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Rotate each 64-bit value right, so that its bit number ``by`` comes first."""
    by = by.astype(np.uint64)
    return (prints >> by) | (prints << ((np.uint64(BITS) - by) % np.uint64(BITS)))


def _roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := parent[at], at):
        at = up
    return at


def links_of_groups(group: np.ndarray, prints: np.ndarray, turns: np.ndarray, distance: int, segments: int):
    """Indices of links that join everything linked within each group; group numbers are sorted.

    Rows are compared with those 1, 2, 3, ... places further in their group.
    A link between rows already joined is left out, so a group of n rows gives
    n - 1 links at most.
    """
    width = BITS // segments
    budgets = chain_budgets(distance, segments)
    steps = [n for n in range(1, segments) if budgets[n] > budgets[n - 1]] + [segments]
    checks = [(np.uint64((1 << width * n) - 1), budgets[n - 1]) for n in steps]
    parent, found = np.arange(len(group)), []
    lag, left = 1, np.arange(len(group) - 1)
    while len(left := left[left + lag < len(group)]):
        left = left[group[left + lag] == group[left]]
        differing = _rotated(prints[left] ^ prints[left + lag], turns[left])
        near = left
        for mask, budget in checks:  # chains first, the whole ring last
            viable = np.bitwise_count(differing & mask) <= budget
            near, differing = near[viable], differing[viable]
        apart = _roots(parent, near) != _roots(parent, near + lag)
        for a, b in zip(near[apart].tolist(), (near[apart] + lag).tolist(), strict=True):
            x, y = a, b
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            while parent[y] != y:
                parent[y] = y = parent[parent[y]]
            if x != y:
                parent[max(x, y)] = min(x, y)
                found.append((a, b))
        lag += 1
    return np.array(found, np.int64).reshape(-1, 2)


def near_links(distinct_prints: DataFrame, distance: int, segments: int = 8, chunk: int = CHUNK) -> DataFrame:
    """Links (a, b) that join all fingerprints with at most ``distance`` differing bits.

    ``distinct_prints`` has one bigint column without repeats.  Every two
    fingerprints that near are linked directly or over others.
    """
    width, masks = BITS // segments, chain_masks(distance, segments)
    column = F.col(distinct_prints.columns[0])

    def turned(start: int):
        by = width * start
        return column if not by else F.shiftrightunsigned(column, by).bitwiseOR(F.shiftleft(column, BITS - by))

    signed = [m - (1 << BITS) if m >> 63 else m for m in masks]
    keys = [
        F.struct(F.lit(width * start).alias("turn"), F.lit(n).alias("free"), turned(start).bitwiseAND(F.lit(m)).alias("bits"))
        for start in range(segments)
        for n, m in enumerate(signed)
    ]
    keyed = distinct_prints.select(column.alias("print"), F.explode(F.array(*keys)).alias("key")).select("print", "key.*")
    key = ["turn", "free", "bits"]
    crowded = keyed.groupBy(*key).count().where(F.col("count") > chunk)
    crowded = crowded.select(*key, F.ceil(F.col("count") / chunk).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("print"), F.col("chunks")).cast("int")
    other = F.explode(F.when(F.col("chunks").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("chunks") - 1)))
    placed = keyed.join(crowded, key, "left").withColumn("own", F.coalesce(own, F.lit(0))).withColumn("other", other)
    placed = placed.select("print", *key, F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    group = [*key, "one", "two"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _and_end(batches):
            table = pa.Table.from_batches([b for b in (rest, batch) if b is not None and b.num_rows])
            if not table.num_rows:
                continue
            cols = [table.column(c).to_numpy() for c in group]
            new = np.zeros(table.num_rows, bool)
            for c in cols:
                new[1:] |= c[1:] != c[:-1]
            number = np.cumsum(new)
            whole = table.num_rows if batch is None else int(np.searchsorted(number, number[-1]))
            rest = None if batch is None else table.slice(whole).combine_chunks().to_batches()[0]
            prints = table.column("print").to_numpy()[:whole]
            pairs = links_of_groups(number[:whole], prints.view(np.uint64), cols[0][:whole], distance, segments)
            yield pa.RecordBatch.from_arrays([pa.array(prints[pairs[:, 0]]), pa.array(prints[pairs[:, 1]])], ["a", "b"])

    return placed.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare, "a bigint, b bigint").distinct()


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle_length: int = 3, distance: int = 3) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; component_id is the smallest doc_id that links reach, the
    document's own included.  ``fingerprint`` is 16 hex digits.  Null texts
    and texts without words have fingerprint zero and are linked like others.
    Repeated doc_ids give repeated rows; an empty table gives an empty result;
    other columns of ``docs`` are not read.

    Copies collapse into one fingerprint before any comparison, so a large
    group of them adds one row to the search.
    """
    prints = saved(fingerprints(docs, shingle_length), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(first.select("fingerprint"), distance))
    rooted = first.join(roots, F.col("fingerprint") == F.col("node"), "left")
    rooted = rooted.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    owners = rooted.join(least, "root").select("fingerprint", "component_id")
    found = prints.join(owners, "fingerprint")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
