"""Product quantisation of vectors in exact integers, by Lloyd's rounds that look only at what changed.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its position.  Every part remembers its entry
and the exact distance to it.  When the entry stayed fixed in the last update,
only entries that moved can have come nearer and are compared; when it moved
itself, the part is compared with all entries anew.  Codebooks have a fixed
size, so sums and counts for the next ones are added up in the tasks first.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from strataflow.llm.storage import saved

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096

#: Larger components, times the scale, are refused: the sums of their squares could leave 64 bits.
MOST = 1 << 27


class Codes(NamedTuple):
    """``codes`` has vec_id, label, code and error of every vector; ``codebooks`` is (part, entry, component)."""

    codes: DataFrame
    codebooks: np.ndarray


def usable(embeddings: DataFrame) -> DataFrame:
    """The rows whose vector is there and holds finite numbers only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.select("vec_id", "label", "embedding").where(F.col("embedding").isNotNull() & finite)


def whole_numbers(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, a row per vector."""
    lengths = vectors.value_lengths().to_numpy()
    if (lengths != width).any():
        raise ValueError(f"vectors of {width} components expected, found one of {lengths[lengths != width][0]}")
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if (np.abs(flat) > MOST).any():
        raise ValueError(f"components times {scale} must not exceed {MOST}")
    return flat.astype(np.int64).reshape(-1, width)


def reassign(parts: np.ndarray, entry: np.ndarray, distance: np.ndarray, codebook: np.ndarray, moved: np.ndarray) -> None:
    """Bring ``entry`` and ``distance`` of one position's parts up to date with entries of which some ``moved``.

    Of equally near entries the one with the lowest number wins.
    """
    lost = moved[entry]
    distance[lost] = np.iinfo(np.int64).max
    for rows, others in ((np.flatnonzero(lost), range(len(codebook))), (np.flatnonzero(~lost), np.flatnonzero(moved))):
        own, best, nearest = parts[rows], entry[rows], distance[rows]
        for number in others if len(rows) else ():
            apart = own - codebook[number]
            apart = np.einsum("ij,ij->i", apart, apart)
            wins = (apart < nearest) | ((apart == nearest) & (number < best))
            best[wins], nearest[wins] = number, apart[wins]
        entry[rows], distance[rows] = best, nearest


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel(), kind), values.shape[1]).cast(pa.list_(kind))


def with_nearest(state: DataFrame, codebooks: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``state`` (vec_id, label, vector, entry, distance) with every part's entry and distance up to date."""
    parts, _, width = codebooks.shape

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(-1, parts, width)
            entry, distance = (batch.column(c).flatten().to_numpy().reshape(-1, parts).copy() for c in ("entry", "distance"))
            for p in range(parts):
                mine, near = entry[:, p].copy(), distance[:, p].copy()
                reassign(vectors[:, p], mine, near, codebooks[p], moved[p])
                entry[:, p], distance[:, p] = mine, near
            batch = batch.set_column(3, "entry", _lists(entry, pa.int32()))
            yield batch.set_column(4, "distance", _lists(distance, pa.int64()))

    return state.mapInArrow(step, state.schema)


def entry_totals(state: DataFrame, shape: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the parts assigned to every entry; each task sends one number per component at most."""
    parts, entries, width = shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(-1, parts, width)
            entry = batch.column("entry").flatten().to_numpy().reshape(-1, parts)
            for p in range(parts):
                np.add.at(totals[p, :, :width], entry[:, p], vectors[:, p])
                totals[p, :, width] += np.bincount(entry[:, p], minlength=entries)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals.ravel()[found])], ["place", "total"])

    sums = state.select("vector", "entry").mapInArrow(add, "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total"))
    totals = np.zeros(parts * entries * (width + 1), np.int64)
    for row in sums.collect():
        totals[row.place] = row.total
    totals = totals.reshape(parts, entries, width + 1)
    return totals[..., :width], totals[..., width]


def encode(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> Codes:
    """Learn codebooks from all vectors and replace every vector by its entries' numbers.

    A component x counts as floor(scale * x).  The codebooks start as the parts
    of the ``entries`` vectors with the smallest vec_id (nulls last); each round
    assigns every part to its nearest entry and replaces an entry by the floor
    of its parts' mean, unless it has none.  ``code`` lists the entries' numbers,
    ``error`` is the sum of the squared distances.

    Rows whose vector is null or holds null, NaN or an infinite number are left
    out; repeated rows all count.  An empty table gives an empty result.
    Vectors of different lengths, or whose length the parts do not divide, are
    an error.  Columns other than vec_id, label and embedding are not read.
    """
    rows = usable(embeddings)
    first = rows.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    width = len(first[0].embedding) if first else parts
    if width % parts:
        raise ValueError(f"{width} components cannot be cut into {parts} equal parts")
    seeds = whole_numbers(pa.array([r.embedding for r in first], pa.list_(pa.float64())), width, scale)
    codebooks = seeds.reshape(-1, parts, width // parts).transpose(1, 0, 2).copy()

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = whole_numbers(batch.column("embedding"), width, scale)
            none = np.zeros((batch.num_rows, parts), np.int64)
            columns = [batch.column("vec_id"), batch.column("label"), _lists(vectors, pa.int32()), _lists(none, pa.int32()), _lists(none, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "vector", "entry", "distance"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, vector array<int>, entry array<int>, distance array<bigint>"
    state, kept = rows.mapInArrow(prepare, schema), None
    moved = np.ones(codebooks.shape[:2], bool)
    for _ in range(rounds if first else 0):
        # Kept in memory or on the executors' disks; a lost part is redone from the table in a few narrow steps.
        state = with_nearest(state, codebooks, moved).persist(StorageLevel.MEMORY_AND_DISK)
        totals, counts = entry_totals(state, codebooks.shape)
        if kept is not None:
            kept.unpersist()
        kept = state
        means = np.where(counts[..., None] > 0, totals // np.maximum(counts, 1)[..., None], codebooks)
        moved = (means != codebooks).any(axis=2)
        codebooks = means
    final = with_nearest(state, codebooks, moved) if first else state
    error = F.aggregate("distance", F.lit(0).cast("bigint"), lambda a, b: a + b)
    codes = saved(final.select("vec_id", "label", F.col("entry").alias("code"), error.alias("error")), "vector_codes")
    if kept is not None:
        kept.unpersist()
    return Codes(codes, codebooks)


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``: the error summed over all rows with the same label, nulls together."""
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
