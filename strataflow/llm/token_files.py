"""Files of token ids in document order, compressed shard by shard with a grammar.

The container is Parquet, so any store that Spark writes to can hold it.  A row
is one shard: its documents, where each begins, and the grammar of its ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataflow.llm.grammar import Grammar, compress, decode
from strataflow.llm.tokens import word_tokenizer
from strataflow.llm.words import slices

SHARD_BYTES = 8 << 20
SHARDS = "part int, shard int, part_start bigint, n_ids bigint, doc_ids binary, doc_starts binary, first_rule int, width int, rules binary, lengths binary, sequence binary"


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end: int = 0) -> None:
    """Encode every whole text, append ``end`` to each, and write the ids in ascending doc_id order to a new folder.

    A null text is empty and holds ``end`` alone.  Rows with equal ids are
    kept in any order; an empty table gives files without shards.  Only
    doc_id and text are read.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = word_tokenizer(tokenizer_path), TaskContext.get().partitionId()
        start = shard = 0
        for batch in batches:
            for rows in slices(batch, "text", SHARD_BYTES):
                encoded = tokenizer.encode(rows.column("text").to_pylist(), end)
                starts = np.zeros(len(encoded) + 1, np.int64)
                np.cumsum([len(e) // tokenizer.kind.itemsize for e in encoded], out=starts[1:])
                grammar = compress(np.frombuffer(b"".join(encoded), tokenizer.kind), tokenizer.vocabulary)
                ids = rows.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
                row = {
                    "part": part, "shard": shard, "part_start": start, "n_ids": int(starts[-1]), "doc_ids": ids.tobytes(), "doc_starts": starts.tobytes(),
                    "first_rule": grammar.first_rule, "width": grammar.sequence.itemsize, "rules": grammar.rules.tobytes(), "lengths": grammar.lengths.tobytes(), "sequence": grammar.sequence.tobytes(),
                }
                yield pa.RecordBatch.from_pylist([row], SCHEMA)
                start, shard = start + int(starts[-1]), shard + 1

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARDS).write.parquet(folder)


SCHEMA = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.binary()), ("doc_starts", pa.binary())]
    + [("first_rule", pa.int32()), ("width", pa.int32()), ("rules", pa.binary()), ("lengths", pa.binary()), ("sequence", pa.binary())]
)


def shard_grammar(row: dict) -> Grammar:
    """The grammar stored in a shard's row."""
    rules, sequence = (np.frombuffer(row[c], f"<u{row['width']}") for c in ("rules", "sequence"))
    return Grammar(row["first_rule"], rules.reshape(-1, 2), np.frombuffer(row["lengths"], np.int64), sequence)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids_crc32) of every stored document, decoded from the files.

    ``start`` counts the ids of all documents before it; the checksum is over
    the ids as little-endian unsigned 32-bit integers.  One number per file
    part reaches the driver.
    """
    stored = spark.read.schema(SHARDS).parquet(folder)
    sizes = dict(stored.groupBy("part").agg(F.sum("n_ids")).collect())
    starts, total = {}, 0
    for part in sorted(sizes):
        starts[part] = total
        total += sizes[part]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = decode(shard_grammar(row)).astype("<u4")
                bounds = np.frombuffer(row["doc_starts"], np.int64)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                columns = [np.frombuffer(row["doc_ids"], np.int64), starts[row["part"]] + row["part_start"] + bounds[:-1], np.diff(bounds), np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return stored.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
