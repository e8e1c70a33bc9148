"""Lexical retrieval packing: related documents share a training sequence.

All documents are first put in order of content, by the terms that weigh most
in each, so that those about the same things stand together wherever they were
stored.  Runs of this order are shards with an inverted index each.  A seed
document's rarest terms are looked up with BM25, and its unused neighbours, best
first, fill the seed's sequence.  A document that does not fit is cut; its rest seeds the next
sequence, so only the last sequence of a task can need padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.llm.storage import saved
from strataflow.llm.tokens import word_tokenizer
from strataflow.llm.words import slices

WINDOW = 2048
TEXTS_AT_ONCE = 2 << 20

#: A shard ends at either bound, which keeps the look-ups of very short and much repeated texts small.
SHARD_IDS, SHARD_DOCS = 8 << 20, 1 << 14
K1, B = 1.2, 0.75

#: Terms by which documents are put in order of content.
KEY_TERMS = 8
KEYS_AT_ONCE = 1000
PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


def encoded(docs: DataFrame, tokenizer_path: str, end: int) -> DataFrame:
    """(doc_id, ids) of every whole text with ``end`` after it; ids are little-endian bytes of the tokenizer's width."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            for rows in slices(batch, "text", TEXTS_AT_ONCE):
                ids = pa.array(tokenizer.encode(rows.column("text").to_pylist(), end), pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids binary")


def term_counts(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A document's distinct ids and how often each occurs."""
    ids = np.sort(ids, kind="stable")
    edges = np.ones(len(ids) + 1, bool)
    np.not_equal(ids[1:], ids[:-1], out=edges[1:-1])
    edges = edges.nonzero()[0]
    return ids[edges[:-1]], edges[1:] - edges[:-1]


def document_frequencies(tokens: DataFrame, vocabulary: int, kind: str) -> np.ndarray:
    """In how many of all documents each id occurs; as many numbers as the vocabulary has, whatever the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(vocabulary, np.int32), np.zeros(vocabulary, np.int32)  # of one type, which adds faster
        for batch in batches:
            for ids in batch.column("ids"):
                ids = np.frombuffer(ids.as_py(), kind)
                seen[ids] = 1
                total += seen
                seen[ids] = 0
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found], pa.int64())], ["id", "docs"])

    totals = np.zeros(vocabulary, np.int64)
    for row in tokens.select("ids").mapInArrow(count, "id bigint, docs bigint").groupBy("id").agg(F.sum("docs").alias("docs")).collect():
        totals[row.id] = row.docs
    return totals


def bm25(weights: np.ndarray, counts: np.ndarray, length: np.ndarray | int, mean_length: float) -> np.ndarray:
    """What terms of these weights and counts add to the score of documents of this length."""
    return weights * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length / mean_length))


def content_keys(rows: list[bytes], kind: str, weights: np.ndarray, shared: np.ndarray, mean_length: float) -> list[bytes]:
    """Each document's ``KEY_TERMS`` weightiest terms that other documents have too, to be compared as bytes.

    Sorting by it brings documents with the same main term together, and a
    main term of very many documents is divided by the next ones.
    """
    ids = np.frombuffer(bytearray().join(rows), kind)
    lengths = np.array([len(row) for row in rows]) // ids.itemsize
    marks = np.cumsum(lengths) - 1  # every document's last id is its end mark, which is no term
    starts = marks + 1 - lengths
    for start, mark in zip(starts.tolist(), marks.tolist(), strict=True):
        ids[start:mark].sort(kind="stable")
    first = np.append(True, ids[1:] != ids[:-1])
    first[starts] = first[marks] = True
    first = np.flatnonzero(first)
    terms, counts = ids[first], np.diff(first, append=len(ids))
    common = shared[terms]
    common[np.searchsorted(first, marks)] = False
    owner = np.repeat(np.arange(len(rows)), np.diff(np.searchsorted(first, starts), append=len(first)))[common]
    terms = terms[common]
    order = -bm25(weights[terms], counts[common], lengths[owner], mean_length)
    terms, cuts = terms.astype(">u4"), np.searchsorted(owner, np.arange(len(rows) + 1)).tolist()
    return [terms[a:b][np.argsort(order[a:b], kind="stable")[:KEY_TERMS]].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def by_content(tokens: DataFrame, kind: str, weights: np.ndarray, shared: np.ndarray, mean_length: float) -> DataFrame:
    """All (doc_id, ids) in order of content, over partitions of about equal numbers of documents."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, KEYS_AT_ONCE):
                rows = batch.slice(at, KEYS_AT_ONCE)
                keys = content_keys(rows.column("ids").to_pylist(), kind, weights, shared, mean_length)
                yield rows.append_column("content", pa.array(keys, pa.binary()))

    order = ["content", "doc_id"]
    rows = tokens.select("doc_id", "ids").mapInArrow(keyed, "doc_id bigint, ids binary, content binary")
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids")


class ShardIndex:
    """BM25 over one shard's documents; weights use the frequencies and mean length of the whole corpus."""

    def __init__(self, docs: list[np.ndarray], weights: np.ndarray, mean_length: float):
        self.weights = weights
        counted = [term_counts(ids[:-1]) for ids in docs]  # without the end mark
        self.terms = [terms for terms, _ in counted]
        owner = np.repeat(np.arange(len(docs)), [len(t) for t in self.terms])
        terms = np.concatenate(self.terms)
        tf = np.concatenate([n for _, n in counted]).astype(np.float32)
        length = np.array([len(ids) for ids in docs], np.float32)[owner]
        score = bm25(weights[terms], tf, length, mean_length)
        order = np.argsort(terms, kind="stable")
        self.owner, self.score = owner[order].astype(np.int32), score[order].astype(np.float32)
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(terms, minlength=len(weights)))))

    def neighbours(self, doc: int, used: np.ndarray, query_terms: int) -> np.ndarray:
        """Unused documents that share one of the document's ``query_terms`` most telling terms, best first."""
        terms = self.terms[doc]
        if not len(terms):
            return np.empty(0, np.int64)
        if len(terms) > query_terms:
            terms = terms[np.argpartition(-self.weights[terms], query_terms)[:query_terms]]
        spans = [slice(self.starts[t], self.starts[t + 1]) for t in terms.astype(np.int64).tolist()]
        owner = np.concatenate([self.owner[s] for s in spans])
        free = ~used[owner]
        scores = np.bincount(owner[free], np.concatenate([self.score[s] for s in spans])[free])
        found = np.flatnonzero(scores)  # every term adds something
        return found[np.argsort(-scores[found], kind="stable")]


def pack_shard(docs: list[np.ndarray], index: ShardIndex, window: int, query_terms: int, offset: int = 0) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every id once; all sequences but the last are full.

    Sequence 0 already holds ``offset`` ids.
    """
    used, sequence, seed = np.zeros(len(docs), bool), 0, 0
    waiting: list[int] = []
    while True:
        leads = not waiting or not offset
        if waiting:
            doc = waiting.pop()
        else:
            while seed < len(docs) and used[seed]:
                seed += 1
            if seed == len(docs):
                return
            doc = seed
        used[doc] = True
        start = 0
        while start < len(docs[doc]):
            length = min(len(docs[doc]) - start, window - offset)
            yield doc, start, length, sequence, offset
            start, offset = start + length, offset + length
            if offset == window:
                sequence, offset, leads = sequence + 1, 0, True
        if not offset:
            waiting = []
        elif leads:  # the open sequence begins with this document, or nothing related was left for it
            waiting = index.neighbours(doc, used, query_terms)[::-1].tolist()


def pack(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end: int = 1, query_terms: int = 12) -> DataFrame:
    """Cut all documents into pieces and lay them into sequences of at most ``window`` ids.

    Returns per piece doc_id, start, length, ids_crc32 (over little-endian
    unsigned 32-bit ids), doc_tokens (the document's ids, ``end`` included),
    sequence_id and offset.  A null or empty text is the single id ``end``.
    Repeated rows are packed as often as they occur; an empty table gives no
    piece.  Columns other than doc_id and text are not read.

    A seed is matched by its ``query_terms`` rarest terms against its shard of
    the whole corpus in order of content.
    """
    tokenizer = word_tokenizer(tokenizer_path)
    kind, vocabulary = tokenizer.kind.str, tokenizer.vocabulary
    tokens = saved(encoded(docs, tokenizer_path, end), "token_ids")
    frequency = document_frequencies(tokens, vocabulary, kind)
    n, ids = tokens.agg(F.count("*"), F.sum(F.octet_length("ids"))).first()
    weights = np.log1p((n - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)
    mean_length = (ids or 0) / tokenizer.kind.itemsize / max(n, 1)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, filled = TaskContext.get().partitionId() << 33, 0
        for names, texts in _shards(batches, kind):
            pieces = list(pack_shard(texts, ShardIndex(texts, weights, mean_length), window, query_terms, filled))
            doc, start, length, number, offset = np.array(pieces, np.int64).T
            sums = [zlib.crc32(texts[d][s : s + k].astype("<u4")) for d, s, k, *_ in pieces]
            sizes = np.array([len(t) for t in texts])
            columns = [np.array(names, np.int64)[doc], start, length, np.array(sums, np.int64), sizes[doc], sequence + number, offset]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in PIECES.split(", ")])
            filled = int(offset[-1] + length[-1]) % window
            sequence += int(number[-1]) + (filled == 0)

    return by_content(tokens, kind, weights, frequency > 1, mean_length).mapInArrow(packed, PIECES)


def _shards(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Documents of a task in runs of bounded size."""
    names, texts, size = [], [], 0
    for batch in batches:
        for name, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
            names.append(name)
            texts.append(np.frombuffer(ids.as_py(), kind))
            size += len(texts[-1])
            if size >= SHARD_IDS or len(names) == SHARD_DOCS:
                yield names, texts
                names, texts, size = [], [], 0
    if names:
        yield names, texts
