"""Benchmark passages found in training texts, with a distributed positional inverted index.

The index is a table of segments.  A segment holds, for a run of documents,
every word with the sorted positions at which it stands (its postings).  A
phrase is found by taking the postings of its rarest word and keeping the
places where each other word, from rare to common, has a posting at the right
offset.  Segments are searched independently, so no word's postings are ever
brought together over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.llm.storage import saved
from strataflow.llm.words import lower_words, slices

SEGMENT_BYTES = 2 << 20

#: Phrases sent to the tasks at once, in bytes of text; more of them are searched in further passes.
#: A task holds each phrase as ten numbers, so a block takes some tens of times its size there.
BLOCK_BYTES = 1 << 20

#: Places that one segment checks at once.
PLACES = 1 << 20

SEGMENTS = "segment bigint, doc_ids binary, doc_starts binary, terms array<binary>, term_starts binary, positions binary"
MATCHES = "segment bigint, place bigint, doc_id bigint, n_words bigint, begins array<bigint>, ends array<bigint>, items array<string>"


def build_index(docs: DataFrame) -> DataFrame:
    """One row per segment, with the postings of all words of ``docs`` (doc_id, text).

    A document lies in one segment; null and empty texts have no words but
    stay listed.  ``segment`` numbers the rows.  The arrays are little-endian: doc_ids int64, doc_starts
    int64 (a word number, one more than documents), term_starts int64 and positions uint32.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, "text", SEGMENT_BYTES):
                words, starts = lower_words(part.column("text"))
                coded = words.dictionary_encode()
                codes = coded.indices.to_numpy(zero_copy_only=False)
                order = np.argsort(codes, kind="stable").astype(np.uint32)
                term_starts = np.zeros(len(coded.dictionary) + 1, np.int64)
                np.cumsum(np.bincount(codes, minlength=len(coded.dictionary)), out=term_starts[1:])
                ids = part.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
                row = [ids.tobytes(), starts.astype(np.int64).tobytes(), coded.dictionary, term_starts.tobytes(), order.tobytes()]
                terms = pa.ListArray.from_arrays(pa.array([0, len(row[2])], pa.int32()), row[2].cast(pa.binary()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([row[0]]), pa.array([row[1]]), terms, pa.array([row[3]]), pa.array([row[4]])],
                    ["segment", "doc_ids", "doc_starts", "terms", "term_starts", "positions"],
                )
                number += 1

    return docs.select("doc_id", "text").mapInArrow(segments, SEGMENTS)


class Segment(NamedTuple):
    """A segment's arrays; ``keys`` holds term * size + position, ascending, for all postings."""

    number: int
    doc_ids: np.ndarray
    doc_starts: np.ndarray
    terms: pa.Array
    term_starts: np.ndarray
    positions: np.ndarray
    keys: np.ndarray

    @property
    def size(self) -> int:
        return len(self.positions)


def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids, doc_starts, term_starts = (
                np.frombuffer(batch.column(c)[i].as_py(), np.int64) for c in ("doc_ids", "doc_starts", "term_starts")
            )
            positions = np.frombuffer(batch.column("positions")[i].as_py(), np.uint32)
            terms = np.repeat(np.arange(len(term_starts) - 1), np.diff(term_starts))
            yield Segment(batch.column("segment")[i].as_py(), ids, doc_starts, batch.column("terms")[i].values, term_starts, positions, terms * len(positions) + positions)


class Phrases(NamedTuple):
    """Phrases of up to ``width`` words as numbers into ``vocabulary``; -1 fills shorter rows."""

    vocabulary: pa.Array
    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


def cut_phrases(items: list[tuple[str | None, str | None]], width: int) -> Phrases:
    """Every run of ``width`` words of each (name, text); a shorter text, unless empty, is one phrase."""
    words, starts = lower_words(pa.array([text for _, text in items], pa.string()))
    coded = words.dictionary_encode()
    codes = np.append(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.full(width, -1))
    rows, lengths, owners = [], [], []
    for i, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)):
        if a < b:
            begins = np.arange(a, max(a, b - width) + 1)
            row = codes[begins[:, None] + np.arange(width)]
            row[:, b - a :] = -1
            rows.append(row)
            lengths.append(np.full(len(row), min(width, b - a)))
            owners.append(np.full(len(row), i))
    if not rows:
        return Phrases(coded.dictionary, np.empty((0, width), np.int64), np.empty(0, np.int64), np.empty(0, np.int64))
    return Phrases(coded.dictionary, np.concatenate(rows), np.concatenate(lengths), np.concatenate(owners))


def _known(segment: Segment, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases whose words all occur in the segment: their numbers, and each one's words and offsets from rare to common."""
    found = pc.index_in(phrases.vocabulary.cast(pa.binary()), value_set=segment.terms)
    found = np.append(pc.fill_null(found, -1).to_numpy(zero_copy_only=False).astype(np.int64), -2)
    terms = found[phrases.words]  # -1: not in the segment, -2: past the phrase's end
    live = np.flatnonzero((terms != -1).all(axis=1))
    terms = terms[live]
    counts = np.where(terms < 0, np.iinfo(np.int64).max, np.diff(segment.term_starts, append=0)[terms])
    order = np.argsort(counts, axis=1, kind="stable")
    return live, np.take_along_axis(terms, order, axis=1), order


def _rarest(segment: Segment, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every posting of each phrase's rarest word, as (row, position), in runs of bounded size."""
    first, last = segment.term_starts[terms[:, 0]], segment.term_starts[terms[:, 0] + 1]
    ends = np.cumsum(last - first)
    total, at = int(ends[-1]) if len(ends) else 0, 0
    while at < total:
        numbers = np.arange(at, min(total, at + PLACES))
        row = np.searchsorted(ends, numbers, side="right")
        yield row, segment.positions[last[row] - (ends[row] - numbers)].astype(np.int64)
        at += PLACES


def find_phrases(segment: Segment, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """All exact occurrences, as (phrase, first word's position)."""
    live, terms, offsets = _known(segment, phrases)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for row, position in _rarest(segment, terms):
        begin = position - offsets[row, 0]
        length = phrases.lengths[live[row]]
        home = np.searchsorted(segment.doc_starts, position, side="right")
        keep = (begin >= segment.doc_starts[home - 1]) & (begin + length <= segment.doc_starts[home])
        row, begin = row[keep], begin[keep]
        for k in range(1, terms.shape[1]):
            if not len(row):
                break
            term = terms[row, k]
            key = term * segment.size + begin + offsets[row, k]
            at = np.minimum(np.searchsorted(segment.keys, key), segment.size - 1)
            keep = (term < 0) | (segment.keys[at] == key)
            row, begin = row[keep], begin[keep]
        found.append((live[row], begin))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def find_near(segment: Segment, phrases: Phrases, within: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of each phrase's rarest word with every other word of the phrase at most ``within`` words away, in one document."""
    live, terms, _ = _known(segment, phrases)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for row, position in _rarest(segment, terms):
        for k in range(1, terms.shape[1]):
            if not len(row):
                break
            term, home = terms[row, k], np.searchsorted(segment.doc_starts, position, side="right")
            low = np.maximum(segment.doc_starts[home - 1], position - within)
            high = np.minimum(segment.doc_starts[home] - 1, position + within)
            at = np.minimum(np.searchsorted(segment.keys, term * segment.size + low), segment.size - 1)
            next_key = segment.keys[at]
            keep = (term < 0) | ((next_key >= term * segment.size + low) & (next_key <= term * segment.size + high))
            row, position = row[keep], position[keep]
        found.append((live[row], position))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def merge_spans(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join overlapping and touching spans."""
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    new = np.ones(len(begins), bool)
    new[1:] = begins[1:] > ends[:-1]
    return begins[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)] if len(ends) else ends


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark's items in blocks of about ``block_bytes``, whatever its size."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = -(-size // block_bytes)
    for block in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]


def search(index: DataFrame, items: list[tuple[str | None, str | None]], window: int, near: int | None = None) -> DataFrame:
    """Per document of the index, found at its segment and place: its words, the merged spans hit by any window of the items, and the items' names.

    ``near`` asks for proximity matches instead: every word of a window at most
    so many words from its rarest one, which is the span reported.
    """
    phrases = cut_phrases(items, window)
    names = [name for name, _ in items]

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in read_segments(batches):
            if near is None:
                phrase, begin = find_phrases(segment, phrases)
                end = begin + phrases.lengths[phrase]
            else:
                phrase, begin = find_near(segment, phrases, near)
                end = begin + 1
            doc = np.searchsorted(segment.doc_starts, begin, side="right") - 1
            order = np.argsort(doc, kind="stable")
            cuts = np.searchsorted(doc[order], np.arange(len(segment.doc_ids) + 1))
            spans = []
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                own = order[a:b]
                first, last = merge_spans(begin[own] - segment.doc_starts[i], end[own] - segment.doc_starts[i])
                hit = {names[k] for k in np.unique(phrases.items[phrase[own]])} - {None} if a < b else ()
                spans.append((first.tolist(), last.tolist(), sorted(hit)))
            columns = [pa.array(c, t) for c, t in zip(zip(*spans, strict=True), LISTS, strict=True)] if spans else []
            if columns:
                places = np.arange(len(segment.doc_ids))
                head = [np.full(len(places), segment.number), places, segment.doc_ids, np.diff(segment.doc_starts)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, head), *columns], ["segment", "place", "doc_id", "n_words", "begins", "ends", "items"])

    return index.mapInArrow(matches, MATCHES)


LISTS = (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.string()))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return (doc_id, n_words, begins, ends, items) for every document: which of its words a benchmark window covers.

    Words are runs of digits, letters and non-ASCII characters, A-Z
    lower-cased.  A window is ``window`` consecutive words of an item; a
    shorter item is one window, an item without words has none.  Spans are
    word numbers [begin, end), merged.  Null texts have no words.  An item
    with a null id marks words but has no name to report; repeated items count
    once.  Without benchmark items nothing is hit.  Repeated rows and doc_ids
    stay, each with its own result.
    """
    index = saved(build_index(docs), "phrase_index", rows_at_once=1)
    passes = [search(index, items, window) for items in _blocks(benchmark, block_bytes)] or [search(index, [], window)]
    if len(passes) == 1:
        return passes[0].drop("segment", "place")
    found = passes[0]
    for more in passes[1:]:
        found = found.union(more)

    @F.arrow_udf("struct<begins: array<bigint>, ends: array<bigint>>")
    def merged(begins: pa.Array, ends: pa.Array) -> pa.Array:
        joined = [merge_spans(np.array(b, np.int64), np.array(e, np.int64)) for b, e in zip(begins.to_pylist(), ends.to_pylist(), strict=True)]
        parts = [pa.array([j[k].tolist() for j in joined], LISTS[0]) for k in (0, 1)]
        return pa.StructArray.from_arrays(parts, ["begins", "ends"])

    lists = [F.flatten(F.collect_list(c)).alias(c) for c in ("begins", "ends", "items")]
    found = found.groupBy("segment", "place", "doc_id").agg(F.max("n_words").alias("n_words"), *lists)
    found = found.withColumn("spans", merged("begins", "ends"))
    return found.select("doc_id", "n_words", "spans.*", F.array_sort(F.array_distinct("items")).alias("items"))
