"""Splitting columns of text into words with whole-column byte operations."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A byte table that lower-cases A-Z and leaves every other byte, so UTF-8 stays valid.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes that belong to words of lower-cased text: digits, a-z and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = ALPHANUMERIC[ord("a") : ord("z") + 1] = ALPHANUMERIC[128:] = True


class Words(NamedTuple):
    """Words of several texts in a row; text i has ``words[starts[i]:starts[i + 1]]``."""

    words: pa.Array
    starts: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and where each text starts (nulls are empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def lower_words(texts: pa.Array) -> Words:
    """Lower-case A-Z and take the runs of digits, letters and non-ASCII characters."""
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    inside = ALPHANUMERIC[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    first[edges] = inside[edges]  # a word ends with its text
    last[edges - 1] = inside[edges - 1]
    begins = np.flatnonzero(first)
    offsets = np.zeros(len(begins) + 1, np.int64)
    np.cumsum(np.flatnonzero(last) + 1 - begins, out=offsets[1:])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]
    words = pa.Array.from_buffers(pa.large_binary(), len(begins), buffers)
    return Words(words, np.searchsorted(begins, bounds))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int):
    """Cut a record batch into runs of rows whose ``column`` holds about ``most_bytes`` at most (one row at least)."""
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most_bytes, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
