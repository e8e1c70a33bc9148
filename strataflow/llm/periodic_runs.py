"""Passages that repeat themselves word for word, found in each text by uniting equal suffixes.

The suffixes of a text are sorted, and neighbours are united in classes by
decreasing length of what they share.  A class holds its positions in order.
When two positions first become neighbours in a class, and their distance is no
more than what they share, the passage between them repeats: such a pair is the
seed of a run, and its distance the run's smallest period.  Texts in which no
stretch of words occurs twice, by far the most, are never sorted.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strataflow.llm.words import slices

#: A run has at least so many words and holds its period so many times.
LEAST_WORDS, LEAST_REPEATS = 24, 3

TEXTS_AT_ONCE = 4 << 20
RUN = "struct<start: bigint, length: bigint, period: bigint>"
RESULT = f"doc_id bigint, runs array<{RUN}>, strongest {RUN}, text string"


def least_shared(words: int, repeats: int) -> int:
    """What the first two periods' positions of a run share at least: all of it but one period."""
    return words - words // repeats


def with_recurring_stretch(words: np.ndarray, text: np.ndarray, stretch: int) -> np.ndarray:
    """Numbers of the texts in which some ``stretch`` words, or a few less, occur twice; rarely some others.

    ``words`` are the numbers of all texts' words in a row, ``text`` the text of each.
    """
    mixed, span = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    while 2 * span <= stretch:
        mixed = mixed[:-span] * np.uint64(0xD6E8FEB86659FD93) + (mixed[span:] ^ (mixed[span:] >> np.uint64(29)))
        span *= 2
    texts = text[: len(mixed)]
    inside = texts == text[span - 1 :][: len(mixed)]
    bits = int(text[-1]).bit_length() if len(text) else 0
    mask = np.uint64((1 << bits) - 1)
    keys = np.sort((mixed[inside] & ~mask) | texts[inside].astype(np.uint64))
    return np.unique(keys[1:][keys[1:] == keys[:-1]] & mask).astype(np.int64)


def suffix_ranks(words: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, 8 ... words, until all differ.

    ``ends`` has for every word the end of its text; words of different texts must differ.
    Only suffixes that are still equal to another are sorted again.  Each array has a last number that equals no rank.
    """
    n = len(words)
    rank, equal, following, levels = np.full(n + 1, -1), np.arange(n), words, []
    rank[:n] = 0
    while len(equal):
        order = np.lexsort((following, rank[equal]))
        equal, following = equal[order], following[order]
        before, at = rank[equal], np.arange(len(equal))
        opens = np.append(True, before[1:] != before[:-1])
        differs = opens | np.append(True, following[1:] != following[:-1])
        rank[equal] = before + np.maximum.accumulate(np.where(differs, at, 0)) - np.maximum.accumulate(np.where(opens, at, 0))
        levels.append(rank.copy())
        equal = equal[~(differs & np.append(differs[1:], True))]
        ahead = equal + (1 << len(levels) - 1)
        following = np.where(ahead < ends[equal], rank[np.minimum(ahead, n)], -1)
    return levels


def shared_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words each pair of suffixes has in common from the start."""
    shared, n = np.zeros(len(a), np.int64), len(levels[0]) - 1
    for k in reversed(range(len(levels))):
        shared += (levels[k][np.minimum(a + shared, n)] == levels[k][np.minimum(b + shared, n)]).astype(np.int64) << k
    return shared


def seeds(pairs: Iterator[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Unite positions by (a, b, shared) in decreasing ``shared`` and yield (i, j, shared) for those that become neighbours.

    The smaller class is merged into the larger, so a position moves a logarithmic number of times.
    """
    classes: dict[int, list[int]] = {}
    for a, b, shared in pairs:
        small, large = classes.setdefault(a, [a]), classes.setdefault(b, [b])
        if len(small) > len(large):
            small, large = large, small
        last = len(small) - 1
        for k, position in enumerate(small):
            at = bisect(large, position)
            if at and (k == 0 or small[k - 1] < large[at - 1]):
                yield large[at - 1], position, shared
            if at < len(large) and (k == last or small[k + 1] > large[at]):
                yield position, large[at], shared
        for position in small:
            insort(large, position)
            classes[position] = large


def find_runs(words: np.ndarray, starts: np.ndarray, least_words: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of several texts in order; text i has ``words[starts[i]:starts[i + 1]]``, as numbers."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in starts[1:]]
    least = least_shared(least_words, repeats)
    text = np.repeat(np.arange(len(runs)), np.diff(starts))
    chosen = np.flatnonzero(np.isin(text, with_recurring_stretch(words, text, least)))
    if not len(chosen):
        return runs
    text = text[chosen]
    own = text * (int(words.max()) + 1) + words[chosen]
    ends = np.searchsorted(text, text, side="right")
    levels = suffix_ranks(own, ends)
    order = np.empty(len(own), np.int64)
    order[levels[-1][:-1]] = np.arange(len(own))
    a, b = order[:-1], order[1:]
    shared = shared_words(levels, a, b)
    enough = np.flatnonzero(shared >= least)
    enough = enough[np.argsort(-shared[enough], kind="stable")]
    begins = np.searchsorted(text, text)
    for i, j, common in seeds(zip(a[enough].tolist(), b[enough].tolist(), shared[enough].tolist(), strict=True)):
        period, length = j - i, common + j - i
        if length >= max(least_words, repeats * period):
            begin = int(begins[i])
            if i == begin or own[i - 1] != own[j - 1]:  # else the run began earlier and has a seed there
                runs[text[i]].append((i - begin, length, period))
    return [sorted(found, key=lambda run: (run[0], run[2])) for found in runs]


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run that holds its period most often; of equal ones the first, then that of the shortest period."""
    return min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without what a run repeats after its first period."""
    if runs:
        stays = np.ones(len(words), bool)
        for start, length, period in runs:
            stays[start + period : start + length] = False
        words = [words[k] for k in np.flatnonzero(stays)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, strongest, text) of every row: its self-repeating passages, and the text with each reduced to one period.

    Words are divided by ASCII white space.  A run is a stretch of at least 24
    words with a smallest period of at most a third of its length, as long as
    the period holds; ``runs`` are in order of start and period, ``strongest``
    holds its period most often (null without runs).  The text's words are
    joined by single spaces.  Null, empty and blank texts have no runs and an
    empty text; repeated rows stay, each with the same result; an empty table
    gives an empty result.  Columns other than doc_id and text are not read.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = None
        for batch in batches:
            for rows in slices(batch, "text", TEXTS_AT_ONCE):
                texts = [(text or "").encode().split() for text in rows.column("text").to_pylist()]
                starts = np.cumsum([0, *map(len, texts)])
                words = pa.array([word for text in texts for word in text], pa.binary())
                runs = find_runs(words.dictionary_encode().indices.to_numpy(), starts)
                results = [
                    {"runs": [_run(r) for r in own], "strongest": _run(strongest(own)), "text": collapsed(text, own).decode()}
                    for text, own in zip(texts, runs, strict=True)
                ]
                kinds = kinds or pa.struct([("runs", pa.list_(RUN_KIND)), ("strongest", RUN_KIND), ("text", pa.string())])
                columns = pa.array(results, kinds).flatten()
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), *columns], ["doc_id", "runs", "strongest", "text"])

    return docs.select("doc_id", "text").mapInArrow(find, RESULT)


RUN_KIND = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _run(run: tuple[int, int, int] | None) -> dict[str, int] | None:
    return run and dict(zip(("start", "length", "period"), run, strict=True))
