"""Re-Pair: frequent neighbouring ids become one new id, again and again.

A compressed shard is a list of rules (new id -> two ids), the length of every
rule's expansion and the remaining sequence.  The lengths tell which symbols
hold a range of ids, so a range is decoded without the rest.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Pairs are counted in a table of this many cells.
CELLS = 1 << 20


class Grammar(NamedTuple):
    """Rule k writes symbol ``first_rule + k`` as ``rules[k]``; ``lengths`` are the expansions' numbers of ids."""

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray


def _cells(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * np.uint32(0x9E3779B1)) ^ (right * np.uint32(0x85EBCA6B))
    mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(0xC2B2AE35)) >> np.uint32(32 - CELLS.bit_length() + 1)


def compress(ids: np.ndarray, vocabulary: int, symbols: int | None = None, rounds: int = 4, least: int = 16) -> Grammar:
    """Replace pairs that occur ``least`` times or more, the most frequent first, over up to ``rounds`` passes.

    New ids start at ``vocabulary`` and stay below ``symbols``, by default
    65536 where the vocabulary leaves room for rules below it, so that a symbol takes two bytes.  Every pass
    takes many pairs at once; where two of them overlap, the left one is replaced.
    """
    symbols = symbols or (1 << 16 if vocabulary + 4096 < 1 << 16 else vocabulary + (1 << 16))
    sequence, rules = ids.astype(np.uint32), np.empty((0, 2), np.uint32)
    lengths = np.empty(0, np.int64)
    for left_rounds in range(rounds, 0, -1):
        room = (symbols - vocabulary - len(rules)) // left_rounds
        if len(sequence) < 2 * least or room < 1:
            break
        cells = _cells(sequence[:-1], sequence[1:])
        counts = np.bincount(cells, minlength=CELLS)
        frequent = np.flatnonzero(counts >= least)
        if not len(frequent):
            break
        frequent = frequent[np.argsort(-counts[frequent], kind="stable")[:room]]
        number = np.full(CELLS, -1, np.int32)
        number[frequent] = np.arange(len(frequent))
        found = number[cells]
        at = np.flatnonzero(found >= 0)
        some = np.empty(len(frequent), np.int64)
        some[found[at]] = at  # one place of each cell gives the pair that stands for it
        pairs = np.stack([sequence[some], sequence[some + 1]], axis=1)
        own = pairs[found[at]]
        at = at[(sequence[at] == own[:, 0]) & (sequence[at + 1] == own[:, 1])]
        starts = np.ones(len(at), bool)
        starts[1:] = np.diff(at) != 1
        run = np.flatnonzero(starts)[np.cumsum(starts) - 1]
        at = at[(np.arange(len(at)) - run) % 2 == 0]
        sequence = sequence.copy()
        sequence[at] = vocabulary + len(rules) + found[at]
        keep = np.ones(len(sequence), bool)
        keep[at + 1] = False
        sequence = sequence[keep]
        lengths = np.append(lengths, _lengths(pairs, vocabulary, lengths).sum(axis=1))
        rules = np.concatenate([rules, pairs])
    kind = np.uint16 if symbols <= 1 << 16 else np.uint32
    return Grammar(vocabulary, rules.astype(kind), lengths, sequence.astype(kind))


def _lengths(symbols: np.ndarray, first_rule: int, lengths: np.ndarray) -> np.ndarray:
    return np.append(lengths, 1)[np.where(symbols < first_rule, len(lengths), symbols.astype(np.int64) - first_rule)]


def decode(grammar: Grammar, begin: int = 0, end: int | None = None) -> np.ndarray:
    """The ids [begin, end) of the shard; only the symbols that cover them are expanded."""
    sizes = _lengths(grammar.sequence, grammar.first_rule, grammar.lengths)
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    end = total if end is None else min(end, total)
    if begin >= end:
        return np.empty(0, np.uint32)
    first, last = np.searchsorted(ends, begin, side="right"), np.searchsorted(ends, end - 1, side="right")
    skipped = begin - int(ends[first] - sizes[first])
    part = grammar.sequence[first : last + 1].astype(np.uint32)
    while len(rules := np.flatnonzero(part >= grammar.first_rule)):
        pairs = grammar.rules[part[rules] - grammar.first_rule]
        at = np.arange(len(part))
        shift = np.zeros(len(part), np.int64)
        shift[rules[rules + 1 < len(part)] + 1] = 1
        at += np.cumsum(shift)
        wider = np.empty(len(part) + len(rules), np.uint32)
        wider[at] = part
        wider[at[rules]], wider[at[rules] + 1] = pairs[:, 0], pairs[:, 1]
        part = wider
    return part[skipped : skipped + end - begin]
