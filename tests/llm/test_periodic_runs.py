"""Runs against trying every start and period, and the collapsed text of odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from strataflow.llm import periodic_runs
from tests.llm.conftest import ODD_TEXTS, prose


def plain(words, least_words, repeats):
    """All runs by comparing words one period apart, shortest periods first."""
    runs = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                length = at - start
                shorter = any(s <= start and start + length <= s + n for s, n, _ in runs.values())
                if length >= max(least_words, repeats * period) and not shorter:
                    runs[start, period] = (start, length, period)
                start = at - period + 1
    return sorted(runs.values(), key=lambda r: (r[0], r[2]))


def numbered(texts):
    return np.array([w for t in texts for w in t], np.int64), np.cumsum([0, *map(len, texts)])


@pytest.mark.parametrize("seed", range(30))
@pytest.mark.parametrize("least", [(24, 3), (6, 3), (5, 2)])
def test_runs_against_trying_every_period(seed, least):
    """Made-up sequences over few words, with planted repeats of repeats."""
    draw = random.Random(seed)
    texts = []
    for _ in range(12):
        text = [draw.randrange(1 + seed % 4) for _ in range(draw.randrange(60))]
        for _ in range(3):
            unit = text[-draw.randrange(1, 12) :]
            text += (unit * draw.randrange(1, 6))[: draw.randrange(60)]
            text += [draw.randrange(3) for _ in range(draw.randrange(4))]
        texts.append(text)
    assert periodic_runs.find_runs(*numbered(texts), *least) == [plain(t, *least) for t in texts]


def test_long_runs():
    same, block = [7] * 50_000, list(range(1000)) * 40
    assert periodic_runs.find_runs(*numbered([same, [], block])) == [[(0, 50_000, 1)], [], [(0, 40_000, 1000)]]


def test_strongest_run():
    assert periodic_runs.strongest([(5, 30, 10), (9, 60, 20), (3, 31, 11)]) == (5, 30, 10)
    assert periodic_runs.strongest([]) is None


def test_rows_in_order_of_their_texts(documents):
    verse = "to be or not to be that is the question "
    rows = [*ODD_TEXTS, (20, "well: " + verse * 4 + "he said"), (21, "　no space here " * 30)]
    got = periodic_runs.periodic_runs(documents(rows)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for doc, text in ODD_TEXTS:
        assert (by_id[doc].runs, by_id[doc].strongest) == ([], None)
        assert by_id[doc].text == b" ".join((text or "").encode().split()).decode()
    assert [tuple(r) for r in by_id[20].runs] == [(1, 40, 10)] and by_id[20].text == "well: " + verse + "he said"
    assert tuple(by_id[21].strongest) == (0, 60, 2) and by_id[21].text == "　no space here"


def test_empty_table_and_common_passages(documents):
    assert periodic_runs.periodic_runs(documents([])).collect() == []
    passage = prose(5, 80)
    rows = periodic_runs.periodic_runs(documents([(k, f"{passage} {k} {passage}") for k in range(50)])).collect()
    assert all(r.runs == [] for r in rows)  # repeated once, but not again and again
