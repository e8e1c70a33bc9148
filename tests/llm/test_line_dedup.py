"""Repeated lines against a plain loop over all documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strataflow.llm import line_dedup
from tests.llm.conftest import ODD_TEXTS, prose


def expected(rows):
    """Each row's text without the lines that a smaller doc_id holds (null is the largest id)."""

    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line).strip(" \t\n\v\f\r")

    def order(doc):
        return (doc is None, doc or 0)

    first = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), order(doc)), order(doc))
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == order(doc)]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def deduplicated(docs):
    return sorted((tuple(r) for r in line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs)).collect()), key=repr)


COMMON_LINE = "  Licensed under THE terms of this made-up licence. "
CASES = {
    "none": [],
    "one": [(1, "same line here\nsame line here")],
    "odd": [*ODD_TEXTS, (None, "A line of no document\nshared by two ids"), (None, None), (11, "shared by two ids\t"), (11, "ÄRGER SHARED  by two\nshared by two ids")],
    "case outside ASCII": [(1, "ÄRGERLICHE ZEILE"), (2, "ärgerliche zeile"), (3, "ÄRGERLICHE zeile")],
    "positions": [(1, "\n".join(prose(k, 3) for k in range(400))), (2, "\n".join(prose(k, 3) for k in (*range(900, 1100), 3, 3, *range(1100, 1300), 399)))],
    "common": [(k * 7 % 3001, "\n".join([COMMON_LINE.upper() if k % 2 else COMMON_LINE, prose(k % 900, 4), "short"])) for k in range(3000)],
}


@pytest.mark.parametrize("case", CASES)
def test_against_a_plain_loop(documents, case):
    assert deduplicated(documents(CASES[case])) == expected(CASES[case])


def test_only_words_that_lose_a_line_are_stored(documents):
    rows = [(1, "a line that recurs"), (2, "\n".join(["short"] * 1000 + ["a line that recurs"]))]
    keep = line_dedup.keep_bitmaps(documents(rows)).first().keep
    assert [tuple(e) for e in keep] == [(1000 // 64, ~(1 << 1000 % 64))]


def test_one_shuffle_brings_equal_lines_together(documents):
    lines = line_dedup.line_hashes(documents(CASES["common"]), 10)
    plan = line_dedup.later_occurrences(lines).where(F.col("line") >= 0)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning") == 1 and "Python" not in plan
