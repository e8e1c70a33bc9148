"""Small tables built by the tests; all texts here are made up."""

from __future__ import annotations

import pytest

WORDS = "river stone amber lantern quiet meadow copper drift harbor violet thunder maple silver ember willow canyon".split()


def prose(seed: int, words: int) -> str:
    """Made-up text without meaning, the same for the same seed."""
    value, out = seed * 2654435761 + 1, []
    for _ in range(words):
        value = (value * 6364136223846793005 + 1442695040888963407) % 2**64
        out.append(WORDS[(value >> 33) % len(WORDS)] + str((value >> 40) % 50))
    return " ".join(out)


@pytest.fixture
def documents(spark):
    """Make a documents table of (doc_id, text) rows, with the other columns and one whose name clashes with results."""

    def make(rows):
        full = [(i, text, None, None, None, "x") for i, text in rows]
        return spark.createDataFrame(full, "doc_id bigint, text string, lang string, source string, n_chars bigint, score string")

    return make


ODD_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, "one"),
    (6, "Straße naïve — 東京   \U0001f600 end"),
    (7, "\n\nA line.\n\n\nA line.\n  two  spaces   three\t\ttabs \r\n"),
    (8, "x" * 70_000),
    (9, prose(1, 30_000)),
    (9, prose(1, 30_000)),
    (10, "don't we'll 12,345.67 <b>&amp;</b> \x00\x1c\x85 control"),
]
