"""Fingerprints: order, insertion, deletion and likeness, and edits against plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from strataflow.llm import multiset_hash
from tests.llm.conftest import ODD_TEXTS, prose


def edited(rows):
    """Each text with its last third replaced by the beginning of the next one in descending id."""
    order = sorted(rows, key=lambda r: -r[0])
    out = {}
    for (doc, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        third = len(text) // 3
        out[doc] = (len(text), text[: len(text) - third] + following[:third])
    return out


@pytest.mark.parametrize("count", [0, 1, 2, 1700])
def test_edits_against_plain_python(documents, count):
    rows = (list(dict(ODD_TEXTS).items()) + [(7 * k, prose(k, k % 50)) for k in range(20, 1700)])[:count]
    got = {r.doc_id: (r.n_chars, r.edited_sha256) for r in multiset_hash.compare_edits(documents(rows)).collect()}
    assert got == {doc: (n, hashlib.sha256(text.encode()).hexdigest()) for doc, (n, text) in edited(rows).items()}


def vectors(spark, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    hashed = rows.select("i", multiset_hash.multiset_hash(multiset_hash.paragraphs(F.col("text"))).alias("v"))
    return {r.i: r.v for r in hashed.collect()}


def test_order_does_not_matter_but_repeats_do(spark):
    v = vectors(spark, "a\nb\nb", "b\na\nb", "a\nb", None, "")
    assert v[0] == v[1] != v[2] and v[3] == v[4]


def test_insertion_and_deletion(spark):
    v = vectors(spark, "a\nb\nb\nc", "a\nb")
    row = spark.createDataFrame([(v[0], v[1], ["b", "c"])], "whole array<bigint>, part array<bigint>, items array<string>")
    got = row.select(multiset_hash.inserted(F.col("part"), F.col("items")), multiset_hash.deleted(F.col("whole"), F.col("items"))).first()
    assert got[0] == v[0] and got[1] == v[1]


def test_likeness_follows_the_share_of_common_paragraphs(spark):
    lines = [prose(k, 8) for k in range(40)]
    pairs = [("\n".join(lines[:20]), "\n".join(lines[n : n + 20])) for n in (0, 2, 10, 20)]
    rows = spark.createDataFrame(pairs, "a string, b string")
    both = [multiset_hash.multiset_hash(multiset_hash.paragraphs(F.col(c))).alias(c) for c in ("a", "b")]
    got = [r[0] for r in rows.select(*both).select(multiset_hash.likeness(F.col("a"), F.col("b"))).collect()]
    assert got[0] == 1 and got[0] > got[1] > got[2] > got[3] >= 0 and abs(got[1] - 18 / 22) < 0.12


@pytest.mark.parametrize("lines", [300, 3000, 60_000])
def test_likeness_of_long_texts_with_an_edited_third(spark, lines):
    """Made-up lines, of which two thirds are common to both texts."""
    rows = spark.range(1).select(*[F.transform(F.sequence(F.lit(at), F.lit(at + lines - 1)), lambda k: k.cast("string")).alias(c) for c, at in (("a", 0), ("b", lines // 3), ("c", lines))])
    v = rows.select(*[multiset_hash.multiset_hash(F.col(c)).alias(c) for c in "abc"])
    near, far = v.select(multiset_hash.likeness(F.col("a"), F.col("b")), multiset_hash.likeness(F.col("a"), F.col("c"))).first()
    assert abs(near - 0.5) < 0.2 and far < 0.2


@pytest.mark.parametrize("words", [3, 12, 60, 400])
def test_one_paragraph_stays_like_its_edited_copy(documents, words):
    """Texts of a single line, in sentences of ten words, against others of the same kind."""
    def line(seed):
        made = prose(seed, words).replace("\n", " ").split(" ")
        return " ".join(word + "." if k % 10 == 9 else word for k, word in enumerate(made))

    rows = multiset_hash.compare_edits(documents([(k, line(k)) for k in range(8)])).collect()
    assert all(r.near_edited > max(r.near_next, 0.1) for r in rows)
