"""Codebooks and codes against plain Lloyd rounds that compare every part with every entry."""

from __future__ import annotations

import math
import random

import pytest

from strataflow.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, error double"


def table(spark, rows):
    """Rows of (vec_id, vector, label), with two more columns whose names clash with results."""
    return spark.createDataFrame([(*r, "x", 0.5) for r in rows], SCHEMA)


def plain(rows, parts, entries, rounds, scale):
    """(codes and errors by vec_id, codebooks) with whole scans in Python integers."""
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    width = len(kept[0][1]) // parts
    cut = [[[math.floor(scale * x) for x in v[p * width : (p + 1) * width]] for p in range(parts)] for _, v, _ in kept]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cut:
                groups.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for k, own in groups.items():
                book[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    return sorted((r[0], [k for _, k in f], sum(d for d, _ in f)) for r, f in zip(kept, found, strict=True)), books


def check(spark, rows, **sizes):
    sizes = {"parts": 2, "entries": 5, "rounds": 4, "scale": 8} | sizes
    got = vector_codes.encode(table(spark, rows), **sizes)
    codes, books = plain(rows, **sizes)
    assert sorted((r.vec_id, r.code, r.error) for r in got.codes.collect()) == codes
    assert got.codebooks.tolist() == books


@pytest.mark.parametrize("seed", range(3))
def test_against_whole_scans(spark, seed):
    """A coarse scale makes ties between entries frequent."""
    draw = random.Random(seed)
    check(spark, [(k, [draw.gauss(0, 1) for _ in range(6)], k % 3) for k in range(400)], scale=(2, 8, 4096)[seed])


def test_odd_rows(spark):
    rows = [(k, [k * 0.25, -k * 0.5, 0.0, 1.0], None if k % 2 else 1) for k in range(3, 40)]
    rows += [(0, None, 1), (1, [1.0, None, 0.0, 0.0], 1), (2, [1.0, math.nan, 0.0, 0.0], None), (41, [math.inf, 0.0, 0.0, 0.0], 2)]
    rows += [(50, [0.0, 0.0, 0.0, 0.0], 7)] * 30
    check(spark, rows)
    check(spark, rows[:3])  # fewer vectors than entries


def test_empty_table(spark):
    got = vector_codes.encode(table(spark, [(1, None, 1)]))
    assert got.codes.count() == 0 and vector_codes.with_label_error(got.codes).columns == ["vec_id", "label", "code", "error", "label_error"]


def test_vectors_of_different_lengths_are_an_error(spark):
    with pytest.raises(Exception, match="vectors of 8 components expected"):
        vector_codes.encode(table(spark, [(1, [0.0] * 8, 1), (2, [0.0] * 16, 1)]))


def test_errors_are_summed_by_label_with_nulls_together(spark):
    rows = spark.createDataFrame([(1, None, 2), (2, None, 3), (3, 1, 4), (4, 1, 5), (5, 2, 6)], "vec_id bigint, label int, error bigint")
    assert {r.vec_id: r.label_error for r in vector_codes.with_label_error(rows).collect()} == {1: 5, 2: 5, 3: 9, 4: 9, 5: 6}
