"""Near duplicates against all pairs of fingerprints, and the pruning against its promise."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from strataflow.llm import simhash
from strataflow.llm.components import connected_components
from tests.llm.conftest import ODD_TEXTS, prose


def plain_fingerprint(text, length=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + length]) for i in range(max(1, len(words) - length + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance=3):
    """Smallest reachable id by trying all pairs; prints are (id, number)."""
    root = {i: i for i, _ in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (a, x), (b, y) in combinations(prints, 2):
        if bin(x ^ y).count("1") <= distance:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in root}


def test_odd_texts_and_near_copies(spark, documents):
    base = prose(7, 900).split()
    copies = [(100 + k, " ".join(base[:k] + ["changed"] + base[k:])) for k in range(12)]
    rows = ODD_TEXTS + copies + [(50, " ".join(base)), (51, " ".join(base).upper())]
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(documents(rows)).collect()}
    assert {i: plain_fingerprint(t) for i, t in rows} == {i: f for i, (f, _) in got.items()}
    assert plain_components([(i, f) for i, (f, _) in got.items()]) == {i: c for i, (_, c) in got.items()}
    assert got[3] == (0, 1) and got[51][1] == 50 and got[105][1] == 50


def test_repeated_rows_stay(documents):
    assert simhash.near_duplicates(documents(ODD_TEXTS)).count() == len(ODD_TEXTS)


def test_empty_table(documents):
    assert simhash.near_duplicates(documents([])).collect() == []


@pytest.mark.parametrize(("distance", "segments"), [(3, 8), (1, 8), (5, 16), (2, 4)])
def test_every_near_pair_meets_under_a_key(distance, segments):
    draw = random.Random(distance)
    masks, width = simhash.chain_masks(distance, segments), 64 // segments
    for _ in range(3000):
        difference = sum(1 << bit for bit in draw.sample(range(64), distance))
        turned = [(difference >> width * s | difference << 64 - width * s) & (1 << 64) - 1 for s in range(segments)]
        assert any(not t & m for t in turned for m in masks)


def test_links_of_crowded_keys(spark):
    """One crowded region of fingerprints, cut into chunks, gives the same groups as all pairs."""
    draw = random.Random(5)
    centres = [draw.getrandbits(63) for _ in range(3)]
    values = {c ^ sum(1 << b for b in draw.sample(range(63), draw.randint(0, 4))) for c in centres for _ in range(150)}
    prints = spark.createDataFrame([(v,) for v in values], "print bigint")
    links = simhash.near_links(prints, 3, chunk=16)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    want = plain_components([(v, v) for v in values])
    assert {v: roots.get(v, v) for v in values} == want


def test_links_of_a_group_form_a_forest():
    prints = np.array([1 << k for k in range(40)] + [0], np.uint64)
    links = simhash.links_of_groups(np.zeros(41, int), prints, np.zeros(41, int), 3, 8)
    assert len(links) <= 40


def test_components_of_a_long_path(spark):
    path = spark.range(500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in connected_components(path).collect()} == {(i, 0) for i in range(501)}
