"""Benchmark passages against a scan of every text for every window."""

from __future__ import annotations

import hashlib
import re
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from strataflow.llm import jobs, phrase_index
from tests.llm.conftest import ODD_TEXTS, prose

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def scan(rows, items, width=10):
    out = {}
    for doc, text in rows:
        have, hit, names = words(text), set(), set()
        for name, item in items:
            item = words(item)
            for i in range(max(1, len(item) - width + 1) if item else 0):
                window = item[i : i + width]
                for at in range(len(have) - len(window) + 1):
                    if have[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names |= {str(name)} if name is not None else set()
        out[doc] = (len(have), len(hit), sorted(names))
    return out


def found(df):
    return {r.doc_id: (r.n_words, sum(e - b for b, e in zip(r.begins, r.ends)), r["items"]) for r in df.collect()}


ITEMS = [
    (1, prose(21, 30)), (2, prose(22, 10)), (2, prose(22, 10)), (11, "End, control!"), (4, ""), (5, None),
    (None, prose(23, 12)), (7, "same " * 14), (8, prose(21, 30)),
]
TEXTS = [
    (20, "Before: " + prose(21, 30).upper() + ". after"), (21, " ".join(prose(21, 30).split()[5:17])), (22, " ".join(prose(21, 30).split()[:9])),
    (23, prose(22, 10).replace(" ", ", ")), (24, prose(23, 12)), (25, "same " * 25), (26, "one end"), (27, "control"),
    (28, "the end control " + prose(22, 9)), (29, prose(22, 10).split()[9]),
]


def rows():
    return [r for r in ODD_TEXTS if r[0] != 9] + TEXTS


def test_same_as_a_scan(spark, documents):
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    want = scan(rows(), ITEMS)
    assert found(phrase_index.contamination(documents(rows()), benchmark)) == want
    assert want[22][1] == 0 and want[25][1] == 25 and want[10][2] == []


def test_several_passes_give_the_same(spark, documents):
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert found(phrase_index.contamination(documents(rows()), benchmark, block_bytes=150)) == scan(rows(), ITEMS)


def test_repeated_rows_stay_in_one_pass_or_several(spark, documents):
    """Three made-up rows under one doc_id, two of them equal."""
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    docs = documents([(1, TEXTS[0][1]), (1, TEXTS[0][1]), (1, "nothing"), (2, None)])
    results = [sorted((r.doc_id, r.n_words, r.begins, r["items"]) for r in phrase_index.contamination(docs, benchmark, block_bytes=b).collect()) for b in (150, 1 << 20)]
    assert results[0] == results[1] and [len(r[2]) for r in results[0]] == [0, 1, 1, 0]


def test_digest_of_item_ids(spark, documents, tmp_path):
    """The ids are sorted as strings: 10 before 9."""
    documents([(1, prose(21, 10) + " and " + prose(22, 10))]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(9, prose(21, 10)), (10, prose(22, 10))], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    row = jobs.benchmark_contamination(spark, str(tmp_path)).first()
    assert (row.n_items, row.items_sha256) == (2, hashlib.sha256(b"10,9").hexdigest())


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert found(phrase_index.contamination(documents(TEXTS), none)) == scan(TEXTS, [])
    assert phrase_index.contamination(documents([]), none).collect() == []


def test_near_matches_stay_in_their_document(documents):
    texts = [(1, "alpha x x beta"), (2, "beta x alpha"), (3, "alpha x x x x beta"), (4, "alpha"), (5, "beta")]
    got = phrase_index.search(phrase_index.build_index(documents(texts)), [("q", "alpha beta")], 10, near=3)
    assert {r.doc_id for r in got.collect() if r["items"]} == {1, 2}


def test_merged_spans():
    begins, ends = phrase_index.merge_spans(np.array([5, 0, 2, 9]), np.array([6, 4, 3, 12]))
    assert begins.tolist() == [0, 5, 9] and ends.tolist() == [4, 6, 12]
    assert len(phrase_index.cut_phrases([], 10).words) == 0
    assert phrase_index.lower_words(pa.array([], pa.string())).starts.tolist() == [0]


def test_index_is_stored_one_segment_at_a_time(spark):
    docs = spark.createDataFrame([(k, "word " * 500_000) for k in range(3)], "doc_id bigint, text string").coalesce(1)
    benchmark = spark.createDataFrame([("a", "word word")], "item_id string, text string")
    found = phrase_index.contamination(docs, benchmark)
    files = [pq.ParquetFile(urlparse(f).path) for f in found.inputFiles()]
    groups = [f.metadata.row_group(k).num_rows for f in files for k in range(f.num_row_groups)]
    assert groups == [1, 1, 1]
    assert [(r.n_words, r.begins, r.ends) for r in found.collect()] == [(500_000, [0], [500_000])] * 3
