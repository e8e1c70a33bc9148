"""Each stage of the corpus pipeline on stored and on odd documents."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.conftest import prose

COLUMNS = corpus_pipeline.COLUMNS
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def stored(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")


def rows(spark, texts):
    """Documents with these made-up texts, and columns whose names clash with those of the operators."""
    full = [(k, text, None, None, None, "x", 1) for k, text in texts]
    return spark.createDataFrame(full, "doc_id bigint, text string, lang string, source string, n_chars bigint, component_id string, predicted int")


@pytest.mark.parametrize("name", STAGES)
def test_empty_table(spark, small_dir, name):
    result = STAGES[name](spark, rows(spark, []), small_dir)
    assert result.count() == 0 and (name == "packing" or result.columns == COLUMNS)


def test_language_stage(spark, tables_dir):
    stored = spark.read.parquet(f"{tables_dir}/documents.parquet")
    docs = stored.select(*COLUMNS).unionByName(rows(spark, [(-1, None), (-2, ""), (-3, "12 34 !")]).select(*COLUMNS))
    kept = {r.doc_id for r in STAGES["language"](spark, docs, tables_dir).collect()}
    known = {r.doc_id for r in stored.where("text is not null and lang is not null").collect()}
    assert not kept & {-1, -2, -3} and len(kept & known) > 0.97 * len(known)


def test_quality_stage(spark, small_dir, stored):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    kept = {r.doc_id for r in STAGES["quality"](spark, stored, small_dir).collect()}
    right = [(doc in kept) == (label == 1) for doc, label in labels.items() if label is not None]
    assert sum(right) > 0.9 * len(right)


def test_near_duplicate_stage_leaves_one_of_each_group(spark, small_dir):
    texts = [(5, prose(1, 300)), (3, prose(1, 300) + " end"), (4, prose(2, 300)), (4, prose(2, 300)), (7, None), (8, ""), (9, prose(3, 50))]
    kept = STAGES["near_duplicates"](spark, rows(spark, texts), small_dir)
    assert kept.columns == COLUMNS and sorted(r.doc_id for r in kept.collect()) == [3, 4, 7, 9]


def test_decontamination_stage(spark, small_dir):
    item = next(r.text for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect() if r.text and len(r.text.split()) > 12)
    texts = [(1, f"Before. {item} After."), (2, prose(4, 100)), (2, prose(4, 100)), (3, None)]
    kept = STAGES["decontamination"](spark, rows(spark, texts), small_dir)
    assert kept.columns == COLUMNS and sorted(r.doc_id for r in kept.collect()) == [2, 2, 3]


def test_packing_stage_holds_every_document(spark, small_dir):
    texts = [(1, prose(1, 3000)), (2, None), (3, prose(2, 10)), (3, prose(2, 10))]
    pieces = STAGES["packing"](spark, rows(spark, texts), small_dir).collect()
    assert sorted(r.doc_id for r in pieces if r.start == 0) == [1, 2, 3, 3]
    assert sum(r.length for r in pieces) == sum(r.doc_tokens for r in pieces if r.start == 0)
