"""Held-out accuracy of the classifiers on stored documents, and their answers for odd texts."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from strataflow.llm import jobs, language_id, quality
from strataflow.llm.samples import class_sample, held_out
from tests.llm.conftest import ODD_TEXTS


def test_language_of_held_out_documents(spark, tables_dir):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang").collect()}
    got = jobs.document_languages(spark, tables_dir).collect()
    assert len(got) == len(truth) and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    judged = [(r.lang_pred == truth[r.doc_id], r.score) for r in got if r.held_out and truth[r.doc_id]]
    assert np.mean([right for right, _ in judged]) > 0.97
    assert abs(np.mean([score for _, score in judged]) - np.mean([right for right, _ in judged])) < 0.05


@pytest.mark.parametrize("left_out", ["de", "en", "es", "fr"])
def test_documents_in_a_language_not_learnt_are_rejected(spark, tables_dir, left_out):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").where("lang is not null and text is not null")
    found = language_id.identify(docs, language_id.fit(docs.where(F.col("lang") != left_out))).where(held_out())
    accepted = {r.known: r.share for r in found.groupBy((F.col("lang") != left_out).alias("known")).agg(F.avg(F.col("accepted").cast("int")).alias("share")).collect()}
    assert accepted[False] < 0.05 and accepted[True] > 0.97


def test_quality_of_held_out_documents(spark, tables_dir):
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables_dir}/labels.parquet").collect()}
    got = [r for r in jobs.document_quality(spark, tables_dir).collect() if r.held_out and r.doc_id in truth]
    assert np.mean([r.predicted == truth[r.doc_id] for r in got]) > 0.95


def test_odd_texts(documents):
    texts = [("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 10
    model = language_id.train([e for k, (text, lang) in enumerate(texts) for e in language_id.examples(text, lang, k)])
    rows = language_id.identify(documents(ODD_TEXTS), model).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows)
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {1, 2, 3} and not any(r.accepted for r in rows if r.doc_id < 4)
    scored = quality.score(documents(ODD_TEXTS), None).collect()
    assert len(scored) == len(ODD_TEXTS) and {r.score for r in scored} == {0.5}
    assert all(np.isfinite(quality.statistics(text)).all() for _, text in ODD_TEXTS)


def test_without_labels(spark, documents):
    docs = documents(ODD_TEXTS)
    labels = spark.createDataFrame([(1, None)], "doc_id bigint, quality int")
    assert language_id.fit(docs) is None and quality.fit(docs, labels) is None
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}


def test_sample_takes_rare_classes_whole(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 1000 == 0, "rare").otherwise("common").alias("kind"))
    counts = {r.kind: r["count"] for r in class_sample(rows, "kind", 500).groupBy("kind").count().collect()}
    assert counts["rare"] == 20 and 400 < counts["common"] < 600


def test_too_many_classes_are_an_error(spark):
    rows = spark.range(20).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("kind"))
    assert class_sample(rows, "kind", 5, most_classes=20).count() == 20
    with pytest.raises(ValueError, match="more than 19 different values of kind"):
        class_sample(rows, "kind", 5, most_classes=19)


def test_whole_texts_are_learnt():
    """The last letters of a very long made-up text count too."""
    buckets, counts = language_id.subword_counts("a" * language_id.PIECE + " zz")
    assert set(language_id.subwords("zz")) <= set(buckets) and counts.max() >= language_id.PIECE


def test_empty_tables(documents, spark):
    assert language_id.identify(documents([]), language_id.fit(documents([]))).count() == 0
    assert quality.fit(documents([]), spark.createDataFrame([], "doc_id bigint, quality int")) is None
    assert quality.score(documents([]), None).count() == 0


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(1).random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(float)
    forest = quality.train(rows[:3000], labels[:3000])
    assert ((forest.probability(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97
