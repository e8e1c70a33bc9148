"""From raw documents to packed training sequences, in stages that each write what they keep.

Each stage is a function of (spark, docs, tables_dir) that returns the documents
it keeps, with the columns of ``documents``; the last returns the sequences.
Other columns of ``docs`` are dropped, whatever their names.  A null or empty
text has no language, so it goes in the first stage; the later ones keep such a
row, as one of the group of equal texts.  Every stage keeps repeated rows or drops them all,
but for the near-duplicate stage, which leaves one.  An empty table gives an
empty result in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataflow.llm import language_id, packing, phrase_index, quality, simhash
from strataflow.llm.jobs import tokenizer_file
from strataflow.llm.storage import saved
from strataflow.session import send_package
from strataflow.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language is identified with enough certainty."""
    return language_id.identify(docs, language_id.fit(docs)).where("accepted").select(COLUMNS)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the quality classifier does not reject."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return quality.score(docs, quality.fit(docs, labels)).where("predicted = 1").select(COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near duplicates, once if its row is repeated."""
    copies = simhash.near_duplicates(docs, shingle_length=3, distance=3).where("component_id != doc_id")
    kept = docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(COLUMNS)
    # rows are together by doc_id after the join, so this moves no text again
    return kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).select(COLUMNS)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    leaks = phrase_index.contamination(docs, benchmark).where(F.size("begins") > 0)
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(COLUMNS)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay all remaining documents into sequences of 2048 ids."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to what the one before it kept."""
    send_package(spark)
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
