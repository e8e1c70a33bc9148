"""The text operators applied to whole stored tables, each a function of (spark, tables_dir).

``documents`` has doc_id, text, lang and source; ``pages`` page_id, url and html;
``benchmark`` item_id and text; ``labels`` doc_id and quality; ``embeddings`` vec_id,
embedding and label.  Tokenizer files are found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataflow.llm import (
    language_id,
    line_dedup,
    multiset_hash,
    packing,
    page_text,
    periodic_runs,
    phrase_index,
    quality,
    sharding,
    simhash,
    token_files,
    url_rules,
    vector_codes,
)
from strataflow.llm.samples import held_out
from strataflow.session import run_folder, send_package
from strataflow.sources.tables import table_path

SHARDS = 40

#: Which sites' pages are wanted; the longest fitting rule holds.
URL_RULES = [
    url_rules.Rule("allow", "com", "/"),
    url_rules.Rule("block", "example.com", "/en/"),
    url_rules.Rule("allow", "www.example.com", "/en/"),
    url_rules.Rule("block", "net", "/es/"),
    url_rules.Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    send_package(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash over 3-word shingles and its group of documents at most 3 bits apart."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_length=3, distance=3)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as training sequences of 2048 ids, related documents side by side."""
    return packing.pack(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, without its site's template."""
    return page_text.extract_text(_table(spark, tables_dir, "pages"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    placed = sharding.shard_documents(_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learnt from the labelled documents that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    model = quality.fit(docs, _table(spark, tables_dir, "labels"))
    return quality.score(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited copy, to see how far likeness follows an edit."""
    return multiset_hash.compare_edits(_table(spark, tables_dir, "documents"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed files and report what the files hold."""
    folder = run_folder(spark, "token_files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    return token_files.read_token_files(spark, folder)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each document's words stand in a 10-word passage of a benchmark item, and of which items."""
    found = phrase_index.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    hit = F.aggregate(F.zip_with("begins", "ends", lambda a, b: b - a), F.lit(0).cast("bigint"), lambda a, b: a + b)
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the longest fitting allow or block rule."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learnt from the labelled documents that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    found = language_id.identify(docs.select("doc_id", "text"), language_id.fit(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding as eight codebook numbers, with what the codes lose, by vector and by label."""
    found = vector_codes.encode(_table(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda k: F.lpad(F.lower(F.hex(k)), 2, "0")), "")
    coded = vector_codes.with_label_error(found.codes)
    return coded.select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of every document stand in an earlier one too, and a digest of the lines it keeps."""
    docs = _table(spark, tables_dir, "documents")
    kept = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def self_repeating_passages(docs: DataFrame) -> DataFrame:
    """Per document: its self-repeating passages, the one repeated most often, and digests of all and of the collapsed text."""
    found = periodic_runs.periodic_runs(docs)
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r.getField(c).cast("string") for c in ("start", "length", "period")]))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "strongest.*",
        F.floor(F.col("strongest.length") * 1000 / F.col("strongest.period")).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
