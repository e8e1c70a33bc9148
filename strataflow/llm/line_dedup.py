"""Lines repeated across documents, dropped everywhere but in the first, in DataFrame expressions.

Every long enough line is reduced to hashes of its key.  The hashes are dealt to
tasks by range and ordered by document and position within each, so the first
document of a key comes first and all later ones lose the line.  Lines so common
that one could fill a task (a fixed number at most, whatever the corpus) are
judged against a small table of their first documents instead.  What a document
keeps is a bitmap over its lines, of which only the 64-line words that lose a
line are stored; texts are not moved until the bitmaps are applied.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataflow.llm.multiset_hash import paragraphs
from strataflow.llm.storage import bounded_literal, saved

WHITE_SPACE = " \t\n\v\f\r"
LEAST_CHARS = 10

#: A line with more than one in so many of all lines is judged apart, so there are fewer than this many.
COMMON = 1000
WORD_BITS = 64


def text_id() -> Column:
    """Tells different texts under one doc_id apart."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def line_hashes(docs: DataFrame, least_chars: int) -> DataFrame:
    """(doc_id, text_id, line, hash, check) of each line whose key has at least ``least_chars`` characters.

    The key is the line without white space at its ends, A-Z lower-cased; ``hash`` and ``check`` are two 64-bit hashes of it.
    """
    lowered = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    lines = docs.select("doc_id", text_id().alias("text_id"), F.posexplode(paragraphs(lowered)).alias("line", "key"))
    keys = lines.withColumn("key", F.btrim("key", F.lit(WHITE_SPACE))).where(F.char_length("key") >= least_chars)
    return keys.select("doc_id", "text_id", "line", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit("check"), "key").alias("check"))


def later_occurrences(lines: DataFrame) -> DataFrame:
    """The lines whose key stands in a document with a smaller doc_id (null is the largest)."""
    most = lines.agg(F.count("*").alias("lines"), F.expr(f"approx_top_k(hash, {COMMON}, {16 * COMMON})").alias("top")).first()
    common = F.array_contains(bounded_literal([item for item, count in most.top if count * COMMON > most.lines] or [0]), F.col("hash"))
    key = ["hash", "check"]
    first_documents = lines.where(common).groupBy(key).agg(F.min("doc_id").alias("first"))
    judged = lines.where(common).join(F.broadcast(first_documents), key)

    order = Window.partitionBy(key).orderBy(F.asc_nulls_last("doc_id"), "line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = lines.where(~common).repartitionByRange("hash")  # satisfies the window, which only sorts within each range
    streamed = ranges.withColumn("first", F.first("doc_id").over(order))
    return judged.unionByName(streamed).where(~F.col("doc_id").eqNullSafe(F.col("first"))).select("doc_id", "text_id", "line")


def keep_bitmaps(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """(doc_id, text_id, keep) of every document that loses lines found in one with a smaller doc_id.

    ``keep`` is a compressed bitmap: (word, bits) in order, bit i of word w for
    line 64 w + i, 1 to keep; words in which every line stays are left out.
    Lines are compared without white space at their ends and A-Z lower-cased;
    those shorter than ``least_chars`` always stay, as do all repeats of a line
    within its first document.  A null text is one empty line.  A null doc_id
    comes after all others; repeated rows, and different texts under one
    doc_id, count as one document.  Columns other than doc_id and text are not
    read.
    """
    lost = later_occurrences(saved(line_hashes(docs, least_chars), "line_hashes"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("line") % WORD_BITS)
    words = lost.groupBy("doc_id", "text_id", F.floor(F.col("line") / WORD_BITS).cast("int").alias("word"))
    words = words.agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
    return words.groupBy("doc_id", "text_id").agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def _unpacked(keep: Column) -> Column:
    """The bitmap's words from the first to the last stored one, with those left out put back."""

    def with_gap(entry: Column, at: Column) -> Column:
        before = F.when(at == 0, -1).otherwise(F.get(keep, at - 1).getField("word"))
        gap = F.array_repeat(F.lit(-1).cast("bigint"), entry.getField("word") - before - 1)
        return F.concat(gap, F.array(entry.getField("bits")))

    return F.flatten(F.transform(keep, with_gap))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) of every row of ``docs``, its text reduced to the lines that ``bitmaps`` keep."""
    words = bitmaps.select(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"), _unpacked(F.col("keep")).alias("_words"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), text_id().alias("text_id"))
    rows = rows.join(words, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_id") == F.col("_text")), "left")

    def stays(line: Column, at: Column) -> Column:
        word = F.coalesce(F.get("_words", F.floor(at / WORD_BITS).cast("int")), F.lit(-1).cast("bigint"))
        return F.getbit(word, at % WORD_BITS) == 1

    lines = paragraphs(F.col("text"))
    kept = F.when(F.col("_words").isNull(), F.col("text")).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    dropped = F.aggregate("_words", F.lit(0).cast("bigint"), lambda n, word: n + F.bit_count(F.bitwise_not(word)))
    return rows.select("doc_id", kept.alias("text"), F.size(lines).cast("bigint").alias("n_lines"), F.coalesce(dropped, F.lit(0)).alias("n_dropped"))
