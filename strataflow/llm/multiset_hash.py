"""Fingerprints of documents as multisets of paragraphs, by a homomorphic hash, in DataFrame expressions.

A paragraph hashes to a wide vector; a document's fingerprint is the sum of its
paragraphs' vectors, each number modulo a power of two.  So the order of
paragraphs does not matter, and adding or removing a paragraph adds or
subtracts its vector without the rest of the text.

The vector has ``WORDS`` numbers modulo 2^62, in which any difference shows,
and ``LANES`` numbers modulo 2^32 for likeness.  Those take the paragraph's
pieces, sentences or words, so that an edit leaves something in common even
where a text has one paragraph only.  A piece fills one lane, chosen by its
hash, and the lanes in which two fingerprints agree tell how many pieces differ.
Where too many differ for that, further groups of lanes tell it, which take only
1/4, 1/16, 1/64 ... of the pieces, chosen by their hash.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataflow.llm.storage import bounded_literal

WORDS, LANES = 3, 64

#: Lanes of each group; group g takes one in 4^g pieces, so the last still tells millions of differing ones.
GROUPS = (LANES, *[32] * 8)

#: A shorter paragraph is cut into words, any other into sentences, after these marks.
SHORT_PARAGRAPH, SENTENCE_END = 200, r"(?<=[.!?;,:]) "

WORD, LANE = (1 << 62) - 1, (1 << 32) - 1

#: Ranges of doc_id into which rows are dealt to find each one's neighbour, and rows meant for each.
MOST_RANGES, RANGE_ROWS = 1 << 14, 500


def paragraphs(text: Column) -> Column:
    """The lines of a text; null is one empty line, as an empty text is."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def pieces(paragraph: Column) -> Column:
    """What of a paragraph is compared for likeness; it depends on nothing but the paragraph."""
    short = F.char_length(paragraph) < SHORT_PARAGRAPH
    return F.when(short, F.split(paragraph, " ")).otherwise(F.split(paragraph, SENTENCE_END))


def _masks() -> Column:
    """What each number of a fingerprint is taken modulo, less one; the first is a plain count."""
    return F.concat(F.array_repeat(F.lit(WORD), 1 + WORDS), F.array_repeat(F.lit(LANE), sum(GROUPS)))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def multiset_hash(items: Column) -> Column:
    """The fingerprint of an array of strings: the number of their pieces, ``WORDS`` sums modulo 2^62 and the groups' sums modulo 2^32."""

    def total(values: Column, modulus: int) -> Column:
        return F.aggregate(values, F.lit(0).cast("bigint"), lambda a, b: (a + b).bitwiseAND(F.lit(modulus)))

    def word(hashes: Column, k: int) -> Column:
        return total(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(k)).bitwiseAND(F.lit(WORD))), WORD)

    def lanes(hashes: Column, size: int) -> Column:
        def lane(number: Column) -> Column:
            own = F.filter(hashes, lambda h: h.bitwiseAND(F.lit(size - 1)) == number)
            return total(F.transform(own, lambda h: F.shiftrightunsigned(h, 32)), LANE)

        none = F.array_repeat(F.lit(0).cast("bigint"), size)
        return F.when(F.size(hashes) == 0, none).otherwise(F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lane))

    def group(hashes: Column, g: int) -> Column:
        chosen = ((1 << 2 * g) - 1) * LANES  # bits that number no lane and are in no sum
        return _with(F.filter(hashes, lambda h: h.bitwiseAND(F.lit(chosen)) == 0), lambda own: lanes(own, GROUPS[g]))

    def words(hashes: Column) -> Column:
        return F.array(*[word(hashes, k) for k in range(WORDS)])

    def with_lanes(hashes: Column) -> Column:
        count = F.array(F.size(hashes).cast("bigint"))
        whole = _with(F.transform(items, lambda item: F.xxhash64(item)), words)
        return F.concat(count, whole, lanes(hashes, LANES), *[group(hashes, g) for g in range(1, len(GROUPS))])

    return _with(F.transform(F.flatten(F.transform(items, pieces)), lambda piece: F.xxhash64(piece)), with_lanes)


def inserted(fingerprint: Column, items: Column) -> Column:
    """The fingerprint after adding an array of paragraphs."""
    both = F.zip_with(fingerprint, multiset_hash(items), lambda a, b: a + b)
    return F.zip_with(both, _masks(), lambda a, mask: a.bitwiseAND(mask))


def deleted(fingerprint: Column, items: Column) -> Column:
    """The fingerprint after removing an array of paragraphs that the document holds."""
    both = F.zip_with(fingerprint, multiset_hash(items), lambda a, b: a - b)
    return F.zip_with(both, _masks(), lambda a, mask: a.bitwiseAND(mask))


def likeness(a: Column, b: Column) -> Column:
    """About which share of the pieces of two fingerprints is common to both, 1 only for equal ones.

    With d differing pieces among those a group of n lanes takes, a lane
    stays equal with probability ``(1 - 1 / n) ** d``; solved for d, the count
    of equal lanes gives the number of differing pieces among all of both
    documents.  The first group with an eighth of its lanes equal is used.
    """
    both = a[0] + b[0]
    estimates = []
    for g, size in enumerate(GROUPS):
        own = [F.slice(x, 2 + WORDS + sum(GROUPS[:g]), size) for x in (a, b)]
        equal = F.size(F.filter(F.zip_with(*own, lambda x, y: x == y), lambda same: same))
        differing = F.greatest(F.log(equal / size) / math.log(1 - 1 / size), F.lit(1.0)) * 4**g
        estimates.append(F.when(equal >= size // 8, F.greatest((both - differing) / (both + differing), F.lit(0.0))))
    return F.when(a == b, 1.0).otherwise(F.coalesce(*estimates, F.lit(0.0)))


def as_text(fingerprint: Column) -> Column:
    """Hex digits: 16 for each of the count and the wide sums, 8 for each lane, without the zeros at the end."""
    head = F.transform(F.slice(fingerprint, 1, 1 + WORDS), lambda x: F.lpad(F.hex(x), 16, "0"))
    lanes = F.transform(F.slice(fingerprint, 2 + WORDS, sum(GROUPS)), lambda x: F.lpad(F.hex(x), 8, "0"))
    return F.rtrim(F.lower(F.array_join(F.concat(head, lanes), "")), F.lit("0"))


def dealt_with_guests(rows: DataFrame) -> DataFrame:
    """Deal rows into ranges of doc_id that hold about as many each, to be ordered range by range.

    The largest row of every range is also given to the range above it, whose
    last row it follows, and the largest of all to the lowest range.
    """
    n = rows.count()
    cuts = min(MOST_RANGES, n // RANGE_ROWS)
    shares = [k / (cuts + 1) for k in range(1, cuts + 1)]
    bounds = rows.agg(F.percentile_approx("doc_id", shares, 50 * len(shares))).first()[0] if shares else []
    bounds = sorted(set(bounds or []))
    number = F.lit(0)
    if bounds:
        known, most = bounded_literal(bounds), len(bounds)
        steps = F.array(*[F.lit(1 << k) for k in reversed(range(most.bit_length()))])
        number = F.aggregate(  # binary search for the number of bounds up to doc_id
            steps, F.lit(0), lambda at, step: F.when((at + step <= most) & (F.get(known, at + step - 1) <= F.col("doc_id")), at + step).otherwise(at)
        )
    dealt = rows.withColumn("_range", number)
    tops = sorted(tuple(r) for r in dealt.groupBy("_range").agg(F.max("doc_id")).collect())
    above = [(top, tops[k + 1][0], top) for k, (_, top) in enumerate(tops[:-1])]
    around = [(tops[-1][1], tops[0][0], None)] if tops else []
    guests = F.broadcast(rows.sparkSession.createDataFrame(above + around, "doc_id bigint, _range int, _order bigint"))
    own = dealt.select(*rows.columns, "_range", F.col("doc_id").alias("_order"), F.lit(False).alias("_guest"))
    others = rows.join(guests, "doc_id").select(*rows.columns, "_range", "_order", F.lit(True).alias("_guest"))
    return own.union(others)


def with_next(dealt: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``: a struct of ``columns`` from the row that follows in descending doc_id, the first after the last.

    Equal ids are ordered by a hash of the row.
    """
    order = Window.partitionBy("_range").orderBy(F.desc_nulls_last("_order"), F.xxhash64(*columns))
    following = dealt.withColumn("next", F.lead(F.struct(*columns)).over(order))
    return following.where(~F.col("_guest")).drop("_range", "_order", "_guest")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and the same text with its last third replaced by the next document's beginning.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next, the last two being ``likeness`` to the edited
    text and to the next document in descending doc_id (after the last one the
    first; a single document follows itself).  A null text is empty.  An empty
    table gives an empty result; other columns are not read.
    """
    dealt = dealt_with_guests(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    rows = with_next(dealt.withColumn("vector", multiset_hash(paragraphs(F.col("text")))), ["text", "vector"])
    size = F.char_length("text").cast("bigint")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size.cast("int") - third), F.substring(F.col("next.text"), F.lit(1), third))
    rows = rows.select("doc_id", size.alias("n_chars"), "vector", F.col("next.vector").alias("next_vector"), edited.alias("edited"))
    rows = rows.withColumn("edited_vector", multiset_hash(paragraphs(F.col("edited"))))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("vector")).alias("fingerprint"),
        as_text(F.col("edited_vector")).alias("edited_fingerprint"),
        likeness(F.col("vector"), F.col("edited_vector")).alias("near_edited"),
        likeness(F.col("vector"), F.col("next_vector")).alias("near_next"),
    )
