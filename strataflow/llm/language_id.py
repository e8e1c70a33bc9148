"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text is the mean of the embeddings of its letter runs' character n-grams,
each hashed to a row of one table.  Table and softmax are trained together by
stochastic gradient descent; a temperature fitted on rows kept back makes the
scores match how often they are right.

Scores only compare the languages learnt, so a text in any other language can
score high.  What tells it apart is how familiar its n-grams are in the language
it was taken for; the least familiar whole texts of known languages set the
bound for rejecting a text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.llm.samples import class_sample, held_out

UNKNOWN = "und"
SIZES = (1, 2, 3)
BUCKETS = 1 << 16
PIECE = 1 << 18


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, its lower-case letter, or 0 if it is none."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if unicodedata.category(char := chr(code))[0] == "L":
            table[code] = ord(lower) if len(lower := char.lower()) == 1 else code
    return table


def subwords(text: str) -> np.ndarray:
    """Buckets of all 1- to 3-grams of the text's letters; a run of other characters is one word boundary."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    letter = codes > 0
    if not letter.any():
        return np.empty(0, np.int64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    codes = np.concatenate(([0], codes[keep], [0])).astype(np.uint32)
    inner, found = codes == 0, []
    mixed, broken = np.zeros(len(codes), np.uint32), np.zeros(len(codes), bool)
    for size in range(1, max(SIZES) + 1):
        if len(codes) < size:
            break
        mixed = (mixed[: len(codes) - size + 1] * np.uint32(0x01000193)) ^ (codes[size - 1 :] * np.uint32(0x9E3779B1))
        broken = broken[: len(mixed)]
        if size > 2:  # a boundary may only begin or end an n-gram
            broken = broken | inner[size - 2 : size - 2 + len(mixed)]
        whole = ~broken if size > 1 else ~inner
        hashed = (mixed[whole] + np.uint32(size)) * np.uint32(0x85EBCA6B)
        found.append((hashed >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int64))
    return np.concatenate(found)


class LanguageModel(NamedTuple):
    """Per bucket, ``table`` holds a column of logits and then one of familiarity for each language.

    Logits are the bucket's embedding times the softmax weights, familiarity is
    the logarithm of the share of a language's texts that have the bucket; a
    text's own are the means over its n-grams.
    """

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    least_familiar: float

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its calibrated probability, and whether the whole text is familiar enough in it."""
        total, count = np.zeros(self.table.shape[1]), 0
        for at in range(0, len(text or ""), PIECE):  # bounds memory for very long texts
            buckets = subwords(text[at : at + PIECE])
            total += self.table[buckets].sum(axis=0, dtype=np.float64)
            count += len(buckets)
        if not count:
            return UNKNOWN, 0.0, False
        logits, familiar = np.split(total / count, 2)
        scores = softmax((logits + self.bias) / self.temperature)
        top = int(scores.argmax())
        return self.languages[top], float(scores[top]), bool(familiar[top] >= self.least_familiar)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


class Example(NamedTuple):
    """How often each n-gram bucket occurs in a text of known language, or in a short excerpt of it."""

    language: str
    buckets: np.ndarray
    counts: np.ndarray
    calibrates: bool
    whole: bool


def subword_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a whole text and how often each occurs."""
    total = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text), PIECE):
        total += np.bincount(subwords(text[at : at + PIECE]), minlength=BUCKETS)
    found = np.flatnonzero(total)
    return found, total[found]


def examples(text: str, language: str, number: int) -> Iterator[Example]:
    """The whole text and an excerpt of 1 to 8 words, so that single lines are known too.

    ``number`` chooses the excerpt, and whether both calibrate the model, as a fifth do, or are learnt.
    """
    random, words = np.random.default_rng(number), text.split()
    begin = int(random.integers(0, max(1, len(words) - 8)))
    for whole, part in ((True, text), (False, " ".join(words[begin : begin + int(random.integers(1, 9))]))):
        buckets, counts = subword_counts(part)
        if len(buckets):
            yield Example(language, buckets, counts, number % 5 == 0, whole)


def train(found: list[Example], dimensions: int = 16, epochs: int = 12, rate: float = 0.5, rejected: float = 0.0005) -> LanguageModel:
    """Fit embeddings and softmax by stochastic gradient descent; a fifth of the rows calibrates.

    ``rejected`` is the share of whole, rightly identified texts in a known language that may fall below the
    bound for rejection.  Excerpts do not count for it, as a few words can be unfamiliar in any language.
    """
    names = sorted({e.language for e in found})
    target = {name: k for k, name in enumerate(names)}
    random = np.random.default_rng(0)
    rows = [(e.buckets, e.counts, target[e.language], e.calibrates, e.whole) for e in found]
    table = random.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    weights, bias = np.zeros((dimensions, len(names)), np.float32), np.zeros(len(names), np.float32)
    learnt = [r for r in rows if not r[3]] or rows
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in random.permutation(len(learnt)):
            buckets, counts, label, *_ = learnt[k]
            share = (counts / counts.sum()).astype(np.float32)
            mean = share @ table[buckets]
            error = softmax(mean @ weights + bias)
            error[label] -= 1
            back = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            table[buckets] -= (step * len(buckets) ** 0.5) * np.outer(share, back)
    logits = table @ weights
    kept = [r for r in rows if r[3]] or rows
    raw = np.array([(counts / counts.sum()) @ logits[buckets] + bias for buckets, counts, *_ in kept])
    labels = np.array([r[2] for r in kept])
    temperatures = np.geomspace(0.05, 20, 60)
    losses = [-np.log(softmax(raw / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in temperatures]
    temperature = float(temperatures[int(np.argmin(losses))])
    familiar = _familiarity([r for r in learnt if r[4]] or learnt, len(names))
    clear = [r for r, right in zip(kept, raw.argmax(axis=1) == labels, strict=True) if right and r[4]]
    reached = [counts @ familiar[buckets, label] / counts.sum() for buckets, counts, label, *_ in clear]
    least = float(np.quantile(reached, rejected)) if reached else -np.inf
    return LanguageModel(names, np.hstack([logits, familiar]).astype(np.float32), bias, temperature, least)


def _familiarity(rows: list[tuple], languages: int) -> np.ndarray:
    """Logarithm of the share of each language's rows that have each bucket."""
    having, texts = np.full((BUCKETS, languages), 0.5), np.ones(languages)
    for buckets, _, label, *_ in rows:
        having[buckets, label] += 1
        texts[label] += 1
    return np.log(having / texts)


def fit(docs: DataFrame, per_language: int = 1500, most_languages: int = 200) -> LanguageModel | None:
    """Train on about ``per_language`` labelled texts of each language, none of them held out; None if there are none.

    Texts are read whole by the tasks, which send n-gram counts of bounded size.
    More than ``most_languages`` different languages are an error.
    """
    known = docs.where(~held_out() & F.col("text").isNotNull() & F.col("lang").isNotNull())
    known = known.select(F.abs(F.xxhash64("doc_id") % (1 << 31)).alias("number"), "doc_id", "text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("number", "text", "lang"))
            found = [(number, e) for number, text, lang in zip(*columns, strict=True) for e in examples(text, lang, number)]
            rows = [(n, e.language, e.buckets.astype("<u4").tobytes(), e.counts.astype("<u4").tobytes(), e.calibrates, e.whole) for n, e in found]
            yield pa.RecordBatch.from_pylist([dict(zip(COUNTED.names, row, strict=True)) for row in rows], COUNTED)

    schema = "number bigint, language string, buckets binary, counts binary, calibrates boolean, whole boolean"
    rows = class_sample(known, "lang", per_language, most_languages).mapInArrow(count, schema).orderBy("number", "language", "whole").collect()
    found = [Example(r.language, np.frombuffer(r.buckets, "<u4"), np.frombuffer(r.counts, "<u4"), r.calibrates, r.whole) for r in rows]
    return train(found) if found else None


COUNTED = pa.schema(
    [("number", pa.int64()), ("language", pa.string()), ("buckets", pa.binary()), ("counts", pa.binary()), ("calibrates", pa.bool_()), ("whole", pa.bool_())]
)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred, score (0 to 1) and accepted to every row, judged by the whole text.

    A text that is null or has no letter gets ``und``, score 0 and is not
    accepted; neither is one whose n-grams are less familiar than the model's
    bound, such as one in a language not learnt.  Without a model every text is
    ``und``.  Columns of these names are replaced, other
    columns and repeated rows stay.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double, accepted: boolean>")
    def predicted(texts: pa.Array) -> pa.Array:
        judged = [model.judge(text.as_py()) if model else (UNKNOWN, 0.0, False) for text in texts]
        names, best, accepted = zip(*judged, strict=True) if judged else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(best, pa.float64()), pa.array(accepted, pa.bool_())], ["lang_pred", "score", "accepted"])

    found = docs.withColumn("_language", predicted("text"))
    return found.withColumns({c: F.col("_language")[c] for c in ("lang_pred", "score", "accepted")}).drop("_language")
