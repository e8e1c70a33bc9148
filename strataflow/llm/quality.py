"""Quality classification: histogram gradient-boosted trees over statistics of whole texts."""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.llm.samples import class_sample, held_out

#: Byte classes of UTF-8 text counted for the statistics.
GROUPS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t\r\n\v\f", "stop": b".,;:?", "mark": b"!\"#$%&'()*+-/<=>@[\\]^_`{|}~"}
STATISTICS = (
    "log_bytes", *GROUPS, "other_bytes", "mean_word", "longest_word", "distinct_words", "commonest_word", "repeated_neighbour",
    "distinct_pairs", "distinct_lines", "mean_line", "words_with_marks", "capital_words", "all_capital_words",
)


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a whole text; all shares are 0 for an empty one."""
    data = (text or "").encode()
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    size, n = max(1, len(data)), max(1, len(words))
    shares = [(len(data) - len(data.translate(None, group))) / size for group in GROUPS.values()]
    ascii_bytes = len(data.decode("ascii", "ignore"))
    common = Counter(words)
    marked = sum(1 for w, k in common.items() if w.translate(None, GROUPS["mark"]) != w for _ in range(k))
    capital = sum(k for w, k in common.items() if w[:1].isupper())
    loud = sum(k for w, k in common.items() if len(w) > 1 and w.isupper())
    return [
        math.log1p(len(data)), *shares, 1 - ascii_bytes / size, sum(map(len, words)) / n, max(map(len, common), default=0),
        len(common) / n, max(common.values(), default=0) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(zip(words, words[1:]))) / n, len(set(lines)) / max(1, len(lines)), math.log1p(len(data) / max(1, len(lines))),
        marked / n, capital / n, loud / n,
    ]


class Forest(NamedTuple):
    """All trees in flat arrays, one row per tree: inner node i has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Walk all rows through all trees together, one level at a time."""
        tree = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(tree)), np.int64)
        for _ in range(int(math.log2(self.value.shape[1]))):
            right = np.take_along_axis(rows, self.feature[tree, node], axis=1) > self.threshold[tree, node]
            node = 2 * node + 1 + right
        leaf = node - self.feature.shape[1]
        return 1 / (1 + np.exp(-(self.base + self.value[tree, leaf].sum(axis=1))))


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, smooth: float = 1.0) -> Forest:
    """Boost trees on the logistic loss; a split is chosen from per-bin sums of gradients and curvatures."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T, strict=True)], axis=1)
    width, inner, count = bins + 1, 2**depth - 1, rows.shape[1]
    cells = binned + width * np.arange(count)
    share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3))
    base = math.log(share / (1 - share))
    margin, grown = np.full(len(rows), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = labels - p, p * (1 - p)
        feature, threshold, value = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner + 1)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first = 2**level - 1
            at = ((node - first)[:, None] * (count * width) + cells).ravel()
            size = 2**level * count * width
            g, h = (np.bincount(at, np.repeat(x, count), size).reshape(2**level, count, width).cumsum(axis=2) for x in (slope, curve))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
            for k, best in enumerate(gain.reshape(2**level, -1).argmax(axis=1)):
                column, cut = divmod(int(best), width)
                if cut < len(cuts[column]) and gain[k, column, cut] > 1e-6:
                    feature[first + k], threshold[first + k] = column, cuts[column][cut]
            own = feature[node]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), own] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + smooth)
        margin = margin + value[leaf]
        grown.append((feature, threshold, value))
    return Forest(*(np.stack(part) for part in zip(*grown, strict=True)), base)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> Forest | None:
    """Train on about ``per_class`` labelled documents of each class, none of them held out; None if there are none.

    The statistics are taken by the tasks that read the texts; only these numbers reach the driver.
    """
    known = labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("double").alias("quality"))
    chosen = F.broadcast(class_sample(known, "quality", per_class))  # ids only, as many as the sample's bound allows
    sampled = docs.select("doc_id", "text").join(chosen, "doc_id")

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    rows = sampled.select("doc_id", "quality", measured("text").alias("row")).orderBy("doc_id").collect()
    if not rows:
        return None
    quality = np.array([r.quality for r in rows])
    return train(np.array([r.row for r in rows]), quality)


def score(docs: DataFrame, model: Forest | None, threshold: float = 0.3) -> DataFrame:
    """Add score (0 to 1, higher is better) and predicted (1 from ``threshold`` on) to every row, from the whole text.

    Null and empty texts are scored by their statistics like any other.
    Without a model every score is 0.5.  Columns of these names are replaced,
    other columns and repeated rows stay.
    """

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        if model is None or not len(texts):
            return pa.array(np.full(len(texts), 0.5))
        return pa.array(model.probability(np.array([statistics(t.as_py()) for t in texts])))

    return docs.withColumn("score", scored("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
