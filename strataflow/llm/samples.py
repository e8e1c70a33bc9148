"""Bounded labelled samples for fitting classifiers, and the split into learning and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, chosen by the CRC-32 of the id as text, is never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0


def class_sample(rows: DataFrame, label: str, per_class: int, most_classes: int = 200) -> DataFrame:
    """About ``per_class`` rows of every label, chosen by a hash of doc_id.

    Classes are counted first, so a rare class is taken whole and a common one
    thinly.  Rows without a label are left out; more than ``most_classes``
    labels are an error.  The sample has a bounded size whatever the size of
    ``rows``; the same rows give the same sample.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().orderBy(label).limit(most_classes + 1).collect()
    if len(counts) > most_classes:
        raise ValueError(f"more than {most_classes} different values of {label}")
    rates = {r[0]: min(1.0, per_class / r[1]) for r in counts}
    if not rates:
        return rows.limit(0)
    rate = F.lit(0.0)
    for value, share in rates.items():
        rate = F.when(F.col(label) == F.lit(value), F.lit(share)).otherwise(rate)
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < rate * float(1 << 30))
