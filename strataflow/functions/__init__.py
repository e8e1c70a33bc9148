"""Column expressions shared by the operators (built-in Spark functions only)."""

from strataflow.functions.paths import (
    coin_segment,
    date_segment,
    grain_key,
    iso_day,
    segment_after,
)
from strataflow.functions.json import measures_from_market_data, with_document, with_measures

__all__ = [
    "coin_segment",
    "date_segment",
    "grain_key",
    "iso_day",
    "measures_from_market_data",
    "segment_after",
    "with_document",
    "with_measures",
]
