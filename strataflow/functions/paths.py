"""Keys, dates and grain strings parsed out of object keys and file paths.

Bronze objects and silver files carry their grain key in the path
(``.../coin=<coin>/date=<day>/raw.json``); these expressions pull the segments
out with JVM-side regular expressions so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segment_after(path: Column | str, marker: str) -> Column:
    """Text after the first ``marker`` up to the next ``/``; ``''`` when absent."""
    return F.regexp_extract(_col(path), re.escape(marker) + "([^/]*)", 1)


def coin_segment(path: Column | str) -> Column:
    """The coin id held in a path: text after the first ``coin=``."""
    return segment_after(path, "coin=")


def date_segment(path: Column | str, marker: str = "date=") -> Column:
    """Raw text of the day segment (``date=`` for bronze, ``as_of_date=`` for silver)."""
    return segment_after(path, marker)


def iso_day(text: Column | str) -> Column:
    """``YYYY-MM-DD`` text as a date; null unless exactly that form and a real day."""
    t = _col(text)
    return F.when(t.rlike(_ISO_DAY), F.try_to_date(t, "yyyy-MM-dd"))


def day_text(day: Column | str) -> Column:
    """A date written as ``YYYY-MM-DD``."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def grain_key(coin: Column | str, day: Column | str) -> Column:
    """``coin|YYYY-MM-DD``; null when either part is null (``concat`` keeps nulls)."""
    return F.concat(_col(coin), F.lit("|"), day_text(day))


def bronze_object_key(coin: Column | str, day: Column | str, prefix: str = "bronze/marketfeed") -> Column:
    """Object key of a coin's snapshot for one day; the coin is used exactly as given."""
    return F.concat(F.lit(prefix + "/coin="), _col(coin), F.lit("/date="), day_text(day), F.lit("/raw.json"))


def silver_partition_prefix(
    coin: Column | str, day: Column | str, prefix: str = "silver/marketfeed_history"
) -> Column:
    """Prefix of the silver partition holding a coin's row for one day."""
    return F.concat(F.lit(prefix + "/coin="), _col(coin), F.lit("/as_of_date="), day_text(day), F.lit("/"))


def utc_day_start_micros(day: Column | str) -> Column:
    """Microseconds since the epoch of 00:00 UTC on ``day`` (independent of the session zone)."""
    return F.unix_date(_col(day)).cast("long") * F.lit(86_400_000_000)


def utc_day_of(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def shift_and_clamp_date(day: Column | str, days_back: Column | int = 0, cap: Column | None = None) -> Column:
    """``day`` minus ``days_back`` days, no later than ``cap`` (``least`` ignores a null cap)."""
    shifted = F.date_sub(_col(day), days_back if isinstance(days_back, Column) else F.lit(days_back))
    return shifted if cap is None else F.least(shifted, cap)
