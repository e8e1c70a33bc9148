"""Exact source text of a top-level JSON member.

Spark's JSON reader re-serialises nested values (spacing and number spelling
change), so the audit copy of ``market_data`` that must keep the body's own
characters is cut out of the body by a small token scanner.  It runs as an
Arrow-batched pandas UDF; the regular expression skips whole strings at C
speed, so a body costs a few dozen token steps however long its description.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A JSON string (with escapes, as an unrolled loop) or one structural character.
_TOKENS = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[{}\[\]:,]', re.S)
_NON_SPACE = re.compile(r"\S")


def top_level_member(text: str, name: str) -> str | None:
    """Characters of the value of member ``name`` of the top-level object, as written.

    The last occurrence wins, as in most JSON readers.  A JSON ``null`` value
    and a missing member both give ``None``.  The text must already be known to
    be one valid JSON document.
    """
    depth = 0
    prev = None
    key = None
    start = None
    found = None
    for m in _TOKENS.finditer(text):
        tok = m.group()
        ch = tok[0]
        if ch in "{[":
            depth += 1
            if depth == 1:
                prev = ch
            continue
        if ch in "}]":
            if depth == 1 and start is not None:
                found = text[start : m.start()].rstrip()
                start = None
            depth -= 1
            if depth == 1:
                prev = "}"
            continue
        if depth != 1:
            continue
        if ch == '"':
            if prev in ("{", ","):
                key = json.loads(tok)
            prev = '"'
        elif ch == ":":
            if key == name:
                nxt = _NON_SPACE.search(text, m.end())
                start = nxt.start() if nxt else None
            key = None
            prev = ":"
        elif ch == ",":
            if start is not None:
                found = text[start : m.start()].rstrip()
                start = None
            prev = ","
    if found is None or found == "null":
        return None
    return found


@F.pandas_udf(T.StringType())
def _market_data_text(bodies: pd.Series) -> pd.Series:
    return bodies.map(lambda s: None if s is None else top_level_member(s, "market_data"))


def exact_market_data(body: Column | str, valid: Column | str) -> Column:
    """The ``market_data`` member exactly as written in ``body``; null unless ``valid``."""
    b = F.col(body) if isinstance(body, str) else body
    v = F.col(valid) if isinstance(valid, str) else valid
    return _market_data_text(F.when(v, b))  # a condition around a Python function would not keep other bodies from it
