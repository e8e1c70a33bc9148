"""Reading market snapshots out of raw JSON bodies.

A body is accepted only when it is exactly one JSON document.  Spark's JSON
reader stops after the first value, so ``{"a": 1} junk`` would pass a plain
``from_json``; wrapping the body in ``[`` ... ``, {}]`` and asking for an array of
exactly two elements rejects trailing text (a closing bracket included),
concatenated documents, truncated documents and the empty string in one
JVM-side parse.

Measures are the ``usd`` leaves under ``current_price``, ``market_cap`` and
``total_volume``.  They are read as text and cast with ``try_cast`` so that a
JSON number and a string holding a number both give a double, and anything
else gives null instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The three measures: output column and the member of ``market_data`` holding its ``usd`` leaf.
MEASURES = (
    ("price_usd", "current_price"),
    ("market_cap_usd", "market_cap"),
    ("volume_usd", "total_volume"),
)

# JSON as the standard has it: no single quotes, no bare NaN.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A JSON number; casts alone would also take "NaN", "Infinity" and "12d".
_NUMBER = r"^\s*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"

# A body in which the member may hold a string: its text would look like that of an object.
_STRING_MEMBER = r'"market_data"\s*:\s*"'

_DOCUMENT = "array<struct<market_data:string>>"
_MARKET_DATA = ", ".join(f"{member} struct<usd:string>" for _, member in MEASURES)


def _number(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def with_document(df: DataFrame, body: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus ``is_empty, valid, has_market_data, market_data`` parsed from ``body``.

    ``market_data`` is the member as JSON text, null for a JSON null;
    ``has_market_data`` tells whether the body has the member at all.

    The body is parsed once: the parse is its own projection, and the flags
    and text are read from its result in the next one (Spark keeps the two
    apart because the parse is referenced twice and is not cheap).
    """
    b = F.col(body)
    wrapped = F.concat(F.lit("["), b, F.lit(",{}]"))
    docs = df.select(
        *keep,
        (b == F.lit("")).alias("is_empty"),
        F.from_json(wrapped, _DOCUMENT, _STRICT).alias("_docs"),
        b.alias("_body"),
    )
    # A document that is valid JSON but not an object (an array, a number) fails
    # the object schema; only those rare bodies are parsed a second time, as any value.
    not_object = F.col("_docs").isNull() & ~F.ltrim(F.col("_body")).startswith("{")
    any_value = F.when(not_object, F.size(F.from_json(F.concat(F.lit("["), F.col("_body"), F.lit(",{}]")), "array<string>", _STRICT)) == 2)
    valid = F.coalesce(F.size("_docs") == 2, any_value, F.lit(False))
    text = F.col("_docs").getItem(0).getField("market_data")
    # The few bodies with a string or a null there are parsed again to tell it from an object or no member.
    as_map = F.from_json(F.concat(F.lit("["), F.col("_body"), F.lit(",{}]")), "array<struct<market_data:map<string,string>>>", _STRICT)
    is_string = F.when(F.col("_body").rlike(_STRING_MEMBER), as_map.getItem(0).getField("market_data").isNull())
    quoted = F.regexp_extract(F.to_json(F.struct(text.alias("v"))), r"(?s)^\{\"v\":(.*)\}$", 1)
    is_null = F.when(valid & F.col("_body").contains('"market_data"'), F.array_contains(F.json_object_keys("_body"), "market_data"))
    return docs.select(
        *keep,
        "is_empty",
        valid.alias("valid"),
        (valid & F.when(text.isNotNull(), True).otherwise(F.coalesce(is_null, F.lit(False)))).alias("has_market_data"),
        F.when(valid, F.when(text.isNotNull() & is_string, quoted).otherwise(text)).alias("market_data"),
    )


def measures_from_market_data(market_data: Column | str) -> list[Column]:
    """The three USD measures as doubles, aliased ``price_usd``, ``market_cap_usd``, ``volume_usd``."""
    md = F.col(market_data) if isinstance(market_data, str) else market_data
    leaves = F.from_json(md, _MARKET_DATA)
    return [
        _number(leaves.getField(member).getField("usd")).alias(name)
        for name, member in MEASURES
    ]


def with_measures(df: DataFrame, market_data: str = "market_data") -> DataFrame:
    """``df`` plus ``price_usd, market_cap_usd, volume_usd``, parsing the ``market_data`` text once."""
    cols = df.columns
    step = df.select(*cols, F.from_json(F.col(market_data), _MARKET_DATA).alias("_leaves"))
    return step.select(
        *cols,
        *[_number(F.col("_leaves").getField(member).getField("usd")).alias(name) for name, member in MEASURES],
    )


def one_document(body: Column | str) -> Column:
    """``body`` as a variant if it is exactly one JSON document (wrapped as in ``with_document``), else null."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(body) if isinstance(body, str) else body, F.lit(",{}]")))
    ends = F.try_variant_get(wrapped, "$[1]", "variant").isNotNull() & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(ends, F.try_variant_get(wrapped, "$[0]", "variant"))


def string_member(document: str, name: str) -> Column:
    """The top-level member ``name`` of a variant column if it is a JSON string, else null."""
    member = F.try_variant_get(F.col(document), f"$.{name}", "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(F.col(document), f"$.{name}", "string"))
