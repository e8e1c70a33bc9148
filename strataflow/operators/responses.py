"""What the landed API responses hold besides measures: coin names over time, and the fields that occur."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strataflow.functions.json import one_document, string_member
from strataflow.functions.paths import coin_segment, date_segment, iso_day


def coin_names(landed: DataFrame) -> DataFrame:
    """Each coin's name and symbol with the days they were valid, one row per version.

    Names come from current objects whose body is one JSON object with both as
    strings; a body that repeats a member's name is not read.  A version lasts
    until the coin's next object with another name or symbol; days without an
    object do not end it.  Landings are reduced to one row per coin and day
    before they are put in order, so a coin has no more rows than the calendar
    has days.
    """
    documents = landed.select("object_key", "landed_at", "landing_id", one_document("body").alias("document"))
    names = {name: string_member("document", name) for name in ("name", "symbol")}
    named = documents.select("object_key", "landed_at", "landing_id", *[value.alias(name) for name, value in names.items()])
    current = named.groupBy("object_key").agg(F.max(F.struct("landed_at", "landing_id", "name", "symbol")).alias("latest"))
    keyed = current.select(
        coin_segment("object_key").alias("coin_id"), iso_day(date_segment("object_key")).alias("day"), "object_key", "latest.name", "latest.symbol"
    ).where((F.col("coin_id") != "") & F.col("day").isNotNull() & F.col("name").isNotNull() & F.col("symbol").isNotNull())
    daily = keyed.groupBy("coin_id", "day").agg(F.max(F.struct("object_key", F.struct("name", "symbol").alias("names"))).alias("last"))
    in_order = Window.partitionBy("coin_id").orderBy("day")
    names_now = daily.select("coin_id", "day", "last.names").withColumn("before", F.lag("names").over(in_order))
    versions = names_now.where(~F.col("names").eqNullSafe(F.col("before")))
    return versions.select(
        "coin_id",
        F.row_number().over(in_order).alias("version"),
        "names.name",
        "names.symbol",
        F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(in_order), 1).alias("valid_to"),
    )


_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def structure(text: str) -> list[str] | None:
    """Every distinct ``type path`` of a JSON document, sorted; None if ``text`` is not exactly one document.

    A path is the member names from the top, each after a '/', with '~' written
    '~0' and '/' written '~1'; elements of an array share the path of '/*'.
    """
    try:
        document = json.loads(text, parse_int=float, parse_constant=_no_number)
    except ValueError:
        return None
    found, ahead = set(), [("", document)]
    while ahead:
        path, value = ahead.pop()
        found.add(f"{_TYPES[type(value)]} {path}")
        if isinstance(value, dict):
            ahead += [(f"{path}/{name.replace('~', '~0').replace('/', '~1')}", member) for name, member in value.items()]
        elif isinstance(value, list):
            ahead += [(f"{path}/*", element) for element in value]
    # half of a surrogate pair can be written in JSON but not stored as text
    return sorted(entry.encode("utf-8", "replace").decode() for entry in found)


def _structure(body: str) -> Column:
    @F.pandas_udf("array<string>")
    def of(bodies: pd.Series) -> pd.Series:
        return bodies.map(structure, na_action="ignore")

    return of(body)


def payload_structure(landed: DataFrame) -> DataFrame:
    """Every path and type found in the landed bodies, with the number and share of landings and when it was seen.

    Copies of a landing count once, bodies that are not one JSON document not at
    all.  Most bodies have one of a few structures, so landings are counted per
    structure first and only those counts are spread over paths.
    """
    found = landed.select("landing_id", "landed_at", _structure("body").alias("found"))
    structures = found.dropDuplicates(["landing_id"]).where(F.col("found").isNotNull()).groupBy("found").agg(
        F.count("*").alias("landings"), F.min("landed_at").alias("first"), F.max("landed_at").alias("last")
    )
    entries = structures.select(F.explode("found").alias("entry"), "landings", "first", "last").groupBy("entry").agg(
        F.sum("landings").alias("landings"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    )
    kind = F.substring_index("entry", " ", 1)
    fields = entries.select(F.expr("substring(entry, instr(entry, ' ') + 1)").alias("path"), kind.alias("type"), "landings", "first_seen", "last_seen")
    # every document has one value at the top; the rows here are fields, not landings
    documents = F.sum(F.when(F.col("path") == "", F.col("landings"))).over(Window.partitionBy())
    return fields.select("path", "type", "landings", (F.col("landings") / documents).alias("share"), "first_seen", "last_seen")
