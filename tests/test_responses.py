"""Coin names and fields found in landed responses: SQL on the test tables, made-up bodies by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from strataflow.operators import responses
from strataflow.plans import history
from strataflow.sources import tables
from tests.conftest import duck
from tests.helpers import check


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["coin_dimension", "payload_structure"])
def test_job_matches_sql(spark, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert check(getattr(history, name)(spark, root), duck(root), getattr(history, name.upper() + "_SQL"))


def _landed(spark, *rows):
    """Made-up landings of (id, object key, body); higher ids land later."""
    start = dt.datetime(2026, 3, 10)
    return spark.createDataFrame([(i, key, body, start + dt.timedelta(hours=i)) for i, key, body in rows], tables.LANDED_OBJECTS)


def _key(day: int, prefix: str = "bronze") -> str:
    return f"{prefix}/coin=a/date=2026-03-{day:02d}/raw.json"


def test_versions_of_a_coin(spark):
    old, new = '{"name": "Old", "symbol": "o"}', '{"symbol": "n", "name": "New"}\n'
    rows = [
        (1, _key(1), old),
        (2, _key(2), new),
        (3, _key(2), old),  # replaces the landing before
        (4, _key(5), new),
        (5, _key(6), '{"name": 7, "symbol": "n"}'),
        (6, _key(7), old + " junk"),
        (7, _key(8), '{"name": "null", "symbol": null}'),
        (8, _key(9), old),
        (9, _key(9, "archive"), new),  # the smaller key of the same day
        (10, "bronze/coin=/date=2026-03-01/raw.json", old),
        (11, "bronze/coin=a/date=2026-02-30/raw.json", old),
    ]
    got = sorted((r.version, r.name, r.symbol, r.valid_from.day, r.valid_to and r.valid_to.day) for r in responses.coin_names(_landed(spark, *rows)).collect())
    assert got == [(1, "Old", "o", 1, 4), (2, "New", "n", 5, 8), (3, "Old", "o", 9, None)]


def test_structure_of_a_document():
    assert responses.structure(' {"a/b": [1, {"~": null}, []], "": true} ') == [
        "array /a~1b", "array /a~1b/*", "boolean /", "null /a~1b/*/~0", "number /a~1b/*", "object ", "object /a~1b/*",
    ]
    assert responses.structure("1" * 5000) == ["number "]
    assert responses.structure('{"\\ud800": 1}') == ["number /?", "object "]
    assert [responses.structure(text) for text in ("", "{", "{} {}", "NaN", "[1,]", "{'a': 1}")] == [None] * 6


def test_fields_are_counted_per_landing(spark):
    landed = _landed(spark, (1, "k", '{"a b": [1, 2]}'), (1, "k", '{"a b": [1, 2]}'), (2, "k", '"text"'), (3, "k", "{"), (4, "k", '{"a b": []}'))
    got = {(r.path, r.type): (r.landings, round(r.share, 3), r.first_seen.hour, r.last_seen.hour) for r in responses.payload_structure(landed).collect()}
    assert got == {
        ("", "object"): (2, 0.667, 1, 4),
        ("", "string"): (1, 0.333, 2, 2),
        ("/a b", "array"): (2, 0.667, 1, 4),
        ("/a b/*", "number"): (1, 0.333, 1, 1),
    }
