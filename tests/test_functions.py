"""Column expressions: JSON bodies, path segments, days and grain keys, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pyspark.sql import functions as F

from strataflow.functions.json import with_document, with_measures
from strataflow.functions.json_text import exact_market_data, top_level_member
from strataflow.functions.paths import coin_segment, date_segment, grain_key, iso_day

# Bodies made up for the test: valid, re-ordered, truncated, concatenated and odd documents.
BODIES = [
    ('{"id": "a", "market_data": {"current_price": {"usd": 2000.5}, "market_cap": {"usd": 240000000000}, '
     '"total_volume": {"usd": "12.5"}}}', True, (2000.5, 240000000000.0, 12.5)),
    ('{"id":"a","market_data":{"total_volume":{"usd":1e3},"current_price":{"usd":-1},"market_cap":{"usd":0}}}\n',
     True, (-1.0, 0.0, 1000.0)),
    ('{"id": "a", "market_data": {"current_price": {"usd": 20', False, (None, None, None)),
    ("", False, (None, None, None)),
    ('  {"market_data": {"current_price": {"usd": null}, "market_cap": {"usd": "abc"}, '
     '"total_volume": {"usd": true}}}  ', True, (None, None, None)),
    ('{"a": 1} trailing', False, (None, None, None)),
    ('{"a": 1}{"b": 2}', False, (None, None, None)),
    ('{"a": 1}, {"b": 2}', False, (None, None, None)),
    ('{"id": "x"}', True, (None, None, None)),
    ('{"market_data": {"current_price": {"eur": 1.0}, "market_cap": {"usd": " 7 "}}}', True, (None, 7.0, None)),
    ('{"market_data": {"current_price": 5, "market_cap": {"usd": 3}, "total_volume": {"usd": 4}}}',
     True, (None, 3.0, 4.0)),
    ("[1, 2]", True, (None, None, None)),
    (" 5 ", True, (None, None, None)),
    ("nul", False, (None, None, None)),
    ("[1] [2]", False, (None, None, None)),
]


def test_document_and_measures(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _, _) in enumerate(BODIES)], "i int, body string")
    out = with_measures(with_document(df, "body", keep=("i",))).orderBy("i").collect()
    for row, (body, valid, measures) in zip(out, BODIES):
        assert row["valid"] is valid, body
        assert row["is_empty"] is (body == "")
        assert (row["price_usd"], row["market_cap_usd"], row["volume_usd"]) == measures, body


# Made-up bodies that lenient readers take for JSON.
NOT_JSON = ["{'a': 1}", '{"a": NaN}', '{"a": 1}] x', '{"a": 1}] [{"b": 2}', '{"a\\q": 1}', '{"a": 1}, {"b": 2}', "]", "1] [2"]


def test_strict_json(spark):
    df = spark.createDataFrame([(b,) for b in NOT_JSON], "body string")
    out = with_document(df, keep=("body",))
    assert [r.body for r in out.collect() if r.valid] == []
    assert {r[0] for r in out.select(exact_market_data("body", "valid")).collect()} == {None}


def test_only_numbers_are_measures(spark):
    texts = ["007", "-01.5", "NaN", "Infinity", "12d", "1.5f", "0x1", "", "1.5e3", "-2", "7"]
    bodies = [(i, json.dumps({"market_data": {"current_price": {"usd": t}}})) for i, t in enumerate(texts)]
    rows = with_measures(with_document(spark.createDataFrame(bodies, "i int, body string"), keep=("i",))).orderBy("i").collect()
    assert [r.price_usd for r in rows] == [None] * 8 + [1500.0, -2.0, 7.0]


def test_market_data_counts_only_as_an_object(spark):
    """Made-up bodies whose member is an object, its text, another string, a null, a list or missing."""
    priced = {"current_price": {"usd": 5}}
    members = [{"market_data": m} for m in (priced, json.dumps(priced), 'a "quoted" text\n', None, [priced], "")] + [{"other": {"market_data": "x"}}]
    rows = spark.createDataFrame([(i, json.dumps(m)) for i, m in enumerate(members)], "i int, body string")
    got = with_measures(with_document(rows, keep=("i",))).orderBy("i").collect()
    assert [r.price_usd for r in got] == [5.0] + [None] * 6
    assert [r.has_market_data for r in got] == [True] * 6 + [False]
    assert [r.market_data and json.loads(r.market_data) for r in got] == [m.get("market_data") for m in members]


def test_market_data_text_is_the_same_json_value(spark):
    body = BODIES[0][0]
    md = with_document(spark.createDataFrame([(body,)], "body string")).first()
    assert json.loads(md["market_data"]) == json.loads(body)["market_data"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ('{"market_data": {"a": 1,  "b": [1, 2]}}', '{"a": 1,  "b": [1, 2]}'),
        ('{"x": "market_data", "market_data" :  {"q": "}"} }', '{"q": "}"}'),
        ('{"d": "say \\"market_data\\": {", "market_data": {"v": 1.50}}', '{"v": 1.50}'),
        ('{"nested": {"market_data": {"no": 1}}}', None),
        ('{"market_data": null}', None),
        ('{"market_data": {"a": 1}, "market_data": {"b": 2}}', '{"b": 2}'),
        ('{"market_data": 12.0e1, "z": 1}', "12.0e1"),
    ],
)
def test_top_level_member_keeps_exact_text(text, expected):
    assert top_level_member(text, "market_data") == expected
    if expected is not None:
        assert json.loads(expected) == json.loads(text)["market_data"]


def test_path_segments_and_days(spark):
    keys = [
        "bronze/marketfeed/coin=0700005/date=2025-02-28/raw.json",
        "bronze/marketfeed/coin=a.b_c/date=2025-13-02/raw.json",
        "bronze/marketfeed/coin=x/date=20250203/raw.json",
        "bronze/marketfeed/coin=y/date=2025-02-30/raw.json",
        "bronze/marketfeed/nocoin/raw.json",
    ]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = df.select(
        coin_segment("k").alias("c"), date_segment("k").alias("t"), iso_day(date_segment("k")).alias("d")
    ).collect()
    assert [r.c for r in rows] == ["0700005", "a.b_c", "x", "y", ""]
    assert [r.t for r in rows] == ["2025-02-28", "2025-13-02", "20250203", "2025-02-30", ""]
    assert [r.d for r in rows] == [dt.date(2025, 2, 28), None, None, None, None]


def test_grain_key_is_null_when_a_part_is(spark):
    df = spark.createDataFrame(
        [("a", dt.date(2025, 1, 2)), (None, dt.date(2025, 1, 2)), ("a", None)], "c string, d date"
    )
    assert [r.g for r in df.select(grain_key("c", "d").alias("g")).collect()] == ["a|2025-01-02", None, None]


def test_validity_agrees_with_python_json_on_the_odd_tables(spark, odd_dir):
    from strataflow.sources import tables

    rows = with_document(tables.landed_objects(spark, odd_dir), keep=("body",)).select("body", F.col("valid").alias("v")).collect()
    for r in rows:
        try:
            json.loads(r.body)
            ok = True
        except ValueError:
            ok = False
        assert r.v is ok, r.body[:80]


def test_shift_and_clamp_date(spark):
    from pyspark.sql import functions as F

    from strataflow.functions.paths import shift_and_clamp_date

    df = spark.createDataFrame([(dt.date(2026, 3, 20),), (dt.date(2026, 3, 1),)], "d date")
    cap = F.lit(dt.date(2026, 3, 9))
    out = [r.x for r in df.select(shift_and_clamp_date("d", 1, cap).alias("x")).collect()]
    assert out == [dt.date(2026, 3, 9), dt.date(2026, 2, 28)]
    assert [r.x for r in df.select(shift_and_clamp_date("d", 0).alias("x")).collect()] == [
        dt.date(2026, 3, 20), dt.date(2026, 3, 1)
    ]


def test_check_predicate_treats_null_as_passing(spark):
    from pyspark.sql import functions as F

    from strataflow.operators.quality import check_predicate

    df = spark.createDataFrame([(1.0,), (None,), (-2.0,)], "v double")
    assert [r.v for r in check_predicate(df, F.col("v") < 0).collect()] == [-2.0]
