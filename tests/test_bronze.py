"""Bronze jobs against the SQL that states their results, plus the checks SQL cannot state."""

from __future__ import annotations

import json

import pytest

from strataflow.plans import bronze
from tests.compare import assert_same_rows, plan_text, spark_rows, sql_rows
from tests.conftest import duck
from tests.helpers import check

ORACLE_JOBS = [
    "current_bronze_objects",
    "late_landings",
    "unparseable_bronze_objects",
    "audit_bronze_layer",
    "object_path_keys",
    "usd_measures",
]


@pytest.mark.parametrize("name", ORACLE_JOBS)
def test_job_matches_sql(spark, tables_dir, con, name):
    df = getattr(bronze, name)(spark, tables_dir)
    assert check(df, con, getattr(bronze, name.upper() + "_SQL")) > 0


@pytest.mark.parametrize("name", ORACLE_JOBS)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(bronze, name)(spark, odd_dir)
    check(df, duck(odd_dir), getattr(bronze, name.upper() + "_SQL"))


def test_unparseable_covers_every_problem(spark, tables_dir):
    problems = {r.problem for r in bronze.unparseable_bronze_objects(spark, tables_dir).collect()}
    assert {"empty", "invalid_json", "no_market_data", "missing_measure", "bad_date"} <= problems


def _same_json(text):
    return None if text is None else json.dumps(json.loads(text), sort_keys=True)


def test_null_rows_match_sql_with_payload_as_json(spark, tables_dir, con):
    actual = spark_rows(bronze.bronze_null_rows(spark, tables_dir))
    expected = sql_rows(con, bronze.BRONZE_NULL_ROWS_SQL)
    assert_same_rows(actual.mapped("payload", _same_json), expected.mapped("payload", _same_json))
    assert actual.values


def test_bronze_stage_view_is_queryable(spark, tables_dir):
    df = bronze.bronze_stage(spark, tables_dir)
    n = spark.sql("SELECT count(*) AS n FROM bronze_stage").first().n
    assert n == df.count() > 0
    assert df.columns == [
        "coin_id", "as_of_date", "ingested_at", "price_usd", "market_cap_usd", "volume_usd", "payload"
    ]


def test_market_data_payload_is_exact_text(spark, odd_dir):
    from strataflow.sources import tables

    payload = {r.landing_id: r.payload for r in bronze.market_data_payload(spark, odd_dir).collect()}
    bodies = {r.landing_id: r.body for r in tables.landed_objects(spark, odd_dir).collect()}
    assert set(payload) == set(bodies)
    for lid, body in bodies.items():
        try:
            doc = json.loads(body)
        except ValueError:
            doc = None
        md = doc.get("market_data") if isinstance(doc, dict) else None
        if md is None:
            assert payload[lid] is None
        else:
            assert payload[lid] in body
            assert json.loads(payload[lid]) == md


def test_approx_keys_within_five_percent(spark, tables_dir, con):
    approx = {r.as_of_date: r.approx_coins for r in bronze.approx_keys_per_day(spark, tables_dir).collect()}
    exact = dict(con.execute(bronze.APPROX_KEYS_PER_DAY_SQL).fetchall())
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_current_objects_ship_no_body_through_the_shuffle(spark, tables_dir):
    from strataflow.operators import current
    from strataflow.sources import tables
    plan = plan_text(current.current_objects(tables.landed_objects(spark, tables_dir)))
    assert "partial_max" in plan
    exchanges = [block for block in plan.split("\n\n") if ") Exchange" in block]
    assert exchanges
    for block in exchanges:
        assert "body#" not in block


def test_bronze_stage_rows_match_sql(spark, tables_dir, con):
    actual = spark_rows(bronze.bronze_stage(spark, tables_dir).drop("ingested_at"))
    sql = "WITH " + bronze._CURRENT_SQL + """
SELECT coin_id, as_of_date, price_usd, market_cap_usd, volume_usd,
       CASE WHEN md IS NULL OR json_type(md) = 'NULL' THEN NULL ELSE CAST(md AS VARCHAR) END AS payload
FROM typed WHERE NOT is_empty
"""
    assert_same_rows(actual.mapped("payload", _same_json), sql_rows(con, sql).mapped("payload", _same_json))
