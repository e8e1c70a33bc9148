"""Load planning and run monitoring: SQL parity and the backfill rules on made-up requests."""

from __future__ import annotations

import datetime as dt

import pytest

from strataflow.operators import planning
from strataflow.plans import planning as jobs
from tests.conftest import duck
from tests.helpers import check

NAMES = [
    "plan_load_dates",
    "batch_load_dates",
    "api_request_urls",
    "partition_paths",
    "missing_planned_objects",
    "run_completeness",
    "run_summary",
]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, tables_dir, con, name):
    assert check(getattr(jobs, name)(spark, tables_dir), con, getattr(jobs, name.upper() + "_SQL")) > 0


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    check(getattr(jobs, name)(spark, odd_dir), duck(odd_dir), getattr(jobs, name.upper() + "_SQL"))


RUNS = "run_id bigint, coin_id string, ds date, run_backfill boolean, backfill_days int, backfill_complete boolean"
TODAY = dt.date(2026, 3, 10)


def _d(s):
    return dt.date.fromisoformat(s)


def _plan(spark, rows):
    df = spark.createDataFrame(rows, RUNS)
    out = planning.plan_dates(df, TODAY).orderBy("run_id", "position").collect()
    per_run: dict[int, list] = {}
    for r in out:
        per_run.setdefault(r.run_id, []).append(r)
    return per_run


def test_backfill_rules(spark):
    plans = _plan(
        spark,
        [
            (1, "a", _d("2026-03-10"), None, None, False),
            (2, "a", _d("2026-03-01"), True, 2, False),
            (3, "a", _d("2026-03-10"), True, 1, False),
            (4, "a", _d("2026-03-10"), True, 0, False),
            (5, "a", _d("2026-03-10"), False, 30, False),
            (6, "a", _d("2026-03-10"), True, 30, True),
            (7, "a", _d("2026-03-20"), None, None, True),
            (8, "a", _d("2026-03-10"), True, -3, False),
        ],
    )
    one = [r.as_of_date for r in plans[1]]
    assert len(one) == 30 and one[0] == _d("2026-03-08") and one[-1] == _d("2026-02-07")
    assert [r.position for r in plans[1]] == list(range(30))
    assert [r.as_of_date for r in plans[2]] == [_d("2026-02-28"), _d("2026-02-27")]
    assert [r.as_of_date for r in plans[3]] == [_d("2026-03-08")]
    assert 4 not in plans and 8 not in plans
    assert [(r.as_of_date, r.backfill) for r in plans[5]] == [(_d("2026-03-10"), False)]
    assert [r.as_of_date for r in plans[6]] == [_d("2026-03-10")]
    assert [r.as_of_date for r in plans[7]] == [_d("2026-03-20")]


def test_batches_and_requests(spark):
    df = spark.createDataFrame([(1, "Coin 7", _d("2026-03-10"), None, None, False)], RUNS)
    plan = planning.plan_dates(df, TODAY)
    sizes = {}
    for r in planning.batch_dates(plan).collect():
        sizes[r.batch_id] = sizes.get(r.batch_id, 0) + 1
    assert sizes == {0: 20, 1: 10}
    req = planning.request_urls(plan, "https://host.example//").orderBy("position").first()
    assert req.url == "https://host.example/api/v3/coins/Coin 7/history"
    assert req.date_param == "2026-03-08"
    paths = planning.partition_paths(plan).orderBy("position").first()
    assert paths.bronze_key == "bronze/marketfeed/coin=Coin 7/date=2026-03-08/raw.json"
    assert paths.silver_prefix == "silver/marketfeed_history/coin=Coin 7/as_of_date=2026-03-08/"


def test_one_date_run_never_completes_a_backfill(spark, tables_dir):
    from strataflow.sources import tables

    stored = {r.run_id: r.backfill_complete for r in tables.run_requests(spark, tables_dir).collect()}
    rows = jobs.run_summary(spark, tables_dir).collect()
    assert len(rows) == len(stored)
    for r in rows:
        if r.expected <= 1:
            assert r.backfill_complete_after == stored[r.run_id]
