"""Properties of the delete-insert upsert, on generated rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strataflow.operators import incremental
from tests.compare import multiset

GOLD = "coin_id string, as_of_date date, price_usd double, market_cap_usd double, volume_usd double"
BASE = dt.date(2026, 1, 1)

coins = st.sampled_from(["a", "b", "c", None])
days = st.integers(min_value=0, max_value=60).map(lambda n: BASE + dt.timedelta(days=n))
prices = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-5, max_value=5))
row = st.tuples(coins, days, prices, st.just(1.0), st.just(2.0))
keyed_row = st.tuples(st.sampled_from(["a", "b", "c"]), days, prices, st.just(1.0), st.just(2.0))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, data):
    return spark.createDataFrame(data, GOLD)


def _multiset(df):
    return multiset(df.collect())


@SETTINGS
@given(target=st.lists(row, max_size=12), batch=st.lists(keyed_row, max_size=8))
def test_upsert_is_idempotent(spark, target, batch):
    # a batch row with a null key part never matches, so it is inserted again on
    # every run: idempotence is a property of batches with complete keys
    t, b = _frame(spark, target), _frame(spark, batch)
    once = incremental.delete_insert(t, b)
    twice = incremental.delete_insert(once, b)
    assert _multiset(once) == _multiset(twice)


@SETTINGS
@given(
    history=st.dictionaries(st.tuples(st.sampled_from(["a", "b", "c"]), days), prices, max_size=20),
    changes=st.dictionaries(st.tuples(st.sampled_from(["a", "b", "c"]), days), prices, max_size=10),
)
def test_incremental_equals_full_build_when_changes_are_recent(spark, history, changes):
    gold_rows = [(c, d, p, 1.0, 2.0) for (c, d), p in history.items()]
    gold = _frame(spark, gold_rows)
    cutoff = incremental.cutoff_date(gold, 35)
    recent = {k: v for k, v in changes.items() if k[1] >= cutoff}
    silver_map = {**history, **recent}
    silver = _frame(spark, [(c, d, p, 1.0, 2.0) for (c, d), p in silver_map.items()])
    inc = incremental.delete_insert(gold, incremental.lookback_batch(silver, cutoff))
    assert _multiset(inc) == _multiset(silver)
