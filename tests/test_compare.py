"""The comparison that the other tests rest on."""

from __future__ import annotations

import pytest

from tests.compare import Rows, assert_same_rows

NAN = float("nan")


def test_null_differs_from_nan_in_a_numeric_column():
    assert_same_rows(Rows(["x"], [(None,), (NAN,), (1.0,)]), Rows(["x"], [(NAN,), (1.0,), (None,)]))
    for values in ([(None,), (None,)], [(NAN,), (NAN,)]):
        with pytest.raises(AssertionError):
            assert_same_rows(Rows(["x"], [(None,), (NAN,)]), Rows(["x"], values))


def test_repeats_order_and_names_count():
    with pytest.raises(AssertionError):
        assert_same_rows(Rows(["x"], [(1,), (1,), (2,)]), Rows(["x"], [(1,), (2,), (2,)]))
    with pytest.raises(AssertionError):
        assert_same_rows(Rows(["x"], [(1,), (2,)]), Rows(["x"], [(2,), (1,)]), ordered=True)
    with pytest.raises(AssertionError):
        assert_same_rows(Rows(["x"], []), Rows(["y"], []))
