"""Operational views against the SQL that states them."""

from __future__ import annotations

import pytest

from strataflow.plans import operations
from tests.conftest import duck
from tests.helpers import check


@pytest.mark.parametrize("name", ["coin_landing_load", "silver_layout_by_day"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, name, scale):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert check(getattr(operations, name)(spark, root), duck(root), getattr(operations, name.upper() + "_SQL")) > 0
