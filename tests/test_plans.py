"""Physical plans: one scan per input where the work allows it, no pair-producing joins."""

from __future__ import annotations

import pytest

from strataflow.plans import bronze, reconcile, silver
from tests.compare import plan_text


@pytest.mark.parametrize(
    "job",
    [
        bronze.audit_bronze_layer,
        bronze.unparseable_bronze_objects,
        reconcile.grain_duplicates,
        reconcile.declared_min_violations,
        reconcile.bronze_silver_reconciliation,
    ],
    ids=lambda j: j.__name__,
)
def test_no_json_text_is_shuffled(spark, small_dir, job):
    details = plan_text(job(spark, small_dir)).split("\n\n")
    exchanges = [d for d in details if "Exchange" in d.split("\n")[0]]
    assert exchanges
    assert not [d for d in exchanges if "market_data#" in d or "body#" in d]
    partial = [d for d in details if "Aggregate" in d.split("\n")[0] and "max(struct(" in d]
    assert partial and not [d for d in partial if "market_data, market_data#" in d or "body, body#" in d]


@pytest.mark.parametrize(
    "job",
    [bronze.audit_bronze_layer, bronze.unparseable_bronze_objects, reconcile.bronze_silver_reconciliation],
    ids=lambda j: j.__name__,
)
def test_landings_are_scanned_once(spark, small_dir, job):
    details = plan_text(job(spark, small_dir)).split("\n\n")
    landed_scans = [d for d in details if "Scan parquet" in d and "landed_objects.parquet" in d]
    assert len(landed_scans) == 1
