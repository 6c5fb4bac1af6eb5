"""Every job with reference SQL returns the rows DuckDB computes over the same tables."""

import os

import pytest

from crosscheck.plans import audit, consistency, delivery, derivation, ingestion, open_items, profiling, proposals, reconciliation

from .oracle import assert_same, duck

MODULES = (reconciliation, proposals, derivation, audit, profiling, ingestion, delivery, consistency, open_items)
CASES = sorted((name, case) for m in MODULES for name, case in getattr(m, "REFERENCE_SQL", {}).items())


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name,case", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, data_root, name, case, scale):
    folder = os.path.join(data_root, scale)
    job, sql = case
    assert_same(job(spark, folder), duck(folder), sql)
