"""Each job with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from stationflow.plans import audit_jobs, catalog_jobs, ingest_jobs, observation_jobs, planning_jobs, precipitation_jobs, registry_jobs
from stationflow.plans.reference_sql import reference_sql_by_query
from tests.compare import assert_same

JOBS = {}
for module in (catalog_jobs, planning_jobs, registry_jobs, audit_jobs, ingest_jobs, observation_jobs, precipitation_jobs):
    for name in reference_sql_by_query():
        if hasattr(module, name) and name not in JOBS:
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql_by_query()))
def test_matches_reference_sql(spark, data_dir, name, folder):
    base = f"{data_dir}/{folder}"
    assert name in JOBS, f"no job for {name}"
    assert_same(JOBS[name](spark, base), reference_sql_by_query()[name], base)
