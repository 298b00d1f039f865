"""Every job that has expected-result SQL returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from searchlens.plans import jobs, oracles, upkeep
from searchlens.streaming import consumers
from compare import assert_same_rows


def job(name):
    return next(getattr(m, name) for m in (jobs, upkeep, consumers) if hasattr(m, name))


@pytest.mark.parametrize("name", oracles.names())
def test_job_matches_expected_sql(spark, sf001, name):
    assert_same_rows(job(name)(spark, sf001), sf001, oracles.load(name))


@pytest.mark.parametrize("name", oracles.names())
def test_job_matches_expected_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(job(name)(spark, odd_dir), odd_dir, oracles.load(name))


@pytest.mark.parametrize("name", ["parse_requests", "trace_requests", "ingest_request_log", "top_users"])
def test_request_views_match_expected_sql_at_sf01(spark, data_root, name):
    # The larger scale holds payloads cut off inside the request body.
    import os
    folder = os.path.join(data_root, "sf0.1")
    assert_same_rows(job(name)(spark, folder), folder, oracles.load(name))
