"""Every job that SQL can state exactly, compared with its DuckDB statement
on the small dirty tables (nulls, repeated deliveries, spelling variants)."""

from __future__ import annotations

import pytest

from compare import assert_same
from crashlens import jobs, oracles


@pytest.mark.parametrize("name", oracles.names())
def test_job_matches_reference_sql(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, oracles.statement(name), digits=6)


def test_reports_match_on_smallest_scale(spark, sf001):
    for name in ("locality_report", "vehicle_report", "weather_report"):
        assert_same(getattr(jobs, name)(spark, sf001), sf001, oracles.statement(name), ordered=True)
