"""Each job with a checking statement returns exactly what the DuckDB statement returns."""

from __future__ import annotations

import pytest

from riskloom import jobs
from riskloom.plans.sql_checks import ORACLE_SQL
from sql_compare import differences


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_checking_sql(spark, odd_dir, name):
    result = getattr(jobs, name)(spark, odd_dir)
    assert differences(result, odd_dir, ORACLE_SQL[name]) == []
