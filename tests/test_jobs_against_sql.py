"""Every job with a reference SQL query must match its results without using a Cartesian product."""

from __future__ import annotations

import re

import pytest

from gradeloom.plans import all_jobs, get_reference_sql
from tests.support import assert_matches_sql, get_query_plan, settings

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), name, sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_in_non_utc_time_zone(
    spark, awkward_dir, as_if_large, name
):
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        result_df = JOBS[name](spark, awkward_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(result_df)
        )
        assert_matches_sql(result_df, name, awkward_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), name, empty_dir)
