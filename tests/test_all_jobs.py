"""Test that every job matches its reference SQL, handles empty input and avoids cross joins."""

import pytest

from footfall.catalog import all_jobs, get_reference_sql
from tests.support.oracle import assert_matches_sql
from tests.support.rows import get_physical_plan

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]

# Expected row counts for jobs that return rows even when their input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "data_flow_debug_report": 1,
    "event_page": 1,
    "event_table_schema_check": 28,
    "hot_data_report": 3,
    "storage_validation_report": 1,
    "sync_serving_stores": 4,
    "total_events": 1,
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["usual", "awkward"])
def test_job_matches_reference_sql(
    request, side_by_side, spark, usual_dir, awkward_dir, name, tables
):
    def check(name, tables):
        data_dir = usual_dir if tables == "usual" else awkward_dir
        result_df = JOBS[name](spark, data_dir)
        assert_matches_sql(JOBS[name], result_df, data_dir)
        assert not any(
            join in get_physical_plan(result_df) for join in ("Cartesian", "NestedLoop")
        )

    side_by_side(request, check)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(request, side_by_side, spark, empty_dir, name):
    def check(name):
        assert len(
            JOBS[name](spark, empty_dir).collect()
        ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

    side_by_side(request, check)
