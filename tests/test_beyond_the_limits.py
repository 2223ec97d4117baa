"""Test that jobs return the same results on the fallback code paths for very large tables."""

import pytest

from footfall.catalog import all_jobs
from footfall.operators import bloom, joins, ordering, ranking
from tests.support.oracle import assert_matches_sql

JOBS = all_jobs()
JOBS_WITH_FALLBACK = [
    "click_position_grid",
    "cursor_page_lookups",
    "deduplicate_event_table",
    "event_page_lookups",
    "latest_events_per_type",
    "log_table_reconciliation",
    "period_board_lookups",
    "purchase_attribution",
    "query_cache_audit",
    "range_counts_from_rollup",
    "recent_list_lookups",
    "repair_event_table_from_log",
    "top_session_paths",
    "top_snapshot_lookups",
    "user_event_lookups",
    "user_prefix_lookups",
    "user_range_event_lookups",
]


@pytest.fixture(scope="module", autouse=True)
def tiny_limits():
    """Lower limits to disable broadcasts, saturate Bloom filters and force many window slices."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "BROADCAST_ROWS", 0)
        patch.setattr(bloom, "BROADCAST_WORDS", 1)
        patch.setattr(ordering, "ROWS_PER_SLICE", 100)
        patch.setattr(ranking, "ROWS_PER_SHARE", 1)
        yield


@pytest.mark.parametrize("name", JOBS_WITH_FALLBACK)
def test_job_matches_reference_sql(request, side_by_side, spark, awkward_dir, name):
    def check(name):
        assert_matches_sql(JOBS[name], JOBS[name](spark, awkward_dir), awkward_dir)

    side_by_side(request, check)
