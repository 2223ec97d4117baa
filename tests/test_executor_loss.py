"""Test that jobs that cache, sample, salt or iterate return the same result after executor loss."""

from concurrent.futures import ThreadPoolExecutor

from footfall.plans.browsing.pages import paged_event_export
from footfall.plans.graphs.identities import identity_stitching
from footfall.plans.lookups.users import recent_list_lookups
from footfall.streaming.boards import maintain_live_boards
from footfall.streaming.consumer import consume_to_event_table
from tests.support.faults import losing_executors
from tests.support.oracle import assert_matches_sql

JOBS = [
    consume_to_event_table,
    identity_stitching,
    maintain_live_boards,
    paged_event_export,
    recent_list_lookups,
]


def test_jobs_recover_from_lost_shuffle_output_and_cached_blocks(spark, awkward_dir):
    def check(job):
        assert_matches_sql(job, job(spark, awkward_dir), awkward_dir)

    with losing_executors(spark), ThreadPoolExecutor(len(JOBS)) as pool:
        list(pool.map(check, JOBS))
