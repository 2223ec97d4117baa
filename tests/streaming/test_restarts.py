"""Tests that streaming results are independent of input order, batching and restarts."""

import inspect
import random

import pytest

from footfall.catalog import all_jobs, get_reference_sql
from footfall.streaming.runner import TriggerConfig
from tests.support.awkward import awkward_tables
from tests.support.oracle import assert_matches_sql
from tests.support.rows import uncommit_last_batch, write_tables

STREAMING_JOBS = {
    name: job
    for name, job in all_jobs().items()
    if "pace" in inspect.signature(job).parameters and get_reference_sql(job)
}
NUM_PARTS = 3


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_matches_reference_sql_with_out_of_order_input_and_batch_replay(
    request, side_by_side, spark, tmp_path, name
):
    def check_job(name):
        job_dir = tmp_path / name
        data_dir = str(job_dir / "data")
        out_dir = str(job_dir / "out")
        shuffled_tables = {
            table_name: random.Random(1).sample(rows, len(rows))
            for table_name, rows in awkward_tables().items()
        }

        def write_part(part_index):
            write_tables(
                data_dir,
                **{
                    table_name: rows[part_index::NUM_PARTS]
                    for table_name, rows in shuffled_tables.items()
                }
            )

        write_part(0)
        write_part(1)
        STREAMING_JOBS[name](spark, data_dir, out_dir, TriggerConfig(files_per_batch=1))
        uncommit_last_batch(out_dir)
        write_part(2)
        result_df = STREAMING_JOBS[name](
            spark, data_dir, out_dir, TriggerConfig(files_per_batch=1)
        )
        assert_matches_sql(STREAMING_JOBS[name], result_df, data_dir)

    side_by_side(request, check_job)
