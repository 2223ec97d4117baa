"""Test that jobs do not read more data than necessary."""

import re
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from footfall.catalog import all_jobs
from footfall.operators.ranking import EVENT_TIME_ORDER, top_n_per_skewed_group
from footfall.sources.event_table import write_events
from tests.support.costs import measured
from tests.support.rows import (
    at,
    event,
    make_events_df,
    log_record,
    get_physical_plan,
    make_query_request,
    make_send_receipt,
    values,
    make_wire_event,
    write_tables,
)

JOBS = all_jobs()

# Interval between consecutive input rows for each streaming job.
EVENT_INTERVAL_SECONDS = {
    "consume_to_event_table": 10,
    "maintain_recent_lists": 10,
    "producer_metrics": 600,
    "stream_drop_client_retries": 900,
    "stream_inactivity_sessions": 1800,
    "stream_live_leaderboards": 10,
    "stream_user_realtime_stats": 10,
}


def make_stream_inputs(indices, interval_seconds):
    """Build rows for all three streaming sources, with one user per index and index 0 at noon."""
    times = {index: at(seconds=interval_seconds * index) for index in indices}
    return {
        "stored_events": [
            event(f"u{index}", time=time) for index, time in times.items()
        ],
        "topic_records": [
            log_record(index, make_wire_event(userId=f"u{index}"), logged_at=time)
            for index, time in times.items()
        ],
        "send_receipts": [
            make_send_receipt(index, sent_at=time) for index, time in times.items()
        ],
    }


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory):
    """Run each stream on 200 and on 2000 rows and return each run's data and output directories."""
    root = tmp_path_factory.mktemp("streamed")

    def ingest_history(name, num_rows):
        data_dir, out_dir = (
            str(root / f"{name}-{num_rows}" / part) for part in ("data", "out")
        )
        write_tables(
            data_dir,
            **make_stream_inputs(range(-num_rows, 0), EVENT_INTERVAL_SECONDS[name]),
        )
        JOBS[name](spark, data_dir, out_dir)
        return data_dir, out_dir

    cases = list(product(EVENT_INTERVAL_SECONDS, (200, 2000)))
    with ThreadPoolExecutor(6) as pool:
        return dict(zip(cases, pool.map(ingest_history, *zip(*cases))))


@pytest.mark.parametrize("name", EVENT_INTERVAL_SECONDS)
def test_single_row_batch_reads_do_not_grow_with_history(spark, streamed, name):
    def count_rows_read(history_size):
        data_dir, out_dir = streamed[name, history_size]
        with measured(spark) as baseline_cost:
            JOBS[name](spark, data_dir, out_dir)
        with measured(spark) as batch_cost:
            JOBS[name](
                spark, write_tables(data_dir, **make_stream_inputs([0], 0)), out_dir
            )
        return batch_cost.rows_read - baseline_cost.rows_read

    assert 0 < count_rows_read(2000) <= count_rows_read(200) < 100


@pytest.fixture(scope="module")
def dated_dir(spark, tmp_path_factory):
    """Create a data directory with 100 events per day for 20 days and queries over days 2 to 19."""
    data_dir = str(tmp_path_factory.mktemp("dated"))
    rows = [
        event(
            time=at(days=day, seconds=n),
            session_id="s",
            topic="t",
            partition_no=0,
            offset_no=n,
        )
        for day in range(20)
        for n in range(100)
    ]
    write_events(make_events_df(spark, rows), data_dir)
    params = {
        "user_id": "ann",
        "start_time": at(days=1, seconds=50),
        "end_time": at(days=18),
    }
    kinds = [
        "range_stats",
        "type_period",
        "user_range_count",
        "user_events",
        "period_stats",
    ]
    requests = [
        make_query_request(*args, **params, period_text="2025-03-10")
        for args in enumerate(kinds)
    ]
    return write_tables(data_dir, query_requests=requests)


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("abnormal_user_detection", 1),
        ("period_board_lookups", 2),
        ("publish_keyed_by_user", 3),
        ("range_counts_from_rollup", 1.1),
        ("range_top_types", 1.1),
        ("scheduled_hot_data_runs", 1),
        ("session_summaries", 1),
        ("stored_offset_gaps", 1),
        ("top_session_paths", 1),
        ("trailing_period_counts", 1),
        ("user_range_count_lookups", 1),
    ],
)
def test_job_and_collect_stay_within_scan_budget(spark, dated_dir, name, scans):
    with measured(spark) as cost:
        JOBS[name](spark, dated_dir).collect()
    assert cost.rows_read <= 2000 * (scans + 0.1)


def test_top_n_for_skewed_user_uses_salted_shuffle(spark):
    events_df = make_events_df(
        spark, [event(id=index) for index in range(3000)]
    ).repartition(6)
    latest_df = top_n_per_skewed_group(events_df, ["user_id"], EVENT_TIME_ORDER, 1000)
    assert re.search(
        r"Exchange hashpartitioning\(user_id#\d+, _share#", get_physical_plan(latest_df)
    )
    assert values(latest_df, "rank", "id") == [
        (rank, 3000 - rank) for rank in range(1, 1001)
    ]
