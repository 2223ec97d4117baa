"""Tests for how streaming jobs handle late and out-of-order rows."""

import pytest

from footfall.streaming.boards import LiveLeaderboards, maintain_live_boards
from footfall.streaming.hourly_counts import stream_hourly_counts_with_late_rows
from footfall.streaming.login_alerts import stream_login_failure_alerts
from footfall.streaming.notifications import stream_notification_clicks
from footfall.streaming.recent_lists import maintain_recent_lists
from footfall.streaming.retries import stream_drop_client_retries
from footfall.streaming.visits import stream_inactivity_sessions
from tests.support.rows import at, event, log_record, values, write_tables

MIDNIGHT = 12 * 60


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends rows and reruns a streaming job on the same directories."""

    def append_and_run(job, rows, table_name="stored_events"):
        return job(
            spark,
            write_tables(tmp_path / "data", **{table_name: rows}),
            str(tmp_path / "out"),
        )

    return append_and_run


def test_expired_buckets_are_evicted_from_leaderboards(spark, tmp_path, feed):
    def ingest_and_get_hourly_buckets(*event_times):
        leaderboards_df = feed(
            maintain_live_boards, [event(time=time) for time in event_times]
        )
        return [
            bucket
            for (bucket,) in values(
                leaderboards_df.filter("board = 'hourly'"), "bucket"
            )
        ]

    assert ingest_and_get_hourly_buckets(at(), at(hours=24, minutes=30)) == [
        "2025-03-11-12"
    ]
    assert ingest_and_get_hourly_buckets(at(minutes=30)) == [
        "2025-03-10-12",
        "2025-03-11-12",
    ]
    assert ingest_and_get_hourly_buckets(at(days=9)) == ["2025-03-19-12"]
    stored_df = LiveLeaderboards(spark, str(tmp_path / "out")).table.read()
    assert values(stored_df, "board", "event_count") == [
        ("daily", 1),
        ("hourly", 1),
        ("type", 4),
        ("user", 4),
    ]


def test_recent_list_is_restored_by_late_event_and_expires_after_inactivity(feed):
    def ingest_and_get_lists(*rows):
        return values(feed(maintain_recent_lists, rows), "user_id", "list_pos", "id")

    assert ingest_and_get_lists(event(id=1), event(id=3, time=at(hours=48))) == [
        ("ann", 1, 3)
    ]
    assert ingest_and_get_lists(event(id=2, time=at(hours=24))) == [
        ("ann", 1, 3),
        ("ann", 2, 2),
        ("ann", 3, 1),
    ]
    assert ingest_and_get_lists(
        event("bob", id=4, time=at(hours=72, microseconds=1))
    ) == [("bob", 1, 4)]


def test_write_to_full_list_inserts_one_entry_and_evicts_one(spark, tmp_path, feed):
    feed(maintain_recent_lists, [event(id=event_id) for event_id in range(100)])
    lists_df = feed(maintain_recent_lists, [event(id=100)])
    assert values(lists_df, "list_pos", "id") == [
        (position, 101 - position) for position in range(1, 101)
    ]
    last_batch_dir = max((tmp_path / "out" / "recent_lists").glob("batches=*"))
    assert values(spark.read.parquet(str(last_batch_dir)), "id") == [(0,), (100,)]


def test_late_event_merges_multi_day_session_with_next_session(feed):
    long_session_events = [event(time=at(minutes=20 * step)) for step in range(301)]
    assert (
        feed(
            stream_inactivity_sessions,
            [*long_session_events, event(time=at(minutes=6030))],
        ).count()
        == 2
    )
    sessions_df = feed(
        stream_inactivity_sessions, [event("ann", "purchase", at(minutes=6001))]
    )
    assert values(sessions_df) == [("ann", at(), at(minutes=6030), 303, 1)]


def test_late_record_can_become_original_or_merge_retry_chains(feed):
    def ingest_and_deduplicate(*minutes):
        rows = [
            log_record(minute, "same", logged_at=at(minutes=MIDNIGHT + minute))
            for minute in minutes
        ]
        return values(
            feed(stream_drop_client_retries, rows, "topic_records"),
            "offset_no",
            "retries",
        )

    assert ingest_and_deduplicate(5, 25) == [(5, 0), (25, 0)]
    assert ingest_and_deduplicate(-5, 15, 25) == [(-5, 3)]


def test_click_matches_notification_across_midnight_in_either_arrival_order(feed):
    def make_notification(kind, notice_id, minute):
        return event(
            "ann",
            f"NOTIFICATION_{kind}",
            at(minutes=MIDNIGHT + minute),
            {"notice_id": notice_id},
        )

    feed(
        stream_notification_clicks,
        [
            make_notification("CLICKED", "a", 30),
            make_notification("RECEIVED", "b", -30),
        ],
    )
    feed(
        stream_notification_clicks,
        [
            make_notification("RECEIVED", "a", -30),
            make_notification("RECEIVED", "c", -31),
        ],
    )
    result_df = feed(
        stream_notification_clicks,
        [make_notification("CLICKED", "b", 5), make_notification("CLICKED", "c", 30)],
    )
    assert values(result_df, "notice_id", "clicked_at") == [
        ("a", at(minutes=MIDNIGHT + 30)),
        ("b", at(minutes=MIDNIGHT + 5)),
        ("c", None),
    ]


def test_fifth_login_failure_triggers_alert_across_midnight(feed):
    def ingest_and_get_alerts(*minutes):
        rows = [
            event(
                f"u{minute % 2}",
                "LOGIN_FAILURE",
                at(minutes=MIDNIGHT + minute),
                ip_address="192.0.2.7",
            )
            for minute in minutes
        ]
        return values(
            feed(stream_login_failure_alerts, rows),
            "window_start",
            "failures",
            "user_count",
        )

    assert ingest_and_get_alerts(-5, -4, -3, -2, -2, 5) == []
    assert ingest_and_get_alerts(4) == [(at(minutes=MIDNIGHT - 5), 5, 2)]


def test_late_events_are_counted_separately_and_copied_to_side_output(
    spark, tmp_path, feed
):
    rows = [
        event(id=1, processed_time=at(hours=2, microseconds=-1)),
        event(id=2, processed_time=at(hours=2)),
        event(id=3, time=at(days=2000), processed_time=at()),
    ]
    counts_df = feed(stream_hourly_counts_with_late_rows, rows)
    assert values(counts_df) == [
        (at(), "PAGE_VIEW", 1, 1, 2),
        (at(days=2000), "PAGE_VIEW", 1, 0, 1),
    ]
    assert values(spark.read.parquet(str(tmp_path / "out" / "late_events")), "id") == [
        (2,)
    ]
