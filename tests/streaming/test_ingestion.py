"""Tests for collector and consumer output, including recovery from interruptions."""

import json
import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, reflect

from footfall.operators.intake import committed_offsets
from footfall.plans.behaviour.engagement import search_term_report
from footfall.plans.collector.keyed_publisher import publish_keyed_by_user
from footfall.plans.collector.outcomes import batch_request_outcomes
from footfall.plans.collector.validation import strict_validation_errors
from footfall.plans.maintenance.deduplication import deduplicate_event_table
from footfall.plans.statistics.event_types import total_events
from footfall.sources.append_table import AppendTable
from footfall.sources.event_table import read_events
from footfall.sources.tables import read_table
from footfall.streaming.collector import (
    ConfirmedEventPublisher,
    EventPublisher,
    collect_and_publish,
    stream_critical_event_lane,
)
from footfall.streaming.consumer import (
    Consumer,
    consume_to_event_table,
    resume_consumer_after_stop,
)
from footfall.streaming.end_to_end import collect_store_query_end_to_end
from footfall.streaming.memory import DeduplicationLedger
from footfall.streaming.monitoring import stream_progress_monitor
from footfall.streaming.runner import TriggerConfig, await_all, start, stream_table
from tests.support.corruption import EDGE_CASE_PAYLOADS
from tests.support.faults import Crash, inject_crash
from tests.support.rows import (
    at,
    get_data_file_mtimes,
    event,
    make_table_df,
    log_record,
    make_collect_request,
    values,
    make_wire_event,
    write_tables,
)


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.3)


def test_collector_publishes_once_and_stores_rejected_requests(
    spark, tmp_path, data, out
):
    batch_request = make_collect_request(
        1,
        [
            make_wire_event(eventType="purchase", eventData={"a": [1]}),
            make_wire_event(source=""),
            make_wire_event(),
        ],
    )
    write_tables(
        data,
        collect_requests=[
            batch_request,
            batch_request,
            make_collect_request(2, "{cut off"),
        ],
    )
    collect_and_publish(spark, data, out)
    published_mtimes = get_data_file_mtimes(tmp_path / "out" / "topics")
    write_tables(data, collect_requests=[batch_request])
    result_df = collect_and_publish(spark, data, out)
    assert values(result_df, "event_pos", "topic", "critical") == [
        (0, "purchase", True),
        (2, "pageview", False),
    ]
    assert get_data_file_mtimes(tmp_path / "out" / "topics") == published_mtimes
    (message,) = (
        json.loads(path.read_text())
        for path in published_mtimes
        if "topic=purchase" in path.parts
    )
    assert (message["msg_key"], json.loads(message["msg_value"])["eventData"]) == (
        "1:0",
        {"a": [1]},
    )
    assert values(spark.read.parquet(f"{out}/rejected_requests"), "body", "errors") == [
        (batch_request["body"], [(1, "source", "Source cannot be empty")]),
        ("{cut off", [(-1, "body", "Unreadable")]),
    ]


def test_edge_case_payloads_reach_table_and_topic_unchanged(spark, data, out):
    template = json.dumps(make_wire_event(eventType="SEARCH", eventData="@"))
    body = ",".join(
        template.replace('"@"', payload) for payload in ["null", *EDGE_CASE_PAYLOADS]
    )
    batch_request = make_collect_request(1, f"[{body}]", "/collect/batch")
    write_tables(data, collect_requests=[batch_request], send_receipts=[])
    collect_store_query_end_to_end(spark, data, out)
    stored_payloads = values(read_events(spark, out), "event_data")
    assert stored_payloads == [(None,), *sorted(zip(EDGE_CASE_PAYLOADS))]
    messages = "".join(
        text for (text,) in values(publish_keyed_by_user(spark, out), "msg_value")
    )
    assert all(payload in messages for payload in EDGE_CASE_PAYLOADS)
    assert values(search_term_report(spark, out), "term") == [("deep",)]
    assert values(batch_request_outcomes(spark, data), "total_events", "status") == [
        (9, "PARTIAL")
    ]
    assert strict_validation_errors(spark, data).isEmpty()


def test_consumer_skips_records_already_in_deduplicated_table(
    spark, tmp_path, data, out
):
    write_tables(
        data,
        topic_records=[log_record(offset, make_wire_event()) for offset in (0, 1, 3)],
    )
    consume_to_event_table(spark, data, out)
    compacted_dir = str(tmp_path / "compacted")
    deduplicate_event_table(spark, out, compacted_dir)
    write_tables(
        data, topic_records=[log_record(offset, make_wire_event()) for offset in (2, 4)]
    )
    stored_df = consume_to_event_table(spark, data, compacted_dir)
    assert values(stored_df, "offset_no") == [(0,), (1,), (2,), (3,), (4,)]


def test_query_failure_stops_all_queries_in_follow_mode(spark, data, out):
    def fail_batch(batch_df, batch_id):
        raise Crash

    trigger = TriggerConfig(follow=True, flush_seconds=1)
    events_df = stream_table(
        spark, write_tables(data, stored_events=[event()]), "stored_events", trigger
    )
    healthy_query = start(
        events_df, lambda batch_df, batch_id: None, out, "healthy", trigger
    )
    watchdog = threading.Timer(60, healthy_query.stop)
    watchdog.start()
    with pytest.raises(StreamingQueryException):
        await_all(healthy_query, start(events_df, fail_batch, out, "failing", trigger))
    assert watchdog.is_alive() and not healthy_query.isActive
    watchdog.cancel()


def test_json_files_are_ingested_once_regardless_of_age(spark, tmp_path, data, out):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    (landing_dir / "new.json").write_text(
        json.dumps([make_wire_event(), make_wire_event(userId="bob")], indent=1)
    )
    collect_and_publish(spark, data, out, json_dir=str(landing_dir))
    (landing_dir / "old.json").write_text(
        json.dumps(make_wire_event(userId="cyd"), indent=1)
    )
    os.utime(landing_dir / "old.json", (0, time.time() - 400 * 86_400))
    published_df = collect_and_publish(spark, data, out, json_dir=str(landing_dir))
    assert values(published_df, "user_id") == [("ann",), ("bob",), ("cyd",)]


@pytest.mark.parametrize(
    "step", [(AppendTable, "append", 1), (DeduplicationLedger, "record", 0)]
)
def test_consumer_recovers_from_mid_batch_crash(spark, data, out, step):
    records = [
        log_record(0, make_wire_event()),
        log_record(1, make_wire_event()),
        log_record(2, "{"),
        log_record(3, None),
    ]
    write_tables(data, topic_records=records)
    with inject_crash(*step), pytest.raises(StreamingQueryException):
        consume_to_event_table(spark, data, out)
    write_tables(
        data,
        topic_records=[
            *records,
            log_record(4, make_wire_event(eventTime="2001-01-01T00:00:00")),
        ],
    )
    consume_to_event_table(spark, data, out)
    assert values(read_events(spark, out), "id", "offset_no") == [
        (1, 0),
        (2, 1),
        (3, 4),
    ]
    assert values(total_events(spark, out)) == [(3,)]
    quarantined_df = spark.read.parquet(f"{out}/quarantined_records")
    assert values(quarantined_df, "offset_no", "errors") == [
        (2, [("event", "Malformed")])
    ]


def test_raw_message_is_cached_only_for_rejected_records(spark, out):
    batch_df = make_table_df(
        spark, "topic_records", [log_record(0, make_wire_event()), log_record(1, "[]")]
    )
    with Consumer(spark, out).new_records(batch_df, 0) as records_df:
        assert values(records_df, "outcome", "msg_value") == [
            ("rejected", "[]"),
            ("stored", None),
        ]


def test_edge_case_records_are_stored_dropped_or_quarantined_verbatim(spark, data, out):
    # The invalid messages are synthetic.
    null_user_message = json.dumps(make_wire_event(userId=None))
    messages = [make_wire_event(), None, "", "null", "{cut off", null_user_message]
    records = [
        log_record(*record_args)
        for record_args in [*enumerate(messages), (0, "[]"), (None, make_wire_event())]
    ]
    stored_df = consume_to_event_table(
        spark, write_tables(data, topic_records=records * 2), out
    )
    assert values(stored_df, "offset_no", "user_id") == [(None, "ann"), (0, "ann")]
    assert values(
        spark.read.parquet(f"{out}/quarantined_records"), "offset_no", "msg_value"
    ) == [
        (0, "[]"),
        (4, "{cut off"),
        (5, null_user_message),
    ]


def test_consumer_stores_newly_arrived_records_in_follow_mode(spark, data, out):
    write_tables(data, topic_records=[log_record(0, make_wire_event())])
    consumer = Consumer(spark, out)
    trigger = TriggerConfig(follow=True, flush_seconds=1)
    query = consumer.start(stream_table(spark, data, "topic_records", trigger), trigger)
    try:
        query.processAllAvailable()
        write_tables(
            data,
            topic_records=[
                log_record(0, make_wire_event()),
                log_record(1, make_wire_event()),
            ],
        )
        wait_until(lambda: consumer.events.note(1) is not None)
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(consumer.events.read(), "offset_no") == [(0,), (1,)]


def test_resumed_consumer_appends_only_backlog(spark, tmp_path, data, out):
    records = [
        log_record(offset, "{" if offset == 4 else make_wire_event())
        for offset in range(6)
    ]
    records += [log_record(0, make_wire_event(eventTime=None), partition_no=1)] * 2
    existing_events = [
        event(id=70, topic="other", partition_no=0, offset_no=3),
        event(id=5, topic="other", partition_no=None, offset_no=5),
    ]
    commits = [
        {
            "topic": "other",
            "partition_no": 0,
            "next_offset": offset,
            "committed_at": at(minutes=minute),
        }
        for offset, minute in [(5, 0), (1, 1), (2, 1)]
    ]
    write_tables(
        data,
        topic_records=records,
        stored_events=existing_events,
        offset_commits=commits,
    )
    appended_df = resume_consumer_after_stop(spark, data, out)
    assert values(appended_df, "partition_no", "offset_no", "event_time") == [
        (0, 2, at()),
        (0, 5, at()),
        (1, 0, at(seconds=2)),
    ]
    merged_df = read_events(spark, out)
    assert values(merged_df, "id") == [(5,), (70,), (71,), (72,), (73,)]
    assert values(merged_df)[:2] == values(read_events(spark, data))
    assert values(spark.read.parquet(f"{out}/quarantined_records"), "offset_no") == [
        (4,)
    ]

    write_tables(
        data,
        topic_records=[*records[:3], log_record(1, make_wire_event(), partition_no=1)],
    )
    assert resume_consumer_after_stop(spark, data, out).count() == 4
    offsets_df = committed_offsets(read_table(spark, out, "offset_commits"))
    assert values(offsets_df) == [("other", 0, 6), ("other", 1, 2)]

    write_tables(out, topic_records=records)
    assert resume_consumer_after_stop(spark, out, str(tmp_path / "again")).isEmpty()


def test_in_place_resume_reuses_native_layout_table_without_copying(
    spark, tmp_path, data, out
):
    records = [log_record(offset, make_wire_event()) for offset in range(4)]
    consume_to_event_table(spark, write_tables(data, topic_records=records[:2]), out)
    original_mtimes = get_data_file_mtimes(out)
    write_tables(out, topic_records=records, offset_commits=[])
    for _ in range(2):
        appended_df = resume_consumer_after_stop(
            spark, out, str(tmp_path / "next"), in_place=True
        )
        assert values(appended_df, "offset_no") == [(2,), (3,)]
    assert values(read_events(spark, out), "id", "offset_no") == [
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 3),
    ]
    assert original_mtimes.items() <= get_data_file_mtimes(out).items()
    assert not (tmp_path / "next" / "stored_events.parquet").exists()


def test_stalled_ordinary_lane_does_not_block_confirmations(
    monkeypatch, spark, data, out
):
    write_tables(
        data,
        collect_requests=[
            make_collect_request(
                1, [make_wire_event(), make_wire_event(eventType="CHECKOUT")]
            )
        ],
    )
    resume_signal = threading.Event()
    original_write = EventPublisher.write

    def write_with_stall(publisher, batch_df, batch_id):
        if publisher.name == "ordinary":
            resume_signal.wait()
        original_write(publisher, batch_df, batch_id)

    monkeypatch.setattr(EventPublisher, "write", write_with_stall)
    confirmations = ConfirmedEventPublisher(spark, out).confirmations
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream_critical_event_lane, spark, data, out)
        try:
            wait_until(
                lambda: values(confirmations.read(), "request_id", "event_pos")
                == [(1, 1)]
            )
            assert EventPublisher(spark, out).events.read().isEmpty()
        finally:
            resume_signal.set()
    assert values(future.result(), "event_pos", "lane") == [
        (0, "ordinary"),
        (1, "confirmed"),
    ]


def test_queued_ordinary_lane_tasks_do_not_starve_confirmations(
    monkeypatch, spark, data, out
):
    write_tables(
        data,
        collect_requests=[
            make_collect_request(1, make_wire_event(eventType="CHECKOUT"))
        ],
    )
    context = spark.sparkContext
    original_write = EventPublisher.write
    slow_job_done = threading.Event()

    def write_with_slow_job(publisher, batch_df, batch_id):
        if publisher.name == "confirmed":
            wait_until(lambda: context.statusTracker().getJobIdsForGroup("slow"))
            return original_write(publisher, batch_df, batch_id)
        original_write(publisher, batch_df, batch_id)
        context.setJobGroup(
            "slow", "two minutes of tasks for every slot", interruptOnCancel=True
        )
        sleep_expr = reflect(lit("java.lang.Thread"), lit("sleep"), col("id") % 2 + 200)
        num_tasks = 600 * os.cpu_count()
        with suppress(Py4JJavaError):
            spark.range(num_tasks, numPartitions=num_tasks).select(sleep_expr).collect()
        slow_job_done.set()

    monkeypatch.setattr(EventPublisher, "write", write_with_slow_job)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream_critical_event_lane, spark, data, out)
        try:
            wait_until(
                lambda: ConfirmedEventPublisher(spark, out).confirmations.note(0)
                is not None,
                60,
            )
            assert not slow_job_done.is_set()
        finally:
            context.cancelJobGroup("slow")
    assert values(future.result(), "lane") == [("confirmed",)]


def test_each_lane_runs_independently(spark, data, out):
    write_tables(
        data,
        collect_requests=[
            make_collect_request(
                1, [make_wire_event(), make_wire_event(eventType="CHECKOUT")]
            )
        ],
    )
    for lane, expected in [("ordinary", [(0,)]), ("confirmed", [(0,), (1,)])]:
        result_df = stream_critical_event_lane(spark, data, out, lane=lane)
        assert values(result_df, "event_pos") == expected


def test_failed_write_is_not_confirmed(spark, data, out):
    write_tables(
        data,
        collect_requests=[
            make_collect_request(1, make_wire_event(eventType="PURCHASE"))
        ],
    )
    publisher = ConfirmedEventPublisher(spark, out)
    with inject_crash(EventPublisher, "write"), pytest.raises(StreamingQueryException):
        publisher.start(data, TriggerConfig()).awaitTermination()
    assert publisher.confirmations.read().isEmpty()


def test_pipeline_stages_run_separately(spark, data, out):
    write_tables(
        data,
        collect_requests=[
            make_collect_request(1, [make_wire_event(), make_wire_event()])
        ],
    )
    assert collect_store_query_end_to_end(spark, data, out, stage="collect").isEmpty()
    collect_store_query_end_to_end(spark, data, out, stage="consume")
    counts_df = collect_store_query_end_to_end(spark, data, out, stage="query")
    assert values(counts_df) == [("ann", "PAGE_VIEW", "pageview", 2, at(), at())]


def test_progress_log_counts_every_record_per_batch(spark, data, out):
    write_tables(
        data,
        topic_records=[
            log_record(0, make_wire_event()),
            log_record(1, ""),
            log_record(2, "{"),
        ],
    )
    stream_progress_monitor(spark, data, out)
    write_tables(
        data,
        topic_records=[
            log_record(0, make_wire_event()),
            log_record(0, make_wire_event(), topic="click"),
        ],
    )
    progress_df = stream_progress_monitor(spark, data, out)
    assert values(progress_df.drop("batch_seconds", "records_per_second")) == [
        (0, "other", 3, 0, 1, 1, 1, 1, 3),
        (1, "click", 1, 0, 0, 0, 1, 1, 2),
        (1, "other", 1, 1, 0, 0, 0, 0, 2),
    ]
    for row in progress_df.collect():
        assert row.records_per_second == pytest.approx(
            row.batch_size / row.batch_seconds
        )
