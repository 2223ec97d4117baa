"""Test batch job outputs and how reruns affect them."""

import json
from collections import defaultdict
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from footfall.functions.grading import GradingThresholds
from footfall.functions.routing import COMPACT_ROUTES
from footfall.plans.audits.layout import SchemaValidationError, event_table_schema_check
from footfall.plans.audits.message_log import log_table_reconciliation
from footfall.plans.audits.table_reports import (
    data_flow_debug_report,
    storage_validation_report,
)
from footfall.plans.browsing.pages import paged_event_export
from footfall.plans.collector.keyed_publisher import publish_keyed_by_user
from footfall.plans.collector.validation import strict_validation_errors
from footfall.plans.hot_data.analysis import (
    TopTypesSnapshot,
    hot_data_analysis,
    hot_data_report,
)
from footfall.plans.hot_data.history import scheduled_hot_data_runs
from footfall.plans.maintenance.deduplication import deduplicate_event_table
from footfall.plans.maintenance.migration import migrate_legacy_events
from footfall.plans.maintenance.repair import repair_event_table_from_log
from footfall.plans.maintenance.typed_payloads import typed_payload_tables
from footfall.plans.statistics.rollups import rebuild_time_rollups
from footfall.sources.event_table import read_events
from footfall.sources.storage import Folder
from footfall.sources.topics import KafkaCluster
from footfall.streaming.collector import collect_and_publish
from footfall.streaming.consumer import consume_to_event_table
from footfall.streaming.daily_stats import daily_stats_upsert
from tests.support.awkward import awkward_tables
from tests.support.faults import inject_crash
from tests.support.rows import (
    at,
    get_data_file_mtimes,
    event,
    log_record,
    values,
    make_wire_event,
    write_tables,
)


def test_keyed_messages_preserve_per_user_event_order(spark, awkward_dir, out):
    publish_keyed_by_user(spark, awkward_dir, out)
    published = defaultdict(list)
    expected = defaultdict(list)
    for path in sorted(get_data_file_mtimes(out)):
        for message in map(json.loads, path.read_bytes().splitlines()):
            key_messages = published[path.parent.name, message["msg_key"]]
            key_messages.append((message["id"], json.loads(message["msg_value"])))
            assert message["key_seq"] == len(key_messages)
    for row in sorted(
        awkward_tables()["stored_events"],
        key=lambda row: (row["processed_time"], row["id"]),
    ):
        try:
            payload = json.loads(row["event_data"] or "")
        except ValueError:
            payload = None
        wire_event = {
            "userId": row["user_id"],
            "eventType": row["event_type"],
            "source": row["source"],
            "eventTime": row["event_time"].isoformat(timespec="microseconds"),
            "eventData": payload if isinstance(payload, dict) else None,
            "sessionId": row["session_id"],
            "deviceInfo": row["device_info"],
            "ipAddress": row["ip_address"],
        }
        topic = COMPACT_ROUTES.get(row["event_type"].upper(), "other")
        expected[f"topic={topic}", row["user_id"]].append((row["id"], wire_event))
    assert published == expected


def test_kafka_messages_for_each_key_are_written_in_order_by_one_task(
    monkeypatch, spark, awkward_dir
):
    partitions = []
    monkeypatch.setattr(
        KafkaCluster, "write", lambda _, df: partitions.extend(df.rdd.glom().collect())
    )
    published = publish_keyed_by_user(
        spark, awkward_dir, kafka=KafkaCluster("broker:9092")
    )
    assert sum(map(len, partitions)) == published.count()
    for messages in partitions:
        counts_by_key = defaultdict(int)
        for message in messages:
            counts_by_key[message.topic, message.msg_key] += 1
            assert message.key_seq == counts_by_key[message.topic, message.msg_key]


def test_export_files_contain_contiguous_page_ranges(spark, awkward_dir, out):
    paged_event_export(spark, awkward_dir, out)
    page_ranges = sorted(
        pq.read_table(path)["page_no"].to_pylist() for path in get_data_file_mtimes(out)
    )
    pages = [page_no for page_range in page_ranges for page_no in page_range]
    assert len(page_ranges) > 1
    assert pages == sorted(pages)


def test_snapshot_is_overwritten_unless_run_has_no_events(spark, data, out):
    write_tables(
        data,
        stored_events=[event(event_type="A"), event(event_type="B", time=at(hours=1))],
    )
    snapshot = TopTypesSnapshot(spark, out)
    hot_data_analysis(spark, data, out)
    assert values(snapshot.read(at(hours=1)), "rank", "event_type") == [
        (1, "B"),
        (2, "A"),
    ]
    findings = hot_data_analysis(
        spark, data, out, as_of=at(), grading=GradingThresholds(hot=1)
    )
    assert values(findings, "section", "level") == [
        ("active_user", "LOW"),
        ("hot_type", "HOT"),
        ("trend", None),
    ]
    hot_data_analysis(spark, data, out, as_of=at(days=-1))
    assert values(snapshot.read(at(minutes=59)), "rank", "event_type") == [(1, "A")]
    assert snapshot.read(at(hours=1)).isEmpty()


def test_json_report_overwrites_previous_report(spark, data, out):
    write_tables(
        data,
        stored_events=[event(time=at(microseconds=1)), event("bob", time=at(days=1))],
    )
    hot_data_report(spark, data, out)
    hot_data_report(spark, data, out, as_of=at(microseconds=1))
    lines = [
        json.loads(line)
        for path in get_data_file_mtimes(out)
        for line in path.read_text().splitlines()
    ]
    assert {line["report_time"] for line in lines} == {"2025-03-10T12:00:00.000001"}
    assert len(lines) == 7


def test_scheduled_rerun_overwrites_only_requested_date(spark, data, out):
    write_tables(data, stored_events=[event(), event(time=at(days=1))])
    scheduled_hot_data_runs(spark, data, out)
    history = scheduled_hot_data_runs(
        spark, data, out, at(days=1).date(), grading=GradingThresholds(hot=1)
    )
    type_rows = values(
        history.filter("board = 'type'"), "run_time", "event_count", "level"
    )
    assert type_rows == [
        (at(minutes=5), 1, "NORMAL"),
        (at(days=1, minutes=5), 2, "HOT"),
    ]


def test_rollup_rebuild_overwrites_only_selected_partitions_and_clears_empty_dates(
    spark, tmp_path, out
):
    initial_dir = write_tables(
        tmp_path / "first",
        stored_events=[event(time=at(days=day)) for day in (0, 1, 2)],
    )
    updated_dir = write_tables(
        tmp_path / "then",
        stored_events=[event(time=at(days=day)) for day in (0, 0, 1, 1)],
    )
    rebuild_time_rollups(spark, initial_dir, out)
    mtimes_before = get_data_file_mtimes(f"{out}/daily_counts/event_date=2025-03-10")
    rollups = rebuild_time_rollups(
        spark, updated_dir, out, at(days=1).date(), at(days=2).date()
    )
    assert values(rollups.filter("grain = 'hour'"), "bucket_start", "event_count") == [
        (at(), 1),
        (at(days=1), 2),
    ]
    assert (
        get_data_file_mtimes(f"{out}/daily_counts/event_date=2025-03-10")
        == mtimes_before
    )


@pytest.mark.parametrize("markers_before_the_crash", [0, 1])
def test_daily_stats_count_events_exactly_once_after_crash(
    spark, data, out, markers_before_the_crash
):
    write_tables(data, stored_events=[event(time=at(days=day)) for day in (0, 1, 5)])
    daily_stats_upsert(spark, data, out)
    partition_mtimes = get_data_file_mtimes(f"{out}/daily_stats/stat_date=2025-03-11")
    write_tables(
        data, stored_events=[event(processed_time=at(days=6)), event(time=at(days=6))]
    )
    crash = inject_crash(Folder, "write_marker", markers_before_the_crash)
    with crash, pytest.raises(StreamingQueryException, match="Crash"):
        daily_stats_upsert(spark, data, out)
    merged = values(
        daily_stats_upsert(spark, data, out),
        "stat_date",
        "event_count",
        "previous_count",
        "last_action",
    )
    assert [row[1:] for row in merged] == [
        (2, 1, "updated"),
        (1, 1, "unchanged"),
        (1, 1, "unchanged"),
        (1, 0, "inserted"),
    ]
    assert (
        get_data_file_mtimes(f"{out}/daily_stats/stat_date=2025-03-11")
        == partition_mtimes
    )
    output_mtimes = get_data_file_mtimes(out)
    daily_stats_upsert(spark, data, out)
    assert get_data_file_mtimes(out) == output_mtimes


def test_daily_stats_include_late_files_regardless_of_processing_time(spark, data, out):
    daily_stats_upsert(spark, write_tables(data, stored_events=[event()]), out)
    write_tables(data, stored_events=[event(), event(processed_time=at(days=-9))])
    for _ in range(2):
        result = daily_stats_upsert(spark, data, out)
        assert values(result, "event_count", "previous_count", "last_action") == [
            (3, 1, "updated")
        ]


def test_repair_corrects_offsets_restores_rows_and_is_idempotent(
    spark, tmp_path, data, out
):
    records = [
        log_record(0, make_wire_event(eventTime=None)),
        log_record(1, make_wire_event()),
        log_record(2, make_wire_event(userId="bob", eventTime=None)),
        log_record(
            3, make_wire_event(userId="cyd", eventTime=None, eventData={"a": 1})
        ),
        log_record(4, make_wire_event(userId=" ")),
        log_record(5, make_wire_event(), logged_at=at(seconds=2, microseconds=1)),
    ]
    ingest_metadata = {
        "processed_time": at(seconds=2),
        "topic": "other",
        "partition_no": 0,
    }
    rows = [
        event(id=1, offset_no=0, **ingest_metadata),
        event(id=2, offset_no=3, **ingest_metadata),
        event("bob", id=3, time=at(days=-1), processed_time=at(seconds=2)),
        event(id=4, session_id="other", offset_no=9, **ingest_metadata),
        event(id=5, processed_time=at(seconds=1)),
    ]
    write_tables(data, stored_events=rows, topic_records=records * 2)
    repaired = repair_event_table_from_log(spark, data, out)
    assert values(repaired, "stored_id", "action", "offset_no") == [
        (None, "restored", 3),
        (1, "kept", 0),
        (2, "moved", 1),
        (3, "moved", 2),
        (4, "kept", 9),
        (5, "kept", None),
    ]
    assert values(spark.read.parquet(f"{out}/repairs")) == [
        (2, "moved", ("other", 0, 3), ("other", 0, 1)),
        (3, "moved", (None, None, None), ("other", 0, 2)),
        (6, "restored", None, ("other", 0, 3)),
    ]
    restored = read_events(spark, out).filter("id = 6")
    assert values(restored, "event_time", "event_data") == [(at(seconds=2), '{"a":1}')]
    write_tables(out, topic_records=records)
    rerun_result = repair_event_table_from_log(spark, out, str(tmp_path / "again"))
    assert values(rerun_result, "action") == [("kept",)] * 6


def test_typed_tables_contain_family_fields_and_quarantine_invalid_values(
    spark, data, out
):
    payloads = [
        ("page_view", '{"page": 7, "duration": "-012", "amount": "x"}'),
        ("PAGE_VIEW", '{"duration": 1.0}'),
        ("LINK_CLICK", '{"position": "-5,999999999"}'),
        ("CLICK", '{"position": "1, 2"}'),
        ("SEARCH", '{"results": 1234567890}'),
        ("PURCHASE", '{"amount": -2.675}'),
        ("PURCHASE", f'{{"amount": "999999999.994{"9" * 50}"}}'),
        ("PURCHASE", '{"amount": 1e2}'),
        ("PURCHASE ", '{"action": true, "amount": 1}'),
        ("SEARCH", '{"results": "cut'),
    ]
    rows = [
        event("ann", event_type, id=n, event_data=text)
        for n, (event_type, text) in enumerate(payloads)
    ]
    typed_payload_tables(spark, write_tables(data, stored_events=rows), out)
    typed = typed_payload_tables(spark, data, out).drop("user_id", "event_time")
    assert [
        [value for value in row[1:] if value is not None] for row in values(typed)
    ] == [
        ["pageview", "7", -12, 0],
        ["pageview", 1],
        ["click", -5, 999_999_999, 0],
        ["click", 1],
        ["search", 1],
        ["purchase", Decimal("-2.68"), 0],
        ["purchase", Decimal("999999999.99"), 0],
        ["purchase", 1],
        ["other", "true", 0],
        ["search", 0],
    ]
    assert values(spark.read.parquet(f"{out}/unconverted_values")) == [
        (1, "duration", "1.0"),
        (3, "position", "1, 2"),
        (4, "results", "1234567890"),
        (7, "amount", "1e2"),
    ]
    clicks = spark.read.parquet(f"{out}/click_events")
    assert {"session_id", "element", "x", "y"} < set(clicks.columns)
    assert (clicks.count(), "page" in clicks.columns) == (2, False)


def test_deduplication_is_idempotent(spark, tmp_path, awkward_dir, out):
    retained_ids = {
        id_ for (id_,) in values(deduplicate_event_table(spark, awkward_dir, out), "id")
    }
    removed_to_retained = dict(values(spark.read.parquet(f"{out}/removed_copies")))
    assert sorted([*retained_ids, *removed_to_retained]) == sorted(
        row["id"] for row in awkward_tables()["stored_events"]
    )
    assert set(removed_to_retained.values()) <= retained_ids
    assert set(values(read_events(spark, out))) <= set(
        values(read_events(spark, awkward_dir))
    )
    rerun_result = deduplicate_event_table(spark, out, str(tmp_path / "again"))
    assert values(rerun_result, "id", "copies_removed") == [
        (id_, 0) for id_ in sorted(retained_ids)
    ]


def test_deduplication_rejects_in_place_rewrite(spark, awkward_dir):
    with pytest.raises(ValueError, match="must differ"):
        deduplicate_event_table(spark, awkward_dir, f"file:{awkward_dir}/")


@pytest.mark.parametrize("rewrite", [deduplicate_event_table, migrate_legacy_events])
def test_rewrite_does_not_overwrite_unrelated_event_table(
    spark, awkward_dir, out, rewrite
):
    mtimes_before = get_data_file_mtimes(write_tables(out, stored_events=[event()]))
    with pytest.raises(FileExistsError):
        rewrite(spark, awkward_dir, out)
    assert get_data_file_mtimes(out) == mtimes_before


def test_reports_preserve_collector_tables_in_shared_output_dir(
    spark, awkward_dir, out
):
    collect_and_publish(spark, awkward_dir, out)
    mtimes_before = get_data_file_mtimes(out)
    publish_keyed_by_user(spark, awkward_dir, out)
    strict_validation_errors(spark, awkward_dir, out)
    assert mtimes_before.items() <= get_data_file_mtimes(out).items()


def test_migration_reports_row_counts_and_is_idempotent(spark, data, out):
    legacy = [event(id=1, payload={"b": 1}), event("bob", id=7), event("bob", id=8)]
    write_tables(data, stored_events=[event(id=7), event(id=2)], legacy_events=legacy)
    for _ in range(2):
        migrate_legacy_events(spark, data, out)
        assert values(read_events(spark, out), "id", "user_id") == [
            (2, "ann"),
            (7, "ann"),
            (8, "bob"),
            (9, "bob"),
        ]
    report = spark.read.json(f"{out}/migration_report")
    assert values(report, "origin", "rows_read", "rows_skipped", "rows_written") == [
        ("current", 2, 0, 2),
        ("legacy", 3, 1, 2),
    ]


def test_lost_records_are_written_for_replay(spark, data, out):
    records = [
        log_record(0, make_wire_event(), msg_key="k"),
        log_record(1, "{"),
        log_record(2, make_wire_event()),
    ]
    commit = {
        "topic": "other",
        "partition_no": 0,
        "next_offset": 2,
        "committed_at": at(),
    }
    write_tables(
        data, topic_records=records * 2, stored_events=[], offset_commits=[commit]
    )
    log_table_reconciliation(spark, data, out)
    assert (
        pq.read_table(f"{out}/replay/topic_records.parquet").to_pylist() == records[:1]
    )


def test_schema_check_reports_each_violation_type(spark, tmp_path, data):
    write_tables(data, legacy_events=[event(), event()])
    invalid_data = {
        "id": ["1", "2"],
        "user_id": ["ann", None],
        "session_id": [None, "s"],
        "odd.name": [1.5, None],
    }
    pq.write_table(pa.table(invalid_data), tmp_path / "data" / "stored_events.parquet")
    results = {
        row[:2]: row[2:] for row in values(event_table_schema_check(spark, data))
    }
    assert results["stored_events", "id"] == ("bigint", "string", 0, "wrong_type")
    assert results["stored_events", "user_id"] == ("string", "string", 1, "has_nulls")
    assert results["stored_events", "session_id"] == ("string", "string", 1, "ok")
    assert results["stored_events", "odd.name"] == (None, "double", 1, "extra")
    assert results["legacy_events", "topic"] == ("string", None, None, "missing")
    assert results["legacy_events", "created_at"] == (None, "timestamp_ntz", 2, "extra")
    with pytest.raises(
        SchemaValidationError, match="id should be bigint but is string"
    ):
        storage_validation_report(spark, data)


def test_only_storage_validation_creates_missing_table(spark, data):
    with pytest.raises(SchemaValidationError, match="no event table"):
        data_flow_debug_report(spark, data)
    assert values(storage_validation_report(spark, data), "section", "event_count") == [
        ("total", 0)
    ]
    assert data_flow_debug_report(spark, data).count() == 1


def test_created_table_exposes_schema_and_accepts_consumer_writes(spark, data, out):
    storage_validation_report(spark, out)
    assert (
        "processed_time" in spark.read.parquet(f"{out}/stored_events.parquet").columns
    )
    consume_to_event_table(
        spark, write_tables(data, topic_records=[log_record(0, make_wire_event())]), out
    )
    assert values(read_events(spark, out), "user_id") == [("ann",)]


def test_consumer_appends_to_migrated_table(spark, data, out):
    tables = {"stored_events": [event(id=7)], "legacy_events": [event("bob", id=1)]}
    write_tables(
        data, **tables, topic_records=[log_record(0, make_wire_event(userId="cyd"))]
    )
    migrate_legacy_events(spark, data, out)
    consume_to_event_table(spark, data, out)
    assert values(read_events(spark, out), "id", "user_id") == [
        (7, "ann"),
        (8, "bob"),
        (9, "cyd"),
    ]


def test_consumer_rejects_incompatible_table_layout(spark, data):
    write_tables(
        data, stored_events=[event()], topic_records=[log_record(0, make_wire_event())]
    )
    with pytest.raises(FileExistsError, match="another layout"):
        consume_to_event_table(spark, data, data)
