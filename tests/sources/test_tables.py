"""Tests for table reads and writes, including idempotency and crash recovery."""

import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, timestamp_micros

from footfall.operators.intake import get_accepted_events, decode_requests
from footfall.sources import storage, upsert_table
from footfall.sources.append_table import AppendTable
from footfall.sources.event_table import filter_by_event_time, read_events, write_events
from footfall.sources.json_files import read_json_requests
from footfall.sources.schemas import BIGINT, TABLE_SCHEMAS, TEXT, build_schema
from footfall.sources.topics import KafkaCluster, from_kafka_rows, to_kafka_rows
from footfall.sources.upsert_table import UpsertTable
from tests.support.faults import Crash, inject_crash
from tests.support.rows import (
    at,
    get_data_file_mtimes,
    event,
    make_events_df,
    get_physical_plan,
    table,
    values,
)

KEY_VALUE_SCHEMA = build_schema(key=TEXT, value=BIGINT)


def make_key_value_df(spark, *rows):
    return table(spark, "key string, value bigint", rows)


def test_upserts_and_deletes_match_reference_dict(monkeypatch, spark, tmp_path):
    monkeypatch.setattr(upsert_table, "FOLD_EVERY", 2)
    target_table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    expected, rng = {}, random.Random(2)
    for batch_id in range(11):
        previous_state = dict(expected)
        deleted_key, *upserted_keys = rng.sample([None, *"abcde"], 3)
        expected.pop(deleted_key, None)
        expected |= dict.fromkeys(upserted_keys, batch_id)
        updates_df = make_key_value_df(
            spark, *((key, batch_id) for key in upserted_keys)
        )
        target_table.upsert(
            batch_id, updates_df, make_key_value_df(spark, (deleted_key, None))
        )
        assert sorted(values(target_table.read()), key=str) == sorted(
            expected.items(), key=str
        )
        assert dict(values(target_table.before(batch_id))) == previous_state
    assert len(list(tmp_path.glob("batches=*"))) <= 4


def test_empty_table_is_optimized_out_of_plan(spark, tmp_path):
    empty_df = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).read()
    df = make_key_value_df(spark, ("a", 1))
    plan = get_physical_plan(df.union(empty_df).join(empty_df, "key", "full"))
    assert "Union" not in plan
    assert "Join" not in plan


def test_replayed_upsert_writes_nothing(spark, tmp_path):
    UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).upsert(
        0, make_key_value_df(spark, ("a", 1))
    )
    original_mtimes = get_data_file_mtimes(tmp_path)
    UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).upsert(
        0, make_key_value_df(spark, ("a", 2))
    )
    assert get_data_file_mtimes(tmp_path) == original_mtimes


def test_interrupted_upsert_is_invisible_until_retried(spark, tmp_path):
    target_table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    target_table.upsert(0, make_key_value_df(spark, ("a", 1)))
    with inject_crash(storage.Folder, "write_marker"), pytest.raises(Crash):
        target_table.upsert(1, make_key_value_df(spark, ("a", 2)))
    assert values(target_table.read()) == [("a", 1)]
    target_table.upsert(1, make_key_value_df(spark, ("a", 2)))
    assert values(target_table.read()) == [("a", 2)]


def test_swap_writes_only_changed_rows(spark, tmp_path):
    target_table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    target_table.upsert(
        0, make_key_value_df(spark, ("same", None), ("changed", 1), ("gone", None))
    )
    target_table.swap(
        1,
        target_table.before(1),
        make_key_value_df(spark, ("same", None), ("changed", None), ("new", None)),
    )
    assert values(target_table.read()) == [
        ("changed", None),
        ("new", None),
        ("same", None),
    ]
    last_batch_dir = str(max(tmp_path.glob("batches=*")))
    assert values(spark.read.parquet(last_batch_dir), "key") == [
        ("changed",),
        ("gone",),
        ("new",),
    ]


def test_replace_preserves_files_from_previous_run(spark, tmp_path):
    UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).replace(
        0, make_key_value_df(spark, ("a", 0))
    )
    original_mtimes = get_data_file_mtimes(tmp_path)
    reopened_table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for batch_id in (1, 2, 3):
        reopened_table.replace(batch_id, make_key_value_df(spark, ("b", batch_id)))
    assert values(reopened_table.read()) == [("b", 3)]
    assert original_mtimes.items() <= get_data_file_mtimes(tmp_path).items()


@pytest.mark.parametrize("moves_before_the_crash", [0, 1, 2])
def test_interrupted_append_recovers_without_duplicates(
    spark, tmp_path, moves_before_the_crash
):
    df = make_key_value_df(spark, ("a", 1), ("b", 2), ("c", 3))
    with inject_crash(storage.Folder, "move", moves_before_the_crash), pytest.raises(
        Crash
    ):
        AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key").append(0, df)
    published_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(tmp_path).items()
        if "_staging" not in path.parts
    }
    reopened_table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")
    reopened_table.append(0, df)
    reopened_table.append(0, df)
    assert values(reopened_table.read()) == values(df)
    assert published_mtimes.items() <= get_data_file_mtimes(tmp_path).items()


def test_time_range_filter_prunes_date_partitions(spark, tmp_path):
    write_events(
        make_events_df(spark, [event(time=at(days=day)) for day in range(5)]),
        str(tmp_path),
    )
    filtered_df = filter_by_event_time(
        read_events(spark, str(tmp_path)), at(days=1), at(days=2)
    )
    assert values(filtered_df, "event_time") == [(at(days=1),), (at(days=2),)]
    assert "PartitionFilters: [isnotnull(event_date" in get_physical_plan(filtered_df)


def test_output_dir_defaults_to_session_checkpoint_location(spark, tmp_path):
    session = SimpleNamespace(
        conf={storage.CHECKPOINT_SETTING: str(tmp_path)},
        sparkContext=spark.sparkContext,
    )
    assert Path(storage.resolve_output_dir(session, None, "job")).parent == tmp_path


def test_cluster_requires_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_messages_round_trip_through_kafka_schema(spark):
    messages_df = table(
        spark, "topic string, msg_key string, msg_value string", [("click", None, "é")]
    )
    kafka_df = to_kafka_rows(messages_df, "shop-").withColumns(
        {
            "key": col("key").cast("binary"),
            "value": col("value").cast("binary"),
            "partition": lit(2),
            "offset": lit(7).cast("bigint"),
            "timestamp": timestamp_micros(lit(1)),
        }
    )
    records_df = from_kafka_rows(kafka_df, "shop-")
    assert values(kafka_df, "topic") == [("shop-click",)]
    assert records_df.columns == TABLE_SCHEMAS["topic_records"].names
    assert values(records_df) == [
        ("click", 2, 7, datetime(1970, 1, 1, 0, 0, 0, 1), None, "é")
    ]


def test_kafka_source_subscribes_to_all_topics_from_earliest_offsets():
    options = KafkaCluster(
        "broker:9092", "shop-", records_per_batch=500
    ).source_options()
    assert options["subscribe"].split(",")[:2] == ["shop-base", "shop-pageview"]
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "earliest",
        "500",
    )


def test_json_reader_accepts_single_event_or_array(spark, tmp_path):
    template = (
        '{\n "userId": "%s", "eventType": "LOGIN", "source": "web",\n "pageUrl": "/"\n}'
    )
    (tmp_path / "one.json").write_text(template % "ann")
    (tmp_path / "many.json").write_text(
        f" [{template % 'bob'}, {template % ''}, {template % 'cyd'}]"
    )
    accepted_df = get_accepted_events(
        decode_requests(read_json_requests(spark.read, str(tmp_path)))
    )
    assert values(accepted_df, "user_id", "event_pos") == [
        ("ann", 0),
        ("bob", 0),
        ("cyd", 2),
    ]


def append_except_negative(spark, base_dir, rows):
    """Append load 0 with new table instances to simulate a restart; return both tables' rows."""
    valid_table, rejected_table = (
        AppendTable(spark, str(base_dir / name), KEY_VALUE_SCHEMA)
        for name in ("fit", "unfit")
    )
    valid_table.append_except(
        0, make_key_value_df(spark, *rows), col("value") < 0, rejected_table
    )
    return [
        values(spark.read.parquet(target.path), *KEY_VALUE_SCHEMA.names)
        for target in (valid_table, rejected_table)
    ]


@pytest.mark.parametrize("fit", [[], [(None, None), ("a", 1), ("a", 1)]])
@pytest.mark.parametrize("unfit", [[], [("", -1), ("", -1)]])
def test_append_except_routes_each_row_to_one_table(spark, tmp_path, fit, unfit):
    assert append_except_negative(spark, tmp_path, fit + unfit) == [fit, unfit]
    original_mtimes = get_data_file_mtimes(tmp_path)
    assert append_except_negative(spark, tmp_path, fit + unfit) == [fit, unfit]
    assert get_data_file_mtimes(tmp_path) == original_mtimes
    assert all(path.parent.name == "load=0" for path in original_mtimes)


@pytest.mark.parametrize("moves", range(4))
def test_interrupted_append_except_completes_on_retry(spark, tmp_path, moves):
    rows = [("a", 1), ("b", -1)]
    with inject_crash(storage.Folder, "move", moves), pytest.raises(Crash):
        append_except_negative(spark, tmp_path, rows)
    assert append_except_negative(spark, tmp_path, rows) == [rows[:1], rows[1:]]
