"""Delivery to the database and the cache."""

import json
import re
from datetime import UTC
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from footfall.operators.cache_writes import replay_cache_writes
from footfall.plans.serving.sync import sync_serving_stores, sync_stores
from footfall.session import register_module_by_value
from footfall.sources.serving import Cache, Database, Delivery
from footfall.streaming.serving_updates import stream_serving_updates
from tests.support import stores
from tests.support.costs import measured
from tests.support.rows import at, event, make_events_df, values, write_tables

FAST_DELIVERY = Delivery(connections=1, batch_size=2, attempts=3, first_pause_seconds=0)
EVENTS = [
    event("old", id=1, time=at(days=-8)),
    event("ann", "SEARCH", id=2, time=at(minutes=-30)),
    event("ann", id=3, payload={"page": "/"}),
    event("bob", id=4, time=at(days=-2), device_info="x" * 256),
]


@pytest.fixture
def sync(spark, tmp_path):
    register_module_by_value(stores.__name__)

    def run(outages=0, **options):
        database = Database(
            partial(stores.Recorder, tmp_path / "database", outages), "events"
        )
        cache = Cache(partial(stores.Recorder, tmp_path / "cache"))
        events = make_events_df(spark, EVENTS)
        report = sync_stores(
            events,
            str(tmp_path / "out"),
            database,
            cache,
            delivery=FAST_DELIVERY,
            **options,
        )
        return {target: tuple(counts) for target, *counts in values(report)}

    return run


def read_commands(folder):
    return [
        command
        for transaction in stores.read_transactions(folder)
        for command in transaction
    ]


def test_events_go_in_batches_that_are_safe_to_repeat(tmp_path, sync):
    report = sync(outages=2)
    assert report["events"] == (3, 3, 2, 2)
    assert report["overlong_events"] == (1, 0, 0, 0)
    sent = read_commands(tmp_path / "database")
    assert {command[1] for command in sent} == {1, 2, 3}
    assert all(
        command[0].startswith("REPLACE INTO events (id, user_id, ") for command in sent
    )


def test_a_store_that_stays_down_fails_the_job(sync):
    with pytest.raises(Exception, match="no answer"):
        sync(outages=3)


def test_a_list_is_replaced_in_one_transaction_and_expires_at_a_fixed_time(
    tmp_path, sync
):
    sync()
    ((removal, fill, expiry),) = (
        sent
        for sent in stores.read_transactions(tmp_path / "cache")
        if sent[0][0] == "DEL"
    )
    key = "user:ann:recent_events"
    assert (removal, fill[:2]) == (["DEL", key], ["RPUSH", key])
    assert [json.loads(text).get("event_data") for text in fill[2:]] == [
        '{"page": "/"}',
        None,
    ]
    assert expiry == [
        "PEXPIREAT",
        key,
        f"{at(days=1).replace(tzinfo=UTC).timestamp():.0f}000",
    ]


def test_only_what_changed_is_sent_but_counters_are_whole(tmp_path, sync):
    sync(since=at())
    assert [command[1] for command in read_commands(tmp_path / "database")] == [3]
    to_cache = read_commands(tmp_path / "cache")
    assert sorted(command[1:] for command in to_cache if command[0] == "ZADD") == [
        ["stats:daily:2025-03-10", "1", "PAGE_VIEW"],
        ["stats:event_type_count", "3", "PAGE_VIEW"],
        ["stats:hourly:2025-03-10-12", "1", "PAGE_VIEW"],
        ["stats:user_event_count", "2", "ann"],
    ]


def test_a_refill_gives_the_cache_what_the_stream_maintains(
    spark, tmp_path, awkward_dir
):
    sync_serving_stores(spark, awkward_dir, str(tmp_path))
    folders = (str(tmp_path / "outbox" / name) for name in ("counters", "recent_lists"))
    refilled = replay_cache_writes(
        spark.read.parquet(*folders).withColumn("batch_id", lit(0))
    )
    assert values(refilled) == values(stream_serving_updates(spark, awkward_dir))


def test_the_stream_sends_only_changes_and_outlasts_an_outage(
    monkeypatch, spark, tmp_path, data, out
):
    register_module_by_value(stores.__name__)

    def deliver(name, rows, outages=0):
        def connect(store):
            return partial(stores.Recorder, tmp_path / f"{name}-{store}", outages)

        monkeypatch.setattr(
            Database, "at", lambda url, table: Database(connect("database"), table)
        )
        monkeypatch.setattr(Cache, "at", lambda url: Cache(connect("cache")))
        write_tables(data, stored_events=rows)
        urls = {"database": "mysql://db.test/shop", "cache": "redis://cache.test"}
        return stream_serving_updates(spark, data, out, delivery=FAST_DELIVERY, **urls)

    deliver("first", [*EVENTS, event("cyd", id=5)])
    with pytest.raises(StreamingQueryException):
        deliver(
            "failing", [event("ann", "LOGIN", id=6, time=at(minutes=-40))], outages=99
        )
    cache = deliver("again", [])
    assert [command[1] for command in read_commands(tmp_path / "again-database")] == [6]
    sent = read_commands(tmp_path / "again-cache")
    assert {command[3] for command in sent if command[0] == "ZADD"} == {"LOGIN", "ann"}
    assert [command[1] for command in sent if command[0] == "RPUSH"] == [
        "user:ann:recent_events"
    ]
    touched = cache.filter(
        "cache_key LIKE '%ann%' OR cache_key LIKE '%-11' OR member = 'ann'"
    )
    assert values(touched) == [
        ("stats:hourly:2025-03-10-11", "LOGIN", 1, at(days=1, minutes=-30)),
        ("stats:hourly:2025-03-10-11", "SEARCH", 1, at(days=1, minutes=-30)),
        ("stats:user_event_count", "ann", 3, None),
        ("user:ann:recent_events", "2", 2, at(days=1)),
        ("user:ann:recent_events", "3", 1, at(days=1)),
        ("user:ann:recent_events", "6", 3, at(days=1)),
    ]
    assert values(spark.read.parquet(f"{out}/database/events"), "id") == list(
        zip([1, 2, 3, 5, 6])
    )
    assert values(spark.read.parquet(f"{out}/overlong_events"), "id") == [(4,)]


def test_the_delivered_counters_are_read_back_once(spark, data, out):
    stream_serving_updates(spark, write_tables(data, stored_events=EVENTS), out)
    counters, lists = (
        spark.read.parquet(f"{out}/cache/{name}").count()
        for name in ("counters", "recent_lists")
    )
    with measured(spark) as cost:
        stream_serving_updates(spark, data, out).collect()
    assert cost.rows_read <= counters + 2 * lists


@pytest.mark.parametrize("rows", [[], [*EVENTS, *EVENTS, event("", None, id=5)]])
def test_counters_and_lists_read_back_alike_apart_and_mixed(spark, data, out, rows):
    cache = stream_serving_updates(spark, write_tables(data, stored_events=rows), out)
    mixed = spark.read.parquet(f"{out}/cache", recursiveFileLookup=True)
    assert values(cache) == values(replay_cache_writes(mixed))


def test_overlong_events_are_set_aside_without_caching_or_sorting_the_batch(
    spark, data, out
):
    with measured(spark) as cost:
        stream_serving_updates(spark, write_tables(data, stored_events=EVENTS * 2), out)
    assert not re.search(r"InMemoryTableScan .*device_info|Sort \[unfit", cost.plans)
    delivered = spark.read.parquet(f"{out}/database/events")
    assert values(delivered, "id") == list(zip([1, 1, 2, 2, 3, 3]))
    overlong = spark.read.parquet(f"{out}/overlong_events")
    assert values(overlong, "id", "device_info") == [(4, "x" * 256)] * 2
