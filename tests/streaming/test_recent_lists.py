"""Tests for incremental updates to the recent lists and their shuffle cost."""

from pathlib import Path

from footfall.streaming.recent_lists import maintain_recent_lists
from tests.support.costs import measured
from tests.support.rows import at, event, values, write_tables


def ingest_events(spark, data_dir, out_dir, rows):
    return maintain_recent_lists(
        spark, write_tables(data_dir, stored_events=rows), out_dir
    )


def read_last_batch_tombstones(spark, out_dir, table_name, *columns):
    last_batch_dir = max(Path(out_dir, table_name).glob("batches=*"))
    return values(spark.read.parquet(str(last_batch_dir)).filter("_removed"), *columns)


def test_first_batch_skips_eviction_join(spark, data, out):
    with measured(spark) as metrics:
        ingest_events(spark, data, out, [event("ann"), event("bob")])
    assert "Join" not in metrics.plans


def test_retained_entries_are_not_shuffled(spark, data, out):
    users = ["ann", "bob", "cyd"]
    ingest_events(spark, data, out, [event(user) for user in users * 100])
    with measured(spark) as metrics:
        lists_df = ingest_events(
            spark, data, out, [event(user, time=at(hours=1)) for user in users]
        )
    assert metrics.rows_shuffled < 100
    assert metrics.most_rows_made < 100
    assert lists_df.count() == 300


def test_batch_writes_one_tombstone_per_stale_entry_and_list_head(spark, data, out):
    users = ["", "late", "moved", "renewed", "restarted", "stale"]
    first_batch = [event(user, id=event_id) for event_id, user in enumerate(users)]
    first_batch += [
        event(user, id=10 + n, time=at(hours=20))
        for n, user in enumerate(["late", "moved"])
    ]
    ingest_events(spark, data, out, [*first_batch, first_batch[0], first_batch[4]])
    second_batch = [
        event("late", id=20, time=at(hours=1)),
        event("moved", id=21, time=at(hours=21)),
        event("renewed", id=22, time=at(hours=24)),
        event("restarted", id=23, time=at(hours=30)),
        event("stale", id=24, time=at(hours=1)),
    ]
    retained_ids = values(ingest_events(spark, data, out, second_batch), "id")
    assert retained_ids == list(zip([1, 2, 3, 10, 11, 20, 21, 22, 23]))
    assert read_last_batch_tombstones(spark, out, "recent_lists", "id") == [
        (0,),
        (4,),
        (5,),
    ]
    assert read_last_batch_tombstones(spark, out, "list_heads", "user_id") == [
        (user,) for user in users if user != "late"
    ]
    assert values(ingest_events(spark, data, out, []), "id") == retained_ids
    assert read_last_batch_tombstones(spark, out, "recent_lists", "id") == []


def test_entries_preserve_null_strings(spark, data, out):
    ingest_events(spark, data, out, [event("ann", None, id=1, source=None)])
    lists_df = ingest_events(spark, data, out, [event("ann", "", id=2)])
    assert values(lists_df, "list_pos", "event_type", "source", "event_data") == [
        (1, "", "web", None),
        (2, None, None, None),
    ]
