"""Sync the serving database and cache with the event table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    length,
    sort_array,
    when,
    zeroifnull,
)

from footfall.catalog import job
from footfall.functions.clock import UNIX_EPOCH, moment
from footfall.functions.columns import any_of, record
from footfall.operators.bloom import bloom_prefilter
from footfall.operators.cache_writes import build_counter_writes, build_list_writes
from footfall.operators.counters import (
    aggregate_counters,
    get_last_write_time,
    filter_unexpired,
)
from footfall.operators.joins import union_by_name
from footfall.operators.ranking import PROCESSED_TIME_ORDER, top_n_per_skewed_group
from footfall.operators.recent_lists import (
    MAX_LIST_LENGTH,
    LIST_TTL,
    serialize_entry,
    get_unexpired_entries,
)
from footfall.operators.reports import union_sections
from footfall.sources.event_table import read_events
from footfall.sources.schemas import STORED_EVENTS_SCHEMA, TEXT_LIMITS
from footfall.sources.serving import (
    DEFAULT_DELIVERY_POLICY,
    RECEIPT_SCHEMA,
    Cache,
    Database,
    Delivery,
    Store,
)
from footfall.sources.storage import materialise, resolve_output_dir
from footfall.sources.tables import (
    create_empty_df,
    write_partitioned,
    write_report,
    write_table,
)

SERVING_TABLE = "events"


@job
def sync_serving_stores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime | None = None,
    database_url: str | None = None,
    cache_url: str | None = None,
    delivery: Delivery = DEFAULT_DELIVERY_POLICY,
) -> DataFrame:
    """Send events to the database, and counters and recent lists to the cache.

    Use this to backfill stores after data loss; `stream_serving_updates` keeps them current.
    If `since` is set, only changes at or after that time are sent. Writes for a store without a
    URL are staged in the outbox but not delivered. Returns write and delivery counts per target.
    """
    return sync_stores(
        read_events(spark, data_dir),
        resolve_output_dir(spark, out_dir, "serving"),
        Database.at(database_url, SERVING_TABLE) if database_url else None,
        Cache.at(cache_url) if cache_url else None,
        since or datetime.min,
        delivery,
    )


def sync_stores(
    events: DataFrame,
    out_dir: str,
    database: Store | None,
    cache: Store | None,
    since: datetime = datetime.min,
    delivery: Delivery = DEFAULT_DELIVERY_POLICY,
) -> DataFrame:
    """Stage each target's writes in `outbox`, deliver them, and write `sync_report`.

    The outbox lets the whole cluster compute the writes while delivery uses only a few
    connections. Events that exceed the database's length limits are quarantined, so that one
    oversized event cannot fail its whole batch.
    """
    counters = materialise(aggregate_counters(events))
    now = get_last_write_time(counters) or UNIX_EPOCH
    outbox_dir = f"{out_dir}/outbox"
    event_writes = _write_event_outbox(
        events.filter(col("processed_time") >= moment(since)), f"{outbox_dir}/events"
    )
    changed_counters = filter_unexpired(counters, now).filter(
        col("last_write") >= moment(since)
    )
    counter_writes = write_table(
        build_counter_writes(changed_counters), f"{outbox_dir}/counters"
    )
    list_writes = write_table(
        build_list_writes(_get_changed_lists(events, now, since)),
        f"{outbox_dir}/recent_lists",
    )
    targets = {
        "events": (event_writes.filter("size = 'fitting'").drop("size"), database),
        "overlong_events": (event_writes.filter("size = 'overlong'"), None),
        "counters": (counter_writes, cache),
        "recent_lists": (list_writes, cache),
    }
    counts_by_target = {}
    empty_receipts = create_empty_df(events.sparkSession, RECEIPT_SCHEMA)
    for target, (writes, store) in targets.items():
        receipts = delivery.deliver(writes, store) if store else empty_receipts
        counts_by_target[target] = union_by_name(
            writes.agg(count("*").alias("writes")), receipts
        )
    totals = (
        zeroifnull(F.sum(name)).alias(name)
        for name in ("writes", *RECEIPT_SCHEMA.names)
    )
    report = union_sections("target", **counts_by_target).groupBy("target").agg(*totals)
    return write_report(report, f"{out_dir}/sync_report")


def exceeds_length_limit() -> Column:
    """Return a predicate for events with a string longer than its database column allows."""
    return any_of(
        length(name) > max_length for name, max_length in TEXT_LIMITS.items()
    ).eqNullSafe(True)


def _get_changed_lists(events: DataFrame, now: datetime, since: datetime) -> DataFrame:
    """Return the entries (`texts`) of each unexpired recent list updated at or after `since`."""
    # Only users active in the last day have a list, and entries are at most a day apart,
    # so the maximum list length bounds the lookback.
    recent_events = events.filter(
        col("processed_time") >= moment(now) - MAX_LIST_LENGTH * LIST_TTL
    )
    is_recent_write = col("processed_time") >= greatest(
        moment(now) - LIST_TTL, moment(since)
    )
    candidates = bloom_prefilter(
        recent_events, events.filter(is_recent_write).select("user_id")
    )
    entries = get_unexpired_entries(
        top_n_per_skewed_group(
            candidates, ["user_id"], PROCESSED_TIME_ORDER, MAX_LIST_LENGTH
        ),
        now,
    )
    entry = record(place="list_pos", text=serialize_entry(STORED_EVENTS_SCHEMA.names))
    return (
        entries.filter(col("expires_at") >= moment(since) + LIST_TTL)
        .groupBy("user_id", "expires_at")
        .agg(sort_array(collect_list(entry))["text"].alias("texts"))
    )


def _write_event_outbox(events: DataFrame, path: str) -> DataFrame:
    """Write the events in one pass, partitioned by `size` (`fitting` or `overlong`)."""
    size_category = (
        when(exceeds_length_limit(), "overlong").otherwise("fitting").alias("size")
    )
    return write_partitioned(
        events.select(*STORED_EVENTS_SCHEMA.names, size_category), path, "size"
    )
