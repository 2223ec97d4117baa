"""Audit of hits and staleness in the query service's result cache."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from footfall.arguments import require_positive
from footfall.catalog import job
from footfall.functions.clock import MICROSECOND
from footfall.functions.columns import alias_columns, record
from footfall.operators.bloom import bloom_prefilter
from footfall.operators.joins import never_broadcast, salted_join, union_by_name
from footfall.operators.ordering import SlicedWindow
from footfall.operators.propagation import IterationStateStore
from footfall.operators.ranges import count_in_ranges
from footfall.plans.browsing.latest import DEFAULT_USER_EVENT_LIMIT
from footfall.plans.lookups.requests import row_limit
from footfall.plans.lookups.users import MAX_USER_EVENTS
from footfall.sources.event_table import read_events
from footfall.sources.storage import materialise
from footfall.sources.tables import read_table

_CACHE_ACCESS_KEY = ["entry", "time"]


@job
def query_cache_audit(
    spark: SparkSession, data_dir: str, lifetime_minutes: int = 60
) -> DataFrame:
    """Report which user lookups hit the result cache, and how many newer events each hit lacks."""
    require_positive(lifetime_minutes=lifetime_minutes)
    requests = read_table(spark, data_dir, "query_requests")
    return audit_cache(
        requests, read_events(spark, data_dir), timedelta(minutes=lifetime_minutes)
    )


def audit_cache(requests: DataFrame, events: DataFrame, ttl: timedelta) -> DataFrame:
    """Replay the cacheable requests against an initially empty cache.

    A miss fills its entry for `ttl`; entries are never refreshed or evicted before they expire.
    Empty event lists are not cached, so those misses do not fill an entry.
    """
    cacheable_requests = materialise(_select_cacheable_requests(requests))
    candidate_events = materialise(
        bloom_prefilter(
            events.select("user_id", "processed_time", "id"),
            cacheable_requests.select("user_id"),
        )
    )
    user_first_seen = candidate_events.groupBy("user_id").agg(
        F.min("processed_time").alias("known_since")
    )
    fill_candidates = salted_join(
        cacheable_requests,
        never_broadcast(user_first_seen),
        ["user_id"],
        ["request_id"],
        "left",
    ).filter("kind = 'user_summary' OR known_since <= time")
    accesses = materialise(
        fill_candidates.groupBy(*_CACHE_ACCESS_KEY).agg(
            F.min("request_id").alias("request_id")
        )
    )
    fills = accesses.join(
        _compute_fill_times(accesses.select(*_CACHE_ACCESS_KEY), ttl),
        _CACHE_ACCESS_KEY,
        "left_semi",
    )
    requests_with_fills = cacheable_requests.join(
        fills.select("request_id", *alias_columns(fill="time")), "request_id", "left"
    )
    entry_window = SlicedWindow(
        materialise(requests_with_fills), ["entry"], ["time", "request_id"]
    )
    is_hit = isnull("fill") & isnotnull("last_fill")
    classified_requests = materialise(
        entry_window.running(maxima={"last_fill": "fill"}).select(
            "request_id",
            "kind",
            "user_id",
            *alias_columns(
                hit=is_hit, filled_at=when(is_hit, col("last_fill")), end_time="time"
            ),
        )
    )
    is_after_fill = coalesce(col("filled_at") < col("end_time"), lit(False))
    staleness_ranges = classified_requests.filter(is_after_fill).withColumn(
        "start_time", col("filled_at") + MICROSECOND
    )
    unseen_counts = count_in_ranges(
        candidate_events, staleness_ranges, ["user_id"], "processed_time"
    )
    return union_by_name(
        unseen_counts, classified_requests.filter(~is_after_fill)
    ).select(
        *classified_requests.columns[:-1],
        zeroifnull("event_count").alias("unseen_events"),
    )


def _select_cacheable_requests(requests: DataFrame) -> DataFrame:
    """Select the requests that go through the cache, with their cache key as `entry`."""
    is_summary = col("kind") == "user_summary"
    limit = row_limit(DEFAULT_USER_EVENT_LIMIT, MAX_USER_EVENTS)
    is_list = (col("kind") == "user_events") & isnull("event_type") & (limit > 0)
    cache_key = record(user_id="user_id", limit=when(is_summary, 0).otherwise(limit))
    return requests.filter(isnotnull("user_id") & (is_summary | is_list)).select(
        "request_id",
        "kind",
        "user_id",
        *alias_columns(entry=cache_key, time="requested_at"),
    )


def _compute_fill_times(accesses: DataFrame, ttl: timedelta) -> DataFrame:
    """Return the cache accesses that fill their entry.

    The first access, or one after an idle gap of at least `ttl`, is always a fill. Every other fill
    is the first access after the previous fill expires. Pointer jumping resolves that chain, so an
    entry that is hot for a year takes 14 iterations, without moving all its requests to one task.
    """
    lagged_accesses = materialise(
        SlicedWindow(accesses, ["entry"], ["time"]).preceding("time", "before")
    )
    is_guaranteed_fill = isnull("before") | (col("before") + ttl <= col("time"))
    sweep_points = union_by_name(
        lagged_accesses.select(
            *_CACHE_ACCESS_KEY,
            record(time="time", is_sure=is_guaranteed_fill).alias("moment"),
        ),
        accesses.select("entry", *alias_columns(time=col("time") + ttl, origin="time")),
    ).withColumn("is_moment", isnotnull("moment"))
    descending_window = SlicedWindow(
        sweep_points, ["entry"], ["time", "is_moment"], descending=True
    )
    jumps = (
        descending_window.running(minima={"next": "moment"})
        .filter("NOT is_moment AND NOT next.is_sure")
        .select("entry", *alias_columns(time="origin", target="next.time"))
    )
    state_store = IterationStateStore(accesses.sparkSession, "cache-fills")
    fills = lagged_accesses.filter(is_guaranteed_fill).select(*_CACHE_ACCESS_KEY)
    while not (jumps := state_store.save("jumps", jumps)).isEmpty():
        new_fills = jumps.join(fills, _CACHE_ACCESS_KEY, "left_semi").select(
            "entry", *alias_columns(time="target")
        )
        fills = state_store.save("fills", fills.unionByName(new_fills))
        next_jumps = jumps.select(
            "entry", *alias_columns(target="time", further="target")
        )
        jumps = salted_join(jumps, next_jumps, ["entry", "target"], ["time"]).select(
            *_CACHE_ACCESS_KEY, *alias_columns(target="further")
        )
    return fills
