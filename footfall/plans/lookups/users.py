"""Batch lookups for per-user event requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    left,
    length,
    lit,
    zeroifnull,
)

from footfall.catalog import job
from footfall.functions.columns import alias_columns
from footfall.operators import recent_lists
from footfall.operators.bloom import bloom_prefilter
from footfall.operators.joins import salted_join, union_by_name
from footfall.operators.ranges import (
    RANGE_COLUMNS,
    count_in_ranges,
    join_span_entries,
    build_range_index,
)
from footfall.operators.ranking import (
    EVENT_TIME_ORDER,
    PROCESSED_TIME_ORDER,
    count_by,
    top_n_per_group,
    top_n_per_skewed_group,
    sum_counts_by,
)
from footfall.plans.browsing.filters import EVENT_VIEW_COLUMNS
from footfall.plans.browsing.latest import DEFAULT_USER_EVENT_LIMIT
from footfall.plans.hot_data.heat_maps import HEAT_MAP_EVENT_LIMIT, build_heat_maps
from footfall.plans.lookups.requests import (
    build_type_filter_key,
    explode_type_filters,
    read_requests,
    row_limit,
)
from footfall.sources.event_table import read_events

MAX_USER_EVENTS = 1000
PREFIX_EVENT_LIMIT = 3
DEFAULT_RECENT_EVENT_LIMIT = 20

_USER_LIST_KEY = ["user_id", "type_filter"]


@job
def user_event_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer requests for a user's latest events, optionally filtered by type."""
    requests = read_requests(spark, data_dir, "user_events")
    return lookup_latest_events(requests, read_events(spark, data_dir))


@job
def user_range_event_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer requests for all of a user's events in a time range, newest first."""
    requests = read_requests(spark, data_dir, "user_range_events")
    return lookup_range_events(requests, read_events(spark, data_dir))


@job
def user_range_count_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer requests for a user's event count in a time range."""
    requests = read_requests(spark, data_dir, "user_range_count")
    return lookup_range_counts(requests, read_events(spark, data_dir))


@job
def user_prefix_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer requests for the latest events across users whose id starts with a prefix."""
    requests = read_requests(spark, data_dir, "user_prefix")
    return lookup_user_prefixes(requests, read_events(spark, data_dir))


@job
def recent_list_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer requests for a user's recent-events list as of the request time."""
    requests = read_requests(spark, data_dir, "recent_events")
    return lookup_recent_lists(requests, read_events(spark, data_dir))


@job
def heat_map_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the heat map of each requested recent-events list as of the request time."""
    requests = read_requests(spark, data_dir, "recent_events")
    return lookup_heat_maps(requests, read_events(spark, data_dir))


def lookup_latest_events(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return the latest events for each request, ranking only once per user and type filter."""
    limit = row_limit(DEFAULT_USER_EVENT_LIMIT, MAX_USER_EVENTS)
    spans = requests.select(
        "request_id",
        "user_id",
        build_type_filter_key(),
        *alias_columns(first_no=lit(1), last_no=limit),
    )
    candidate_events = bloom_prefilter(
        explode_type_filters(events.select("id", *EVENT_VIEW_COLUMNS)),
        spans.select(*_USER_LIST_KEY),
    )
    entries = top_n_per_skewed_group(
        candidate_events, _USER_LIST_KEY, EVENT_TIME_ORDER, MAX_USER_EVENTS, "list_no"
    )
    return join_span_entries(spans, entries, _USER_LIST_KEY, block=10).select(
        "request_id", col("list_no").alias("row_pos"), "id", *EVENT_VIEW_COLUMNS
    )


def lookup_range_events(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return each range as a slice of the user's indexed events, avoiding a sort per request."""
    output_columns = [
        "id",
        "user_id",
        "event_type",
        "source",
        "event_time",
        "session_id",
    ]
    ranges = requests.filter(_is_valid_range_request()).select(
        "request_id", "user_id", build_type_filter_key(), *RANGE_COLUMNS
    )
    candidate_events = bloom_prefilter(
        explode_type_filters(events.select(*output_columns)),
        ranges.select(*_USER_LIST_KEY),
    )
    range_index = build_range_index(
        candidate_events, ranges, _USER_LIST_KEY, "event_time"
    )
    row_position = col("last_no") - col("list_no") + 1
    return join_span_entries(
        range_index.ranges, range_index.events, _USER_LIST_KEY, block=128
    ).select("request_id", row_position.alias("row_pos"), *output_columns)


def lookup_range_counts(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return an event count for every request, or 0 if its user is null or its range is invalid."""
    ranges = requests.filter(_is_valid_range_request()).select(
        "request_id", "user_id", *RANGE_COLUMNS
    )
    counts = count_in_ranges(
        bloom_prefilter(events, ranges.select("user_id")), ranges, ["user_id"]
    )
    invalid_requests = requests.filter(~_is_valid_range_request()).select(
        "request_id", "user_id"
    )
    return union_by_name(counts, invalid_requests).select(
        "request_id", "user_id", zeroifnull("event_count").alias("event_count")
    )


def lookup_user_prefixes(
    requests: DataFrame, events: DataFrame, limit: int = PREFIX_EVENT_LIMIT
) -> DataFrame:
    """Find each prefix's latest events by equi-join, reducing per user before exploding prefixes."""
    prefix_requests = requests.select(
        "request_id", col("user_id").alias("prefix")
    ).dropna()
    prefix_lengths = prefix_requests.agg(collect_set(length("prefix"))).scalar()

    def explode_prefixes(df: DataFrame) -> DataFrame:
        prefixed = (
            df.withColumn("length", explode(prefix_lengths))
            .filter(col("length") <= length("user_id"))
            .withColumn("prefix", left("user_id", "length"))
        )
        return bloom_prefilter(prefixed, prefix_requests.select("prefix"))

    latest_per_user = top_n_per_group(
        events, ["user_id"], PROCESSED_TIME_ORDER, limit, "row_pos"
    )
    latest_per_prefix = top_n_per_group(
        explode_prefixes(latest_per_user),
        ["prefix"],
        PROCESSED_TIME_ORDER,
        limit,
        "row_pos",
    )
    totals = sum_counts_by(explode_prefixes(count_by(events, "user_id")), "prefix")
    prefix_results = latest_per_prefix.join(
        totals.withColumnRenamed("event_count", "matched_events"), "prefix"
    )
    output_columns = [
        "id",
        "user_id",
        "event_type",
        "source",
        "event_time",
        "processed_time",
    ]
    return salted_join(
        prefix_requests, prefix_results, ["prefix"], ["request_id"]
    ).select("request_id", "row_pos", "matched_events", *output_columns)


def lookup_recent_lists(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Fetch the user's latest writes as of each request, keeping those since the last list expiry."""
    output_columns = ["id", "user_id", "event_type", "event_time", "processed_time"]
    requested_at = col("requested_at")
    ttl_ranges = requests.filter(col("user_id").isNotNull()).select(
        "request_id",
        "user_id",
        *alias_columns(
            start_time=requested_at - recent_lists.LIST_TTL,
            end_time=requested_at,
            limit=row_limit(DEFAULT_RECENT_EVENT_LIMIT, recent_lists.MAX_LIST_LENGTH),
        ),
    )
    writes = bloom_prefilter(
        events.select(*output_columns), ttl_ranges.select("user_id")
    )
    range_index = build_range_index(writes, ttl_ranges, ["user_id"], "processed_time")
    unexpired_ranges = range_index.ranges.filter(col("first_no") <= col("last_no"))
    spans = unexpired_ranges.withColumn(
        "first_no", greatest(col("last_no") - col("limit") + 1, lit(1))
    )
    entries = join_span_entries(spans, range_index.events, ["user_id"])
    return recent_lists.get_writes_since_expiry(entries, "request_id").select(
        "request_id", "list_pos", *output_columns
    )


def lookup_heat_maps(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return a heat map for every request, with all zeros for an unknown user or expired list."""
    keys = ["request_id", "user_id"]
    entries = lookup_recent_lists(
        requests.withColumn("row_limit", lit(HEAT_MAP_EVENT_LIMIT)), events
    )
    heat_maps = build_heat_maps(union_by_name(entries, requests.select(*keys)), keys)
    return heat_maps.select(
        "request_id", "event_type", *heat_maps.drop("request_id", "event_type").columns
    )


def _is_valid_range_request() -> Column:
    is_valid_range = coalesce(col("start_time") <= col("end_time"), lit(False))
    return col("user_id").isNotNull() & is_valid_range
