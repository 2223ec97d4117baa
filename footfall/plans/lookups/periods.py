"""Batch lookups for counts per event type over a time range."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    least,
    row_number,
    when,
)

from footfall.catalog import job
from footfall.functions.boards import DAILY_TTL, HOURLY_TTL, TOP_TYPES
from footfall.functions.clock import (
    HOUR,
    MICROSECOND,
    day_key,
    hour_key,
    parse_period_key,
    lookback_start,
    window_start,
)
from footfall.functions.columns import alias_columns
from footfall.functions.text import is_non_empty
from footfall.operators.bloom import bloom_prefilter
from footfall.operators.joins import (
    lookup_join,
    never_broadcast,
    salted_join,
    repartition_for_fanout,
)
from footfall.operators.ranges import (
    RANGE_COLUMNS,
    count_in_ranges,
    hourly_counts,
    type_counts_in_ranges,
)
from footfall.plans.lookups.requests import read_requests, row_limit
from footfall.sources.event_table import read_events
from footfall.sources.storage import materialise, resolve_output_dir
from footfall.sources.tables import write_table


@job
def trailing_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer requests for one type's count in the trailing hour, day, week or month."""
    requests = read_requests(spark, data_dir, "type_period")
    return lookup_trailing_periods(requests, read_events(spark, data_dir))


@job
def range_top_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer requests for the most frequent event types in a time range."""
    requests = read_requests(spark, data_dir, "range_stats")
    return lookup_top_types(requests, read_events(spark, data_dir))


@job
def range_counts_from_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the `hourly_rollup` table and use it to count events by type in each requested range.

    Raw events are counted only in a range's partial hours; the result includes both subtotals.
    """
    events = read_events(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir, 'range-rollup')}/hourly_rollup"
    rollup = write_table(hourly_counts(events), path, sort_by=["hour_start"])
    return lookup_rollup_counts(
        read_requests(spark, data_dir, "range_stats"), events, rollup
    )


@job
def period_board_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer requests for an hourly or daily leaderboard as of the request time."""
    requests = read_requests(spark, data_dir, "period_stats")
    return lookup_period_leaderboards(requests, read_events(spark, data_dir))


def lookup_trailing_periods(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Resolve each request's period to a time range and count the matching events in it."""
    ranges = requests.select(
        "request_id",
        "event_type",
        *alias_columns(
            period_text=when(is_non_empty("period_text"), col("period_text")).otherwise(
                "day"
            ),
            start_time=lookback_start("requested_at", "period_text"),
            end_time="requested_at",
        ),
    )
    return count_in_ranges(
        bloom_prefilter(events, ranges.select("event_type")), ranges, ["event_type"]
    )


def lookup_top_types(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return the top types in each request's event-time range."""
    ranges = requests.select(
        "request_id", *RANGE_COLUMNS, row_limit(TOP_TYPES).alias("limit")
    )
    counts = type_counts_in_ranges(events, materialise(hourly_counts(events)), ranges)
    return _rank_types_per_range(ranges, counts).select(
        "request_id", "rank", "event_type", "event_count"
    )


def lookup_rollup_counts(
    requests: DataFrame, events: DataFrame, rollup: DataFrame
) -> DataFrame:
    """Count events by type in each request's range; `rollup` holds the events' hourly counts."""
    ranges = requests.select("request_id", *RANGE_COLUMNS)
    counts = type_counts_in_ranges(events, rollup, ranges)
    return salted_join(ranges, counts, RANGE_COLUMNS, ["request_id"]).select(
        "request_id", "event_type", "event_count", "rollup_count", "edge_count"
    )


def lookup_period_leaderboards(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Rebuild each leaderboard from the events processed in its period up to the request time.

    A leaderboard's TTL exceeds its period, so only the period's last write determines its expiry.
    """
    rollup = materialise(
        events.groupBy(
            window_start("processed_time", HOUR).alias("hour_start"), "event_type"
        ).agg(
            *alias_columns(event_count=count("*"), last_write=F.max("processed_time"))
        )
    )
    period_keys = explode(array(hour_key("hour_start"), day_key("hour_start")))
    last_writes = (
        rollup.withColumn("period_text", period_keys)
        .groupBy("period_text")
        .agg(F.max("last_write").alias("last_write"))
    )
    period_start, period_length = parse_period_key("period_text")
    ttl = when(period_length == HOUR, HOURLY_TTL).otherwise(DAILY_TTL)
    ranges = (
        lookup_join(requests, last_writes, ["period_text"], ["request_id"])
        .filter(col("requested_at") <= col("last_write") + ttl)
        .select(
            "request_id",
            "period_text",
            *alias_columns(
                start_time=period_start,
                end_time=least(
                    "requested_at", period_start + period_length - MICROSECOND
                ),
                limit=row_limit(TOP_TYPES),
            ),
        )
    )
    ranges = materialise(ranges)
    counts = type_counts_in_ranges(events, rollup, ranges, "processed_time")
    return _rank_types_per_range(ranges, counts).select(
        "request_id", "rank", "period_text", "event_type", "event_count"
    )


def _rank_types_per_range(ranges: DataFrame, counts: DataFrame) -> DataFrame:
    """Rank the types once per distinct range, then apply each request's own limit.

    Each ranking is first truncated to the largest limit requested for its range.
    """
    max_limits = repartition_for_fanout(
        ranges.groupBy(*RANGE_COLUMNS).agg(F.max("limit").alias("greatest_limit")),
        *RANGE_COLUMNS,
    )
    rank_window = Window.partitionBy(*RANGE_COLUMNS).orderBy(
        desc("event_count"), desc("event_type")
    )
    ranked = counts.withColumn("rank", row_number().over(rank_window))
    top_types = ranked.join(never_broadcast(max_limits), list(RANGE_COLUMNS)).filter(
        "rank <= greatest_limit"
    )
    return salted_join(ranges, top_types, RANGE_COLUMNS, ["request_id"]).filter(
        col("rank") <= col("limit")
    )
