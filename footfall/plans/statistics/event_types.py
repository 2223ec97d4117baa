"""Counts per event type."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit

from footfall.catalog import job
from footfall.functions.boards import TOP_TYPES
from footfall.functions.clock import DAY, moment, lookback_start
from footfall.functions.columns import alias_columns, record
from footfall.functions.grading import DEFAULT_GRADING_THRESHOLDS, GradingThresholds
from footfall.operators.ranking import count_by, top_n_by_count
from footfall.operators.reports import union_sections
from footfall.plans.browsing.filters import ALL_EVENTS, EventFilter
from footfall.sources.event_table import (
    get_snapshot_as_of,
    filter_by_event_time,
    read_events,
)

TRAILING_PERIODS = ("hour", "day", "week", "month")
_LONGEST_MONTH = 31 * DAY


@job
def total_events(
    spark: SparkSession, data_dir: str, only: EventFilter = ALL_EVENTS
) -> DataFrame:
    """Count the matching events."""
    return count_by(only.apply(read_events(spark, data_dir)))


@job
def type_distribution(
    spark: SparkSession, data_dir: str, only: EventFilter = ALL_EVENTS
) -> DataFrame:
    """Count the matching events per type, with each type's first and last event time."""
    return summarise_event_types(only.apply(read_events(spark, data_dir)))


@job
def top_event_types(
    spark: SparkSession,
    data_dir: str,
    size: int = TOP_TYPES,
    only: EventFilter = ALL_EVENTS,
    grading: GradingThresholds = DEFAULT_GRADING_THRESHOLDS,
) -> DataFrame:
    """Rank the most frequent types among the matching events and assign popularity levels."""
    return get_hot_types(only.apply(read_events(spark, data_dir)), size, grading)


@job
def trailing_type_counts(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count events per type over the trailing hour, day, week and month.

    Only types seen in the trailing month are included.
    """
    return count_trailing_periods(
        *get_snapshot_as_of(read_events(spark, data_dir), as_of)
    )


@job
def today_and_current_hour_stats(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    size: int = TOP_TYPES,
) -> DataFrame:
    """Rank the top event types for the current day and hour so far, by event time."""
    events, now = get_snapshot_as_of(read_events(spark, data_dir), as_of)
    return get_current_period_top_types(events, now, size)


def summarise_event_types(events: DataFrame) -> DataFrame:
    """Compute `event_count`, `first_event` and `last_event` per event type."""
    return events.groupBy("event_type").agg(
        *alias_columns(
            event_count=count("*"),
            first_event=F.min("event_time"),
            last_event=F.max("event_time"),
        )
    )


def get_top_types(events: DataFrame, size: int = TOP_TYPES) -> DataFrame:
    """Return `rank`, `event_type` and `event_count` for the most frequent event types."""
    return top_n_by_count(count_by(events, "event_type"), "event_type", size)


def get_hot_types(
    events: DataFrame,
    size: int = TOP_TYPES,
    grading: GradingThresholds = DEFAULT_GRADING_THRESHOLDS,
) -> DataFrame:
    """Return the most frequent event types with their popularity `level`."""
    return get_top_types(events, size).withColumn(
        "level", grading.hot_level("event_count")
    )


def count_trailing_periods(events: DataFrame, now: datetime) -> DataFrame:
    """Count events per type for all four trailing periods in one scan of the last month."""
    starts = {
        period: lookback_start(moment(now), lit(period)) for period in TRAILING_PERIODS
    }
    counts = (
        record(
            period=lit(period),
            start_time=start,
            end_time=moment(now),
            event_count=count_if(col("event_time") >= start),
        )
        for period, start in starts.items()
    )
    return (
        filter_by_event_time(events, now - _LONGEST_MONTH, now)
        .filter(col("event_time") >= starts["month"])
        .groupBy("event_type")
        .agg(array(*counts).alias("periods"))
        .select("event_type", inline("periods"))
    )


def get_current_period_top_types(
    events: DataFrame, now: datetime, size: int = TOP_TYPES
) -> DataFrame:
    """Return the top event types for the current day and hour, up to and including `now`."""

    def rank_types_since(start: datetime, label: str) -> DataFrame:
        ranked = get_top_types(filter_by_event_time(events, start, now), size)
        return ranked.withColumns(
            {"period_label": lit(label), "query_time": moment(now)}
        )

    hour_start = now.replace(minute=0, second=0, microsecond=0)
    return union_sections(
        "scope",
        today=rank_types_since(hour_start.replace(hour=0), now.date().isoformat()),
        current_hour=rank_types_since(hour_start, hour_start.isoformat(" ", "minutes")),
    )
