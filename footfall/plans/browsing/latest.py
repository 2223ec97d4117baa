"""Latest events per user and event type, ordered by event time with ties broken by higher id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from footfall.catalog import job
from footfall.functions.clock import date_of, is_in_dates
from footfall.operators.joins import broadcast_if_small
from footfall.operators.ranking import (
    EVENT_TIME_ORDER,
    PROCESSED_TIME_ORDER,
    top_n,
    top_n_per_skewed_group,
)
from footfall.plans.browsing.filters import ALL_EVENTS, EVENT_VIEW_COLUMNS, EventFilter
from footfall.sources.event_table import read_events
from footfall.sources.schemas import LOG_POSITION_COLUMNS
from footfall.sources.storage import materialise
from footfall.sources.tables import collect_distinct_dates

DEFAULT_USER_EVENT_LIMIT = 100


@job
def latest_events_per_user(
    spark: SparkSession,
    data_dir: str,
    limit: int = DEFAULT_USER_EVENT_LIMIT,
    only: EventFilter = ALL_EVENTS,
) -> DataFrame:
    """List each user's latest events without their payloads."""
    events = only.apply(read_events(spark, data_dir)).select("id", *EVENT_VIEW_COLUMNS)
    return get_latest_per_group(events, ["user_id"], limit)


@job
def latest_events_per_type(
    spark: SparkSession, data_dir: str, limit: int = 20, only: EventFilter = ALL_EVENTS
) -> DataFrame:
    """List the latest events of each event type with their payloads.

    Ranking reads only the type, time and id columns. Payloads are then read only from the date
    partitions that contain the top-ranked events.
    """
    events = only.apply(read_events(spark, data_dir))
    ranked = get_latest_per_group(
        events.select("event_type", *EVENT_TIME_ORDER), ["event_type"], limit
    )
    latest_ids = materialise(
        ranked.select("id", "row_pos", date_of("event_time").alias("day"))
    )
    pruned_events = events.filter(
        is_in_dates("event_date", collect_distinct_dates(latest_ids, "day"))
    )
    output_columns = [
        "id",
        "user_id",
        "source",
        "event_time",
        "event_data",
        "processed_time",
    ]
    return pruned_events.join(broadcast_if_small(latest_ids), "id").select(
        "event_type", "row_pos", *output_columns
    )


@job
def latest_events_per_user_and_type(
    spark: SparkSession, data_dir: str, limit: int = 3, only: EventFilter = ALL_EVENTS
) -> DataFrame:
    """List the latest events for each combination of user and event type."""
    events = only.apply(read_events(spark, data_dir)).select("id", *EVENT_VIEW_COLUMNS)
    return get_latest_per_group(events, ["user_id", "event_type"], limit)


@job
def event_history(
    spark: SparkSession, data_dir: str, only: EventFilter = ALL_EVENTS
) -> DataFrame:
    """List all matching events, newest first, without their payloads."""
    events = only.apply(read_events(spark, data_dir)).select("id", *EVENT_VIEW_COLUMNS)
    return events.orderBy(*map(desc, EVENT_TIME_ORDER))


@job
def last_handled_events(
    spark: SparkSession, data_dir: str, limit: int = 20, only: EventFilter = ALL_EVENTS
) -> DataFrame:
    """List the most recently processed matching events with their log positions."""
    events = only.apply(read_events(spark, data_dir))
    projected = events.select(
        "id",
        "user_id",
        "event_type",
        "source",
        "event_time",
        "processed_time",
        *LOG_POSITION_COLUMNS
    )
    return top_n(projected, PROCESSED_TIME_ORDER, limit, "row_pos")


def get_latest_per_group(events: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """Return the latest `limit` events per group, with the keys and a 1-based `row_pos` first."""
    other_columns = [name for name in events.columns if name not in keys]
    latest = top_n_per_skewed_group(events, keys, EVENT_TIME_ORDER, limit, "row_pos")
    return latest.select(*keys, "row_pos", *other_columns)
