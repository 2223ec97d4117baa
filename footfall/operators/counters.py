"""Counters for the four leaderboards: per type, per user, and hourly and daily per type."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, when

from footfall.functions.boards import DAILY_TTL, HOURLY_TTL
from footfall.functions.clock import (
    DAY,
    HOUR,
    day_key,
    day_start,
    hour_key,
    moment,
    window_start,
)
from footfall.functions.columns import alias_columns, record
from footfall.operators.joins import union_by_name

_OVERALL = "all"


def aggregate_counters(events: DataFrame) -> DataFrame:
    """Aggregate a table of events into the `event_count` and `last_write` of every counter.

    The three event type leaderboards are rolled up from a single count per hour and type.
    """
    aggregations = alias_columns(
        event_count=count("*"), last_write=F.max("processed_time")
    )
    hourly_counts = _with_hour(events).groupBy("hour", "event_type").agg(*aggregations)
    user_counts = events.groupBy("user_id").agg(*aggregations)
    return _rollup_counters(hourly_counts, _type_counters()).unionByName(
        user_counts.select(inline(array(_user_counter())), "event_count", "last_write")
    )


def aggregate_streaming_counters(stream: DataFrame) -> DataFrame:
    """Like `aggregate_counters`, but as a single aggregation that a streaming query can maintain."""
    increments = _with_hour(stream).withColumns(
        {"event_count": lit(1), "last_write": "processed_time"}
    )
    return _rollup_counters(increments, [*_type_counters(), _user_counter()])


def get_last_write_time(counters: DataFrame) -> datetime | None:
    """Return the latest write time across all counters, or None if there are none."""
    return counters.agg(F.max("last_write")).first()[0]


def with_counter_expiry(counters: DataFrame) -> DataFrame:
    """Add each counter's `bucket` name and an `expires_at` based only on its own last write."""
    bucket_name = (
        when(col("board") == "hourly", hour_key("bucket_start"))
        .when(col("board") == "daily", day_key("bucket_start"))
        .otherwise(_OVERALL)
    )
    expires_at = when(_has_ttl(), col("last_write") + _bucket_ttl())
    return counters.withColumns({"bucket": bucket_name, "expires_at": expires_at})


def filter_unexpired(counters: DataFrame, now: datetime | None) -> DataFrame:
    """Return the counters not yet expired at `now`, with their `bucket` and its `expires_at`."""
    counters = with_counter_expiry(counters)
    bucket_window = Window.partitionBy("board", "bucket_start")
    ttl_counters = counters.filter(_has_ttl()).withColumn(
        "expires_at", F.max("expires_at").over(bucket_window)
    )
    return union_by_name(
        counters.filter(~_has_ttl()),
        ttl_counters.filter(col("expires_at") >= moment(now)),
    )


def is_past_max_expiry(now: datetime | None) -> Column:
    """Check whether a counter's bucket would have expired even with a write at its very end."""
    bucket_duration = when(col("board") == "hourly", HOUR).otherwise(DAY)
    return _has_ttl() & (
        col("bucket_start") + bucket_duration + _bucket_ttl() <= moment(now)
    )


def _with_hour(events: DataFrame) -> DataFrame:
    return events.withColumn("hour", window_start("processed_time", HOUR))


def _type_counters() -> list[Column]:
    bucket_starts = {
        "type": moment(None),
        "hourly": col("hour"),
        "daily": day_start("hour"),
    }
    return [
        record(board=lit(board), bucket_start=start, member="event_type")
        for board, start in bucket_starts.items()
    ]


def _user_counter() -> Column:
    return record(board=lit("user"), bucket_start=moment(None), member="user_id")


def _rollup_counters(increments: DataFrame, counter_keys: list[Column]) -> DataFrame:
    return (
        increments.select(inline(array(*counter_keys)), "event_count", "last_write")
        .groupBy("board", "bucket_start", "member")
        .agg(
            *alias_columns(
                event_count=F.sum("event_count"), last_write=F.max("last_write")
            )
        )
    )


def _has_ttl() -> Column:
    return col("board").isin("hourly", "daily")


def _bucket_ttl() -> Column:
    return when(col("board") == "hourly", HOURLY_TTL).otherwise(DAILY_TTL)
