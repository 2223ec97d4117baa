"""Event counts per user."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, zeroifnull

from footfall.catalog import job
from footfall.functions.boards import TOP_USERS
from footfall.functions.clock import moment
from footfall.functions.columns import alias_columns
from footfall.functions.grading import DEFAULT_GRADING_THRESHOLDS, GradingThresholds
from footfall.operators.joins import union_by_name
from footfall.operators.ordering import SlicedWindow
from footfall.operators.ranking import count_by, top_n_by_count
from footfall.plans.browsing.filters import ALL_EVENTS, EventFilter
from footfall.plans.lookups.requests import read_requests
from footfall.sources.event_table import get_snapshot_as_of, read_events
from footfall.sources.storage import materialise, resolve_output_dir
from footfall.sources.tables import write_table

RECENT_WINDOW = timedelta(days=30)


@job
def top_active_users(
    spark: SparkSession,
    data_dir: str,
    size: int = TOP_USERS,
    only: EventFilter = ALL_EVENTS,
    grading: GradingThresholds = DEFAULT_GRADING_THRESHOLDS,
) -> DataFrame:
    """Rank the users with the most matching events and assign activity levels."""
    return active_users(only.apply(read_events(spark, data_dir)), size, grading)


@job
def user_activity_ranking(
    spark: SparkSession,
    data_dir: str,
    grading: GradingThresholds = DEFAULT_GRADING_THRESHOLDS,
) -> DataFrame:
    """Export the full leaderboard with each user's event count, rank and activity level."""
    return rank_all_users(read_events(spark, data_dir), grading)


@job
def user_summaries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Summarise all users, including unknown users whose summary was requested.

    Overwrites the `user_summaries` table; `calculated_at` is the as-of time of the counts.
    """
    events, now = get_snapshot_as_of(read_events(spark, data_dir), as_of)
    summaries = summarise_users(
        events, read_requests(spark, data_dir, "user_summary"), now
    )
    path = f"{resolve_output_dir(spark, out_dir, 'summaries')}/user_summaries"
    written_df = write_table(summaries.withColumn("calculated_at", moment(now)), path)
    return written_df.drop("calculated_at")


def active_users(
    events: DataFrame,
    size: int = TOP_USERS,
    grading: GradingThresholds = DEFAULT_GRADING_THRESHOLDS,
) -> DataFrame:
    """Return `rank`, `user_id`, `event_count` and `level` for the most active users."""
    ranked = top_n_by_count(count_by(events, "user_id"), "user_id", size)
    return ranked.withColumn("level", grading.activity_level("event_count"))


def rank_all_users(
    events: DataFrame, grading: GradingThresholds = DEFAULT_GRADING_THRESHOLDS
) -> DataFrame:
    """Rank all users by descending event count, breaking ties by descending user ID."""
    counts = materialise(count_by(events, "user_id"))
    ranked = SlicedWindow(
        counts, [], ["event_count", "user_id"], descending=True
    ).numbered("rank")
    return ranked.withColumn("activity_level", grading.activity_level("event_count"))


def summarise_users(events: DataFrame, requests: DataFrame, now: datetime) -> DataFrame:
    """Return one row per user and event type, with the user's all-time and 30-day totals.

    A `user_id` in `requests` that has no events gets one row with zero counts and an empty type.
    """
    is_recent = col("event_time").between(moment(now - RECENT_WINDOW), moment(now))
    counts = events.groupBy("user_id", "event_type").agg(
        *alias_columns(type_count=count("*"), recent=count_if(is_recent))
    )
    user_window = Window.partitionBy("user_id")
    summaries = union_by_name(
        counts, requests.select("user_id").dropna().distinct()
    ).select(
        "user_id",
        *alias_columns(
            event_type=coalesce("event_type", lit("")),
            type_count=zeroifnull("type_count"),
            total_events=zeroifnull(F.sum("type_count").over(user_window)),
            recent_30d=zeroifnull(F.sum("recent").over(user_window)),
        ),
    )
    return summaries.filter((col("type_count") > 0) | (col("total_events") == 0))
