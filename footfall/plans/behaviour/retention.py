"""Active user and retention metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_diff,
    explode,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from footfall.catalog import job
from footfall.functions.clock import date_of, monday_of
from footfall.functions.columns import alias_columns, percent, integer_divide
from footfall.sources.event_table import read_events

ACTIVE_WINDOW_DAYS = (1, 7, 30)


@job
def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users by the week of their first event and count those active in each later week."""
    return compute_retention_cohorts(read_events(spark, data_dir))


@job
def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact 1-, 7- and 30-day active user counts and new user counts per date."""
    return count_active_users_by_date(read_events(spark, data_dir))


def compute_retention_cohorts(events: DataFrame) -> DataFrame:
    """Return one row per cohort and week in which any of its users was active."""
    user_weeks = events.select(
        "user_id", monday_of("event_time").alias("week")
    ).distinct()
    weeks_later = integer_divide(date_diff("week", "cohort_week"), 7).cast("int")
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retained_pct", percent("active_users", "cohort_size"))
    )


def count_active_users_by_date(events: DataFrame) -> DataFrame:
    """Compute exact rolling active user counts without a distinct count per window.

    On any date a user is counted once, through their latest active day, so each active day
    covers the dates up to the user's next one. Active days are aggregated by the length of
    that range before being exploded into calendar dates.
    """
    max_window_days = max(ACTIVE_WINDOW_DAYS)
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_covered = least(
        date_diff(lead("day").over(user_window), "day"), lit(max_window_days)
    )
    daily_activity = (
        events.select("user_id", date_of("event_time").alias("day"))
        .distinct()
        .withColumns(
            {
                "stands_for": days_covered,
                "is_first": isnull(lag("day").over(user_window)),
            }
        )
        .groupBy("day", "stands_for")
        .agg(*alias_columns(users=count("*"), newcomers=count_if("is_first")))
        .withColumn("age", explode(sequence(lit(0), col("stands_for") - 1)))
    )
    age = col("age")
    counts = {
        f"users_{days}d": F.sum(when(age < days, col("users")))
        for days in ACTIVE_WINDOW_DAYS
    }
    return (
        daily_activity.groupBy(date_add("day", age).alias("activity_date"))
        .agg(
            *alias_columns(**counts, new_users=F.sum(when(age == 0, col("newcomers"))))
        )
        .dropna(subset="users_1d")
        .withColumn("new_pct", percent("new_users", "users_1d"))
    )
