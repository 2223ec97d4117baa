"""Hour-over-hour trends of every event type, by event time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from footfall.catalog import job
from footfall.functions.clock import HOUR
from footfall.functions.grading import (
    DEFAULT_GRADING_THRESHOLDS,
    GradingThresholds,
    growth_pct,
)
from footfall.operators.ranges import hourly_counts
from footfall.sources.event_table import read_events
from footfall.sources.storage import materialise


@job
def trending_all_hours(
    spark: SparkSession,
    data_dir: str,
    grading: GradingThresholds = DEFAULT_GRADING_THRESHOLDS,
) -> DataFrame:
    """Find every hour in which a type's count rose or fell sharply from the previous hour."""
    return compute_hourly_trends(read_events(spark, data_dir), grading)


def compute_hourly_trends(
    events: DataFrame, grading: GradingThresholds = DEFAULT_GRADING_THRESHOLDS
) -> DataFrame:
    """Compute trends for every hour except the first, which has no baseline.

    The window runs over hourly aggregates, so even a skewed type has only one row per hour.
    """
    rollup = materialise(hourly_counts(events))
    first_hour = rollup.agg(F.min("hour_start")).scalar()
    type_window = Window.partitionBy("event_type").orderBy("hour_start")
    is_adjacent = lag("hour_start").over(type_window) == col("hour_start") - HOUR
    previous_count = when(is_adjacent, lag("event_count").over(type_window)).otherwise(
        0
    )
    return (
        rollup.withColumn("previous_count", previous_count)
        .withColumnRenamed("event_count", "current_count")
        .filter(col("hour_start") > first_hour)
        .filter(grading.is_trend("current_count", "previous_count"))
        .withColumn("growth_pct", growth_pct("current_count", "previous_count"))
    )
