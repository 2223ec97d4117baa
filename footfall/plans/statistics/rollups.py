"""Hourly and daily rollups of event counts per type."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from footfall.catalog import job
from footfall.functions.boards import TOP_TYPES
from footfall.functions.clock import (
    date_of,
    day_key,
    day_start,
    hour_key,
    is_in_date_range,
)
from footfall.functions.grading import DEFAULT_GRADING_THRESHOLDS, GradingThresholds
from footfall.operators.ranges import hourly_counts
from footfall.operators.ranking import top_n_per_group, sum_counts_by
from footfall.operators.reports import union_sections
from footfall.sources.event_table import read_events
from footfall.sources.storage import materialise, resolve_output_dir
from footfall.sources.tables import replace_dates


@job
def rebuild_time_rollups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
    grading: GradingThresholds = DEFAULT_GRADING_THRESHOLDS,
) -> DataFrame:
    """Rebuild the `hourly_counts` and `daily_counts` tables for all dates or a date range.

    The live leaderboards count by processing time; this job assigns late events to their
    event-time buckets. Only partitions in the range are read and overwritten. Returns the full
    contents of both tables.
    """
    rollup_dir = resolve_output_dir(spark, out_dir, "rollups")
    events = read_events(spark, data_dir).filter(
        is_in_date_range("event_date", first_date, last_date)
    )
    hourly_df = materialise(
        hourly_counts(events).withColumnRenamed("hour_start", "bucket_start")
    )
    daily_df = sum_counts_by(
        hourly_df, day_start("bucket_start").alias("bucket_start"), "event_type"
    )

    def write_rollup(counts: DataFrame, table_name: str) -> DataFrame:
        graded = counts.withColumns(
            {
                "hot_level": grading.hot_level("event_count"),
                "event_date": date_of("bucket_start"),
            }
        )
        table = replace_dates(
            graded, f"{rollup_dir}/{table_name}", "event_date", first_date, last_date
        )
        return table.drop("event_date")

    return union_sections(
        "grain",
        hour=write_rollup(hourly_df, "hourly_counts"),
        day=write_rollup(daily_df, "daily_counts"),
    )


@job
def top_types_per_period(
    spark: SparkSession, data_dir: str, size: int = TOP_TYPES
) -> DataFrame:
    """Rank the top event types per processing hour and day, including expired leaderboards."""
    period_keys = explode(array(hour_key("hour_start"), day_key("hour_start")))
    hourly_df = hourly_counts(read_events(spark, data_dir), "processed_time")
    counts = sum_counts_by(
        hourly_df.withColumn("period", period_keys), "period", "event_type"
    )
    ranked = top_n_per_group(counts, ["period"], ["event_count", "event_type"], size)
    return ranked.select("period", "rank", "event_type", "event_count")
