"""Incrementally load new event files into the daily statistics table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.catalog import job
from footfall.functions.clock import moment
from footfall.plans.statistics.daily_stats import DailyStats, daily_counts
from footfall.sources.event_table import get_latest_processed_time
from footfall.sources.storage import materialise, resolve_output_dir
from footfall.streaming.runner import TriggerConfig, run, stream_table

# Each load rewrites the affected dates, so process all new files in a single batch.
_SINGLE_BATCH_TRIGGER = TriggerConfig(bytes_per_batch=2**62)


@job
def daily_stats_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    increment_hours: int = 24,
) -> DataFrame:
    """Upsert new events into `daily_stats` and return each row with the last load's merge action.

    The first run backfills the history, then merges the last `increment_hours` as an increment.
    Later runs merge all newly arrived files, regardless of the timestamps they contain.
    """
    output_dir = resolve_output_dir(spark, out_dir, "daily-stats")
    table = DailyStats(spark, f"{output_dir}/daily_stats")

    def merge_batch(events: DataFrame, batch_id: int) -> None:
        if batch_id:
            return table.merge(batch_id + 1, materialise(daily_counts(events)))
        cutoff = moment(get_latest_processed_time(events)) - timedelta(
            hours=increment_hours
        )
        counts = materialise(
            daily_counts(events, (col("processed_time") < cutoff).alias("is_old"))
        )
        table.merge(0, counts.filter("is_old"))
        table.merge(1, counts.filter("NOT is_old"))

    events = stream_table(spark, data_dir, "stored_events", _SINGLE_BATCH_TRIGGER)
    projected_events = events.select(
        "user_id", "event_type", "event_time", "processed_time"
    )
    run(projected_events, merge_batch, output_dir, "daily_stats", _SINGLE_BATCH_TRIGGER)
    return table.with_last_actions()
