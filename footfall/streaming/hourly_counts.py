"""Hourly counts by event time, with late events tracked separately as corrections."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from footfall.catalog import job
from footfall.functions.clock import HOUR, hour_start
from footfall.functions.columns import alias_columns
from footfall.sources.schemas import BIGINT, TEXT, TIME, build_schema
from footfall.sources.storage import resolve_output_dir
from footfall.sources.upsert_table import UpsertTable
from footfall.streaming.runner import (
    DRAIN_TRIGGER,
    TriggerConfig,
    await_all,
    create_stream_writer,
    start,
    stream_table,
    make_upsert_handler,
)

_KEY_SCHEMA = build_schema(hour_start=TIME, event_type=TEXT)
_COUNTS_SCHEMA = build_schema(
    _KEY_SCHEMA, on_time_count=BIGINT, late_count=BIGINT, corrected_count=BIGINT
)


@job
def stream_hourly_counts_with_late_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DRAIN_TRIGGER,
    grace_minutes: int = 60,
) -> DataFrame:
    """Maintain the `hourly_counts` table and copy late-arriving events to `late_events`.

    Lateness is determined per row from its event and processing times. A watermark would let one
    skewed client clock close every window, and would drop the late rows this job needs.
    """
    output_dir = resolve_output_dir(spark, out_dir, "hourly-counts")
    table = UpsertTable(
        spark, f"{output_dir}/hourly_counts", _COUNTS_SCHEMA, _KEY_SCHEMA.names
    )
    events = stream_table(spark, data_dir, "stored_events", pace)
    is_late_event = is_late(timedelta(minutes=grace_minutes))
    counts = events.groupBy(
        hour_start("event_time").alias("hour_start"), "event_type"
    ).agg(
        *alias_columns(
            on_time_count=count_if(~is_late_event),
            late_count=count_if(is_late_event),
            corrected_count=count("*"),
        )
    )
    late_writer = create_stream_writer(
        events.filter(is_late_event), output_dir, "late_events", pace
    ).format("parquet")
    await_all(
        start(counts, make_upsert_handler(table), output_dir, "hourly_counts", pace),
        late_writer.start(f"{output_dir}/late_events"),
    )
    return table.read()


def is_late(grace_period: timedelta) -> Column:
    """Return whether an event was processed after its hourly window and grace period had ended."""
    return col("processed_time") >= hour_start("event_time") + (HOUR + grace_period)
