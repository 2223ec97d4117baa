"""Real-time statistics with one row per user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, timestamp_seconds, zeroifnull

from footfall.catalog import job
from footfall.functions.clock import DAY, time_bucket_index, date_of
from footfall.functions.columns import alias_columns
from footfall.operators.joins import never_broadcast
from footfall.sources.schemas import BIGINT, DATE, TEXT, TIME, build_schema
from footfall.sources.storage import cached, resolve_output_dir
from footfall.sources.upsert_table import UpsertTable
from footfall.streaming.runner import (
    DRAIN_TRIGGER,
    TriggerConfig,
    await_all,
    start,
    stream_table,
    make_upsert_handler,
)

_LATEST_EVENT_SCHEMA = build_schema(
    event_time=TIME, id=BIGINT, event_type=TEXT, source=TEXT, session_id=TEXT
)
_USER_TOTALS_SCHEMA = build_schema(
    user_id=TEXT, total_events=BIGINT, first_seen=TIME, latest=_LATEST_EVENT_SCHEMA
)
_DAILY_COUNTS_SCHEMA = build_schema(day=DATE, user_id=TEXT, day_events=BIGINT)


@job
def stream_user_realtime_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DRAIN_TRIGGER,
) -> DataFrame:
    """Maintain each user's totals, first and last activity and latest event in `user_stats`.

    Counts are held in Spark's state store, so a micro-batch needs no table lookup and upserts
    only the users it contains. Counts per processing date go to `user_days`. No reset is needed
    at midnight: the count defaults to 0 for users with no row for the new day.
    """
    output_dir = resolve_output_dir(spark, out_dir, "user-stats")
    totals_table = UpsertTable(
        spark, f"{output_dir}/user_stats", _USER_TOTALS_SCHEMA, ["user_id"]
    )
    daily_counts_table = UpsertTable(
        spark, f"{output_dir}/user_days", _DAILY_COUNTS_SCHEMA, ["day", "user_id"]
    )
    last_day_table = UpsertTable(
        spark, f"{output_dir}/last_day", build_schema(day=DATE), ["day"]
    )

    def upsert_daily_counts(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            make_upsert_handler(daily_counts_table)(batch_df, batch_id)
            days_df = batch_df.select("day").union(last_day_table.before(batch_id))
            last_day_table.replace(batch_id, days_df.agg(F.max("day").alias("day")))

    events_df = stream_table(spark, data_dir, "stored_events", pace)
    await_all(
        start(
            _aggregate_user_totals(events_df),
            make_upsert_handler(totals_table),
            output_dir,
            "user_stats",
            pace,
        ),
        start(
            _aggregate_daily_counts(events_df),
            upsert_daily_counts,
            output_dir,
            "user_days",
            pace,
        ),
    )
    today_counts_df = daily_counts_table.read(
        col("day") == last_day_table.read().agg(F.max("day")).first()[0]
    )
    return (
        totals_table.read()
        .join(never_broadcast(today_counts_df), "user_id", "left")
        .select(
            "user_id",
            "total_events",
            *alias_columns(
                today_events=zeroifnull("day_events"),
                first_seen="first_seen",
                last_seen="latest.event_time",
                last_type="latest.event_type",
                last_source="latest.source",
                last_session="latest.session_id",
            ),
        )
    )


def _aggregate_user_totals(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy("user_id").agg(
        *alias_columns(
            total_events=count("*"),
            first_seen=F.min("event_time"),
            latest=F.max(struct(*_LATEST_EVENT_SCHEMA.names)),
        )
    )


def _aggregate_daily_counts(events_df: DataFrame) -> DataFrame:
    """Count events per user and processing date.

    Only the latest day is reported, so a watermark can evict the state for earlier days.
    """
    # The watermark needs a timestamp after the Unix epoch; any that increases with the day works.
    watermark_ts = timestamp_seconds(2 * (time_bucket_index("processed_time", DAY) + 1))
    return (
        events_df.withColumn("instant", watermark_ts)
        .withWatermark("instant", "1 second")
        .groupBy("instant", date_of("processed_time").alias("day"), "user_id")
        .agg(count("*").alias("day_events"))
    )
