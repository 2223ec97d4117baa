"""Alerts for IP addresses with repeated login failures."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, explode

from footfall.catalog import job
from footfall.functions.clock import time_bucket_start, date_of
from footfall.functions.columns import alias_columns
from footfall.functions.text import is_non_empty, is_event_type
from footfall.sources.schemas import BIGINT, DATE, TEXT, TIME, build_schema
from footfall.sources.storage import cached, resolve_output_dir
from footfall.sources.upsert_table import UpsertTable
from footfall.streaming.memory import near_days, build_approximate_key_filter
from footfall.streaming.runner import DRAIN_TRIGGER, TriggerConfig, run, stream_table

# Slide interval of the sliding windows. Each window is two intervals long.
WINDOW_SLIDE = timedelta(minutes=5)

_FAILURE_SCHEMA = build_schema(day=DATE, ip_address=TEXT, user_id=TEXT, event_time=TIME)
_WINDOW_SCHEMA = build_schema(ip_address=TEXT, window_start=TIME)
_ALERT_SCHEMA = build_schema(
    _WINDOW_SCHEMA,
    failures=BIGINT,
    user_count=BIGINT,
    first_failure=TIME,
    last_failure=TIME,
)


@job
def stream_login_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DRAIN_TRIGGER,
    min_failures: int = 5,
) -> DataFrame:
    """Upsert into `login_alerts` each IP and ten-minute window with at least `min_failures` failures.

    Each batch updates only the windows it affects, using the stored failures for those days.
    """
    output_dir = resolve_output_dir(spark, out_dir, "login-alerts")
    failures_table = UpsertTable(
        spark, f"{output_dir}/login_failures", _FAILURE_SCHEMA, _FAILURE_SCHEMA.names
    )
    alerts_table = UpsertTable(
        spark, f"{output_dir}/login_alerts", _ALERT_SCHEMA, _WINDOW_SCHEMA.names
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as new_failures:
            date_filter = near_days(new_failures, "event_time", batch_id, -1, 1)
            stored_failures = failures_table.before(
                batch_id,
                date_filter,
                build_approximate_key_filter(new_failures.select("ip_address")),
            )
            window_counts = count_failures_per_window(
                new_failures.unionByName(stored_failures).distinct()
            )
            affected_windows = (
                _assign_sliding_windows(new_failures)
                .select(*_WINDOW_SCHEMA.names)
                .distinct()
            )
            updated_counts = window_counts.join(
                affected_windows, _WINDOW_SCHEMA.names, "left_semi"
            )
            alerts_table.upsert(
                batch_id, updated_counts.filter(col("failures") >= min_failures)
            )
            failures_table.upsert(batch_id, new_failures)

    failures = (
        stream_table(spark, data_dir, "stored_events", pace)
        .filter(is_event_type("LOGIN_FAILURE") & is_non_empty("ip_address"))
        .withColumn("day", date_of("event_time"))
    )
    run(
        failures.select(*_FAILURE_SCHEMA.names),
        process_batch,
        output_dir,
        "login_alerts",
        pace,
    )
    return alerts_table.read()


def count_failures_per_window(failures: DataFrame) -> DataFrame:
    """Count failures and distinct users per IP address and window. Expects deduplicated input."""
    return (
        _assign_sliding_windows(failures)
        .groupBy(*_WINDOW_SCHEMA.names)
        .agg(
            *alias_columns(
                failures=count("*"),
                user_count=count_distinct("user_id"),
                first_failure=F.min("event_time"),
                last_failure=F.max("event_time"),
            )
        )
    )


def _assign_sliding_windows(failures: DataFrame) -> DataFrame:
    latest_start = time_bucket_start("event_time", WINDOW_SLIDE)
    return failures.withColumn(
        "window_start", explode(array(latest_start - WINDOW_SLIDE, latest_start))
    )
