"""Collector-to-broker delivery health and undelivered events."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    struct,
    zeroifnull,
)

from footfall.catalog import job
from footfall.functions.clock import HOUR, MICROSECOND, SECOND, elapsed, window_start
from footfall.functions.columns import alias_columns, percent
from footfall.operators.intake import get_accepted_events, decode_requests, to_messages
from footfall.operators.joins import never_broadcast
from footfall.sources.storage import materialise, resolve_output_dir
from footfall.sources.tables import read_table, write_table

_MICROS_PER_MILLI = timedelta(milliseconds=1) // MICROSECOND


@dataclass(frozen=True)
class HealthThresholds:
    """Success rate and latency thresholds that an hour of deliveries must meet to be healthy."""

    min_success_pct: int = 95
    max_mean_ms: int = 1000


DEFAULT_HEALTH_THRESHOLDS = HealthThresholds()


@job
def delivery_health_by_hour(
    spark: SparkSession,
    data_dir: str,
    targets: HealthThresholds = DEFAULT_HEALTH_THRESHOLDS,
) -> DataFrame:
    """Check the broker's hourly success rate and latency against their targets."""
    return compute_hourly_health(read_table(spark, data_dir, "send_receipts"), targets)


@job
def undelivered_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the events that the collector accepted but the broker never confirmed.

    Non-critical events are fire-and-forget, so the client never learns of the loss. The messages
    are written to `undelivered_messages`, ready to be republished.
    """
    requests = read_table(spark, data_dir, "collect_requests").distinct()
    accepted = get_accepted_events(decode_requests(requests))
    undelivered = materialise(
        find_unconfirmed_events(accepted, read_table(spark, data_dir, "send_receipts"))
    )
    output_dir = resolve_output_dir(spark, out_dir, "undelivered")
    write_table(to_messages(undelivered), f"{output_dir}/undelivered_messages")
    output_columns = [
        "received_at",
        "topic",
        "critical",
        "user_id",
        "event_type",
        "attempts",
        "last_error",
    ]
    return undelivered.select("request_id", "event_pos", *output_columns)


def compute_hourly_health(
    receipts: DataFrame, targets: HealthThresholds = DEFAULT_HEALTH_THRESHOLDS
) -> DataFrame:
    """Compute health metrics for each hour with send attempts, deduplicating identical receipts."""
    latency = elapsed("sent_at", "finished_at")
    attempts = count("*")
    successes = count_if(isnull("error_text"))
    total_latency = F.sum(latency)
    meets_success_target = 100 * successes >= targets.min_success_pct * attempts
    meets_latency_target = (
        total_latency <= targets.max_mean_ms * _MICROS_PER_MILLI * attempts
    )
    metrics = alias_columns(
        attempts=attempts,
        success_pct=percent(successes, attempts),
        mean_ms=total_latency / attempts / _MICROS_PER_MILLI,
        max_ms=F.max(latency) / _MICROS_PER_MILLI,
        events_per_second=successes / (HOUR // SECOND),
        healthy=meets_success_target & meets_latency_target,
    )
    hour = window_start("sent_at", HOUR).alias("hour_start")
    return receipts.distinct().groupBy(hour).agg(*metrics)


def find_unconfirmed_events(accepted: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return events without a successful receipt, with their failed `attempts` and `last_error`."""
    join_keys = ["request_id", "event_pos"]
    aggregations = alias_columns(
        attempts=count("*"),
        confirmed=bool_or(isnull("error_text")),
        last_error=F.max(struct("finished_at", "error_text"))["error_text"],
    )
    send_results = receipts.distinct().groupBy(*join_keys).agg(*aggregations)
    return (
        accepted.join(never_broadcast(send_results), join_keys, "left")
        .filter(~col("confirmed").eqNullSafe(True))
        .withColumn("attempts", zeroifnull("attempts"))
        .drop("confirmed")
    )
