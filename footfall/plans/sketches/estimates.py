"""Approximate distinct user counts, delay quantiles and a Bloom filter of known users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from footfall.catalog import job
from footfall.functions.clock import date_of, elapsed, monday_of
from footfall.functions.columns import alias_columns, record
from footfall.operators.bloom import DEFAULT_BITS_PER_KEY, build_filter, probe_filter
from footfall.sources.event_table import read_events
from footfall.sources.storage import resolve_output_dir
from footfall.sources.tables import read_table, write_table

# A HyperLogLog sketch of 2**14 registers takes at most 16 KiB and has a standard error of 0.8%.
SKETCH_PRECISION = 14

QUANTILES = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}

# A quantile's relative rank error within its group is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


@job
def approx_distinct_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct users for each event type per day, week and month.

    Writes one sketch per day and type to `daily_user_sketches` and derives all periods from them.
    """
    path = f"{resolve_output_dir(spark, out_dir, 'sketches')}/daily_user_sketches"
    sketches = daily_user_sketches(read_events(spark, data_dir))
    return estimate_users_per_period(write_table(sketches, path, sort_by=["day"]))


@job
def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail ingestion delay per source and day."""
    return estimate_delay_quantiles(read_events(spark, data_dir))


@job
def known_user_filter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bits_per_user: int = DEFAULT_BITS_PER_KEY,
) -> DataFrame:
    """Write a Bloom filter of all users to `known_users` and probe it for each requested user."""
    path = f"{resolve_output_dir(spark, out_dir, 'sketches')}/known_users"
    bloom_filter = write_table(
        build_filter(read_events(spark, data_dir), "user_id", bits_per_user), path
    )
    requested_users = (
        read_table(spark, data_dir, "query_requests")
        .filter((col("kind") != "user_prefix") & isnotnull("user_id"))
        .groupBy("user_id")
        .agg(count("*").alias("request_count"))
    )
    return probe_filter(requested_users, "user_id", bloom_filter, "maybe_known")


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Compute the exact `event_count` and a HyperLogLog sketch of `users` per day and type."""
    # Hash the IDs first, because the sketch ignores empty strings.
    user_sketch = hll_sketch_agg(xxhash64("user_id"), SKETCH_PRECISION)
    return events.groupBy(date_of("event_time").alias("day"), "event_type").agg(
        *alias_columns(event_count=count("*"), users=user_sketch)
    )


def estimate_users_per_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct users per day, week (from Monday) and month."""
    starts = {
        "day": col("day"),
        "week": monday_of("day"),
        "month": trunc("day", "month"),
    }
    periods = (
        record(grain=lit(grain), period_start=start) for grain, start in starts.items()
    )
    estimate = hll_sketch_estimate(hll_union_agg("users"))
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", "event_type")
        .agg(*alias_columns(event_count=F.sum("event_count"), approx_users=estimate))
    )


def estimate_delay_quantiles(events: DataFrame) -> DataFrame:
    """Estimate ingestion delay quantiles in microseconds, with an exact minimum and maximum.

    Delays are negative when the client's clock is ahead.
    """
    delay = elapsed("event_time", "processed_time")
    estimates = percentile_approx(delay, list(QUANTILES.values()), QUANTILE_ACCURACY)
    # Clamp to the exact range: the sketch stores doubles, so an extreme delay may round outside it.
    quantiles = {
        name: least(greatest(estimates[index], F.min(delay)), F.max(delay))
        for index, name in enumerate(QUANTILES)
    }
    return events.groupBy(
        "source", date_of("processed_time").alias("processed_date")
    ).agg(
        *alias_columns(
            event_count=count("*"),
            min_us=F.min(delay),
            **quantiles,
            max_us=F.max(delay),
        )
    )
