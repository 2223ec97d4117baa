"""Backfill of the analysis runs, scheduled every five minutes, over the full event history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from footfall.catalog import job
from footfall.functions.boards import (
    SNAPSHOT_TTL,
    TOP_TYPES,
    TOP_USERS,
    explode_leaderboard_entries,
)
from footfall.functions.clock import (
    time_bucket_start,
    date_of,
    elapsed,
    moment,
    window_start,
    is_in_date_range,
)
from footfall.functions.columns import alias_columns
from footfall.functions.grading import DEFAULT_GRADING_THRESHOLDS, GradingThresholds
from footfall.operators.joins import lookup_join
from footfall.operators.ordering import SlicedWindow
from footfall.operators.ranking import count_by
from footfall.operators.standings import standings_over_time
from footfall.plans.lookups.requests import read_requests
from footfall.sources.event_table import read_events
from footfall.sources.storage import materialise, resolve_output_dir
from footfall.sources.tables import replace_dates, write_table

RUN_INTERVAL = timedelta(minutes=5)


@job
def scheduled_hot_data_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
    grading: GradingThresholds = DEFAULT_GRADING_THRESHOLDS,
) -> DataFrame:
    """Write the graded top types and users of every run with new events to `run_history`.

    Overwrites the runs in the given date range, or all runs if none is given. Returns the table.
    """
    events = read_events(spark, data_dir)
    if last_date:
        events = events.filter(
            is_in_date_range(date_of("processed_time"), None, last_date)
        )
    if first_date:
        # Earlier events only seed the first run's counts, so collapse them into one time bucket.
        baseline_time = moment(first_date) - 2 * RUN_INTERVAL
        events = events.withColumn(
            "processed_time", greatest("processed_time", baseline_time)
        )
    runs = compute_run_leaderboards(events, grading)
    path = f"{resolve_output_dir(spark, out_dir, 'hot-data')}/run_history"
    runs_with_date = runs.withColumn("run_date", date_of("run_time"))
    return replace_dates(runs_with_date, path, "run_date", first_date, last_date).drop(
        "run_date"
    )


@job
def top_snapshot_lookups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every run's top-types snapshot and look up the one valid at each request's time."""
    path = f"{resolve_output_dir(spark, out_dir, 'hot-data')}/snapshot_history"
    snapshots = write_table(build_snapshots(read_events(spark, data_dir)), path)
    return lookup_snapshots(read_requests(spark, data_dir, "top_snapshot"), snapshots)


def compute_run_leaderboards(
    events: DataFrame, grading: GradingThresholds = DEFAULT_GRADING_THRESHOLDS
) -> DataFrame:
    """Compute each run's type and user leaderboards from events processed strictly before it."""
    is_type_board = col("board") == "type"
    rank_limit = when(is_type_board, TOP_TYPES).otherwise(TOP_USERS)
    level = when(is_type_board, grading.hot_level("event_count"))
    return (
        _compute_run_rankings(
            events.select("processed_time", explode_leaderboard_entries()),
            max(TOP_TYPES, TOP_USERS),
        )
        .filter(col("rank") <= rank_limit)
        .withColumn("level", level.otherwise(grading.activity_level("event_count")))
    )


def build_snapshots(events: DataFrame) -> DataFrame:
    """Build one row per run up to the latest processing time, with `entries` and their validity.

    A run with no new events repeats the previous entries, which refreshes their TTL.
    """
    entry = struct("rank", col("member").alias("event_type"), "event_count")
    type_entries = events.select(
        "processed_time", *alias_columns(board=lit("type"), member="event_type")
    )
    changes = (
        _compute_run_rankings(type_entries, TOP_TYPES)
        .groupBy("run_time")
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    descending_window = SlicedWindow(
        materialise(changes), [], ["run_time"], descending=True
    )
    # Drop the last change: it belongs to the run after the last event, which has not happened yet.
    change_intervals = descending_window.preceding("run_time", "next_change").dropna(
        subset="next_change"
    )
    run_offsets = sequence(lit(0), elapsed("run_time", "next_change", RUN_INTERVAL) - 1)
    snapshot_time = col("run_time") + lit(RUN_INTERVAL) * col("repeat")
    return change_intervals.withColumn("repeat", explode(run_offsets)).select(
        *alias_columns(
            snapshot_time=snapshot_time, valid_until=snapshot_time + SNAPSHOT_TTL
        ),
        "entries",
    )


def lookup_snapshots(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the entries of the latest snapshot as of each request, unless it has expired."""
    last_run_time = snapshots.agg(F.max("snapshot_time")).first()[0]
    run_time = least(
        time_bucket_start("requested_at", RUN_INTERVAL), moment(last_run_time)
    )
    lookups = requests.select(
        "request_id", "requested_at", run_time.alias("snapshot_time")
    )
    return (
        lookup_join(lookups, snapshots, ["snapshot_time"], ["request_id"])
        .filter(col("requested_at") < col("valid_until"))
        .select("request_id", inline("entries"), "snapshot_time", "valid_until")
    )


def _compute_run_rankings(entries: DataFrame, limit: int) -> DataFrame:
    bucket_start = window_start("processed_time", RUN_INTERVAL).alias("since")
    increments = count_by(entries, bucket_start, "board", "member")
    run_time = col("since") + RUN_INTERVAL
    return standings_over_time(
        increments.withColumn("run_time", run_time), "run_time", limit
    )
