"""Streaming hot-data analysis that reads the live leaderboards instead of raw events."""

from pyspark.sql import DataFrame, SparkSession

from footfall.catalog import job
from footfall.functions.grading import DEFAULT_GRADING_THRESHOLDS, GradingThresholds
from footfall.operators.counters import aggregate_streaming_counters
from footfall.plans.hot_data.analysis import (
    ANALYSIS_SCHEMA,
    TopTypesSnapshot,
    analyse_leaderboards,
)
from footfall.plans.hot_data.history import RUN_INTERVAL
from footfall.sources.storage import resolve_output_dir
from footfall.sources.upsert_table import UpsertTable
from footfall.streaming.boards import LiveLeaderboards
from footfall.streaming.runner import TriggerConfig, run, stream_table

RUN_INTERVAL_TRIGGER = TriggerConfig(flush_seconds=RUN_INTERVAL.seconds)


@job
def stream_hot_data_analysis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = RUN_INTERVAL_TRIGGER,
    grading: GradingThresholds = DEFAULT_GRADING_THRESHOLDS,
) -> DataFrame:
    """Update leaderboards and overwrite `hot_data` and the top-types snapshot every five minutes.

    Each batch reads only its new events and the counters, regardless of the length of the history.
    """
    output_dir = resolve_output_dir(spark, out_dir, "hot-data")
    leaderboards = LiveLeaderboards(spark, output_dir)
    snapshot = TopTypesSnapshot(spark, output_dir)
    analysis_table = UpsertTable(
        spark, f"{output_dir}/hot_data", ANALYSIS_SCHEMA, ["section", "rank"]
    )

    def process_batch(updated_counters: DataFrame, batch_id: int) -> None:
        now = leaderboards.update(updated_counters, batch_id)
        analysis_table.replace(
            batch_id,
            analyse_leaderboards(leaderboards.table.read(), now, grading=grading),
        )
        snapshot.replace(analysis_table.read(), now)

    counters = aggregate_streaming_counters(
        stream_table(spark, data_dir, "stored_events", pace)
    )
    run(counters, process_batch, output_dir, "live_boards", pace)
    return analysis_table.read()
