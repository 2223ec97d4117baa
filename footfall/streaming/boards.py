"""Streaming counters and the leaderboards derived from them."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall.catalog import job
from footfall.functions.boards import explode_leaderboard_entries
from footfall.operators import wire
from footfall.operators.counters import (
    is_past_max_expiry,
    get_last_write_time,
    aggregate_streaming_counters,
    filter_unexpired,
)
from footfall.operators.ranking import count_by, top_n_per_group, sum_counts_by
from footfall.sources.append_table import AppendTable
from footfall.sources.schemas import (
    BIGINT,
    INT,
    LOG_POSITION_SCHEMA,
    TEXT,
    TIME,
    build_schema,
)
from footfall.sources.storage import cached, resolve_output_dir
from footfall.sources.upsert_table import UpsertTable
from footfall.streaming.consumer import RECORDS_TABLE
from footfall.streaming.memory import DeduplicationLedger
from footfall.streaming.runner import (
    DRAIN_TRIGGER,
    TriggerConfig,
    advance_state,
    create_stream_reader,
    run,
    run_chained_streams,
    start,
    stream_table,
)


@job
def maintain_live_boards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DRAIN_TRIGGER,
) -> DataFrame:
    """Maintain event counts per type, user, hour and day in the `live_boards` table.

    Hourly and daily buckets use processing time, and expire 24 hours and 7 days after their last
    write, respectively.
    """
    output_dir = resolve_output_dir(spark, out_dir, "live-boards")
    leaderboards = LiveLeaderboards(spark, output_dir)
    counters = aggregate_streaming_counters(
        stream_table(spark, data_dir, "stored_events", pace)
    )
    run(counters, leaderboards.update, output_dir, "live_boards", pace)
    return leaderboards.read()


@job
def stream_live_leaderboards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DRAIN_TRIGGER,
    size: int = 10,
) -> DataFrame:
    """Maintain the message log's top event types and users in the `leaderboards` table.

    One stream deduplicates redelivered records and appends per-batch counts to `member_gains`. A
    second sums them in Spark's state store. Counts increase monotonically, so only the previous
    top N and the updated members need to be ranked.
    """
    output_dir = resolve_output_dir(spark, out_dir, "leaderboards")
    dedup_ledger = DeduplicationLedger(
        spark, f"{output_dir}/ranked_records", LOG_POSITION_SCHEMA, "logged_at"
    )
    count_schema = build_schema(board=TEXT, member=TEXT, event_count=BIGINT)
    member_keys = ("board", "member")
    increments_table = AppendTable(spark, f"{output_dir}/member_gains", count_schema)
    leaderboard_schema = build_schema(
        board=TEXT, rank=INT, member=TEXT, event_count=BIGINT
    )
    leaderboards = UpsertTable(
        spark, f"{output_dir}/leaderboards", leaderboard_schema, ["board", "rank"]
    )

    def append_batch_counts(batch_df: DataFrame, batch_id: int) -> None:
        with cached(dedup_ledger.unseen(batch_df, batch_id)) as records:
            events = wire.decode_messages(records).filter(wire.is_valid_event())
            increments_table.append(
                batch_id,
                count_by(events.select(explode_leaderboard_entries()), *member_keys),
            )
            dedup_ledger.record(records, batch_id)

    def update_rankings(updated_counts: DataFrame, batch_id: int) -> None:
        if batch_id < leaderboards.next_batch_id():
            return advance_state(updated_counts)
        candidates = updated_counts.unionByName(
            leaderboards.before(batch_id).drop("rank")
        )
        latest_counts = candidates.groupBy(*member_keys).agg(
            F.max("event_count").alias("event_count")
        )
        leaderboards.replace(
            batch_id,
            top_n_per_group(latest_counts, ["board"], ["event_count", "member"], size),
        )

    record_stream = stream_table(spark, data_dir, RECORDS_TABLE, pace)
    totals = sum_counts_by(
        create_stream_reader(spark, pace)
        .schema(count_schema)
        .parquet(increments_table.path),
        *member_keys,
    )
    run_chained_streams(
        pace,
        partial(
            start, record_stream, append_batch_counts, output_dir, "member_gains", pace
        ),
        partial(start, totals, update_rankings, output_dir, "leaderboards", pace),
    )
    return leaderboards.read()


class LiveLeaderboards:
    """Persisted leaderboards. Spark aggregates in its state store and emits only updated rows."""

    def __init__(self, spark: SparkSession, out_dir: str):
        key_schema = build_schema(board=TEXT, bucket_start=TIME, member=TEXT)
        schema = build_schema(key_schema, event_count=BIGINT, last_write=TIME)
        self.table = UpsertTable(
            spark, f"{out_dir}/live_boards", schema, key_schema.names
        )

    def read(self) -> DataFrame:
        """Return the counters for unexpired buckets."""
        last_write_time = get_last_write_time(self.table.read(col("board") == "type"))
        return filter_unexpired(self.table.read(), last_write_time).select(
            "board", "bucket", "member", "event_count"
        )

    def update(self, updated_counts: DataFrame, batch_id: int) -> datetime | None:
        """Upsert updated counters and delete expired buckets that late data can no longer renew.

        Returns the latest write time across all leaderboards.
        """
        with cached(updated_counts):
            type_counts = self.table.before(batch_id, col("board") == "type")
            last_write_time = get_last_write_time(
                updated_counts.unionByName(type_counts)
            )
            expired_counts = self.table.before(
                batch_id, is_past_max_expiry(last_write_time)
            )
            self.table.upsert(
                batch_id,
                updated_counts.filter(~is_past_max_expiry(last_write_time)),
                removed=expired_counts,
            )
        return last_write_time
