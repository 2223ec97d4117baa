"""Monitoring metrics for the collector and the consumer."""

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    zeroifnull,
)

from footfall.catalog import job
from footfall.functions.clock import (
    MINUTE,
    SECOND,
    time_bucket_start,
    elapsed,
    hour_start,
    moment,
)
from footfall.functions.columns import alias_columns, percent
from footfall.operators.intake import DROPPED, REJECTED, STORED, decode_records
from footfall.operators.joins import union_by_name
from footfall.operators.ordering import SlicedWindow
from footfall.sources.append_table import AppendTable
from footfall.sources.schemas import (
    BIGINT,
    DOUBLE,
    LOG_POSITION_SCHEMA,
    TABLE_SCHEMAS,
    TEXT,
    TIME,
    build_schema,
)
from footfall.sources.storage import cached, materialise, resolve_output_dir
from footfall.sources.upsert_table import UpsertTable
from footfall.streaming.consumer import RECORDS_TABLE, Consumer
from footfall.streaming.memory import (
    DeduplicationLedger,
    increment_counters,
    to_epoch_micros,
)
from footfall.streaming.runner import (
    DRAIN_TRIGGER,
    TriggerConfig,
    await_all,
    run,
    stream_table,
)

_MINUTE_TYPE_KEY_SCHEMA = build_schema(tick=BIGINT, minute_start=TIME, event_type=TEXT)
_SENDS_SCHEMA = build_schema(_MINUTE_TYPE_KEY_SCHEMA, sent=BIGINT, failed=BIGINT)
_TYPE_TOTALS_SCHEMA = build_schema(
    event_type=TEXT, first_minute=TIME, sent=BIGINT, failed=BIGINT
)
_METRICS_SCHEMA = build_schema(
    _MINUTE_TYPE_KEY_SCHEMA,
    type_sent=BIGINT,
    total_sent=BIGINT,
    total_failed=BIGINT,
    events_per_second=DOUBLE,
)
_OUTCOMES_SCHEMA = build_schema(
    delivered=BIGINT, redelivered=BIGINT, dropped=BIGINT, rejected=BIGINT, stored=BIGINT
)
_PROGRESS_SCHEMA = build_schema(
    batch_id=BIGINT,
    topic=TEXT,
    received=BIGINT,
    redelivered=BIGINT,
    dropped=BIGINT,
    rejected=BIGINT,
    queued=BIGINT,
    flushed=BIGINT,
    batch_size=BIGINT,
    batch_seconds=DOUBLE,
    records_per_second=DOUBLE,
)


@job
def producer_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DRAIN_TRIGGER,
) -> DataFrame:
    """Maintain the collector's per-minute running totals and throughput in `producer_metrics`.

    A late receipt corrects its own minute and all subsequent totals. Minutes before the batch's
    earliest minute are not read; their contribution is derived from the totals per event type.
    """
    output_dir = resolve_output_dir(spark, out_dir, "producer-metrics")
    source_name = "send_receipts"
    ledger = DeduplicationLedger(
        spark, f"{output_dir}/seen_receipts", TABLE_SCHEMAS[source_name], "finished_at"
    )
    sends_table = UpsertTable(
        spark,
        f"{output_dir}/sends_per_minute",
        _SENDS_SCHEMA,
        _MINUTE_TYPE_KEY_SCHEMA.names,
    )
    totals_table = UpsertTable(
        spark, f"{output_dir}/sends_per_type", _TYPE_TOTALS_SCHEMA, ["event_type"]
    )
    metrics_table = UpsertTable(
        spark,
        f"{output_dir}/producer_metrics",
        _METRICS_SCHEMA,
        _MINUTE_TYPE_KEY_SCHEMA.names,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(ledger.unseen(batch, batch_id)) as receipts:
            deltas = materialise(sends_per_minute(receipts))
            time_filter = col("tick") >= deltas.agg(F.min("tick")).first()[0]
            stored_sends = materialise(sends_table.before(batch_id, time_filter))
            stored_totals = totals_table.before(batch_id)
            negated_sends = stored_sends.withColumns(
                {"sent": -col("sent"), "failed": -col("failed")}
            )
            baseline_totals = _sum_by_type(union_by_name(stored_totals, negated_sends))
            metrics_table.upsert(
                batch_id,
                compute_running_totals(
                    union_by_name(deltas, stored_sends), baseline_totals
                ),
            )
            sends_table.upsert(
                batch_id, increment_counters(sends_table, stored_sends, deltas)
            )
            totals_table.replace(
                batch_id, _sum_by_type(union_by_name(stored_totals, deltas))
            )
            ledger.record(receipts, batch_id)

    run(
        stream_table(spark, data_dir, source_name, pace),
        process_batch,
        output_dir,
        "producer_metrics",
        pace,
    )
    return metrics_table.read().drop("tick")


@job
def consumer_processing_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DRAIN_TRIGGER,
) -> DataFrame:
    """Count delivered records by outcome, per topic and hour, in the `processing_stats` table."""
    output_dir = resolve_output_dir(spark, out_dir, "processing-stats")
    ledger = DeduplicationLedger(
        spark, f"{output_dir}/counted_records", LOG_POSITION_SCHEMA, "logged_at"
    )
    key_schema = build_schema(hour_start=TIME, topic=TEXT)
    stats_table = UpsertTable(
        spark,
        f"{output_dir}/processing_stats",
        build_schema(key_schema, _OUTCOMES_SCHEMA),
        key_schema.names,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        group_cols = alias_columns(hour_start=hour_start("logged_at"), topic="topic")
        with (
            cached(ledger.unseen(batch, batch_id)) as records,
            cached(
                count_outcomes(batch, decode_records(records), group_cols)
            ) as deltas,
        ):
            stats_table.upsert(
                batch_id,
                increment_counters(stats_table, stats_table.before(batch_id), deltas),
            )
            ledger.record(records, batch_id)

    run(
        stream_table(spark, data_dir, RECORDS_TABLE, pace),
        process_batch,
        output_dir,
        "processing_stats",
        pace,
    )
    stored_pct = zeroifnull(percent(STORED, col(STORED) + col(REJECTED)))
    return stats_table.read().select(
        "topic", "hour_start", *_OUTCOMES_SCHEMA.names, stored_pct.alias("stored_pct")
    )


@job
def stream_progress_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DRAIN_TRIGGER,
) -> DataFrame:
    """Run the consumer and log metrics per batch and topic to the `consumer_progress` table.

    `queued` counts the events that passed validation, and `flushed` counts those read back from
    the event table. The two differ only if the table has lost rows.
    """
    consumer = MonitoredConsumer(spark, resolve_output_dir(spark, out_dir, "monitored"))
    await_all(consumer.start(stream_table(spark, data_dir, RECORDS_TABLE, pace), pace))
    return consumer.progress.read()


class MonitoredConsumer(Consumer):
    """A consumer that records progress metrics for each batch."""

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.progress = AppendTable(
            spark, f"{out_dir}/consumer_progress", _PROGRESS_SCHEMA
        )

    def consume(self, batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        with self.new_records(batch, batch_id) as records:
            self.store(records, batch_id)
            elapsed_seconds = time.monotonic() - start_time
            batch_size = lit(batch.count()).cast("bigint")
            flushed_counts = self.events.read(batch_id).groupBy("topic").count()
            topic_counts = count_outcomes(batch, records, [col("topic")]).join(
                flushed_counts, "topic", "left"
            )
            progress_cols = {
                "batch_id": lit(batch_id).cast("bigint"),
                "received": col("delivered"),
                "queued": col(STORED),
                "flushed": zeroifnull("count"),
                "batch_size": batch_size,
                "batch_seconds": lit(elapsed_seconds),
                "records_per_second": batch_size / elapsed_seconds,
            }
            self.progress.append(batch_id, topic_counts.withColumns(progress_cols))


def sends_per_minute(receipts: DataFrame) -> DataFrame:
    """Count successful and failed send attempts per completion minute and event type."""
    is_failed = isnotnull("error_text")
    minute = time_bucket_start("finished_at", MINUTE).alias("minute_start")
    counts = alias_columns(sent=count_if(~is_failed), failed=count_if(is_failed))
    sends = receipts.groupBy(minute, "event_type").agg(*counts)
    return sends.withColumn("tick", to_epoch_micros("minute_start"))


def compute_running_totals(sends: DataFrame, baseline_totals: DataFrame) -> DataFrame:
    """Compute running totals and average throughput from the first minute to each minute in `sends`.

    `baseline_totals` holds each event type's `first_minute` and its totals prior to `sends`. These
    rows have a null `minute_start`, so they sort first and seed the running totals.
    """
    sums = alias_columns(sent=F.sum("sent"), failed=F.sum("failed"))
    first_minute_agg = F.min(coalesce("first_minute", "minute_start")).alias(
        "first_minute"
    )
    sends = materialise(
        union_by_name(sends, baseline_totals)
        .groupBy(*_MINUTE_TYPE_KEY_SCHEMA.names)
        .agg(*sums, first_minute_agg)
    )
    first_minute = moment(sends.agg(first_minute_agg).first()[0])
    totals = SlicedWindow(
        sends.groupBy("minute_start").agg(*sums), [], ["minute_start"]
    ).running(sums={"total_sent": "sent", "total_failed": "failed"})
    type_window = Window.partitionBy("event_type").orderBy("minute_start")
    uptime = elapsed(first_minute, col("minute_start") + MINUTE, SECOND)
    return (
        sends.withColumn("type_sent", F.sum("sent").over(type_window))
        .join(totals, "minute_start")
        .withColumn("events_per_second", col("total_sent") / uptime)
        .select(*_METRICS_SCHEMA.names)
    )


def count_outcomes(
    delivered: DataFrame, records: DataFrame, group_cols: list[Column]
) -> DataFrame:
    """Count `delivered` rows, redeliveries and the outcomes of new, decoded `records` per group."""
    outcome = col("outcome")
    delivered_count = count_if(outcome.isNull())
    counts = {name: count_if(outcome == name) for name in (DROPPED, REJECTED, STORED)}
    return (
        union_by_name(records, delivered)
        .groupBy(*group_cols)
        .agg(
            *alias_columns(
                delivered=delivered_count,
                redelivered=delivered_count - count(outcome),
                **counts,
            )
        )
    )


def _sum_by_type(partial_counts: DataFrame) -> DataFrame:
    """Aggregate a union of per-type totals and per-minute send counts into totals per event type."""
    first_minute_agg = F.min(coalesce("first_minute", "minute_start"))
    return partial_counts.groupBy("event_type").agg(
        *alias_columns(
            first_minute=first_minute_agg, sent=F.sum("sent"), failed=F.sum("failed")
        )
    )
