"""Streaming collector that validates raw requests and publishes their events to topics."""

from dataclasses import replace
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from footfall.arguments import ArgumentError
from footfall.catalog import job
from footfall.functions.clock import moment, utc_now
from footfall.operators import intake
from footfall.operators.reports import union_sections
from footfall.session import uses_fair_scheduler
from footfall.sources.append_table import AppendTable
from footfall.sources.json_files import read_json_requests
from footfall.sources.schemas import (
    BIGINT,
    EVENT_SCHEMA,
    INT,
    TABLE_SCHEMAS,
    TEXT,
    TIME,
    build_schema,
)
from footfall.sources.storage import cached, resolve_output_dir
from footfall.sources.topics import NO_KAFKA, KafkaCluster, open_topic_folders
from footfall.streaming.memory import DeduplicationLedger
from footfall.streaming.runner import (
    DRAIN_TRIGGER,
    TriggerConfig,
    await_all,
    create_stream_reader,
    run_chained_streams,
    start,
    stream_table,
)

REQUESTS_TABLE = "collect_requests"

_EVENT_KEY_SCHEMA = build_schema(request_id=BIGINT, event_pos=INT)
_REJECTED_SCHEMA = build_schema(
    TABLE_SCHEMAS[REQUESTS_TABLE],
    errors=ArrayType(build_schema(event_pos=INT, field=TEXT, message=TEXT)),
)
_CONFIRMED_FLUSH_SECONDS = 1


@job
def collect_and_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DRAIN_TRIGGER,
    json_dir: str | None = None,
    kafka: KafkaCluster = NO_KAFKA,
) -> DataFrame:
    """Validate the collected requests and publish each accepted event to its topic.

    Requests are read from `data_dir`, or from the JSON files under `json_dir` if set. Messages
    are written to one JSON directory per topic under `topics`, and also to Kafka if servers are
    configured. Invalid requests go to `rejected_requests`. A rerun publishes only new events.
    Returns all published events, read back from the topics.
    """
    collector = Collector(spark, resolve_output_dir(spark, out_dir, "collector"), kafka)
    if json_dir:
        requests = read_json_requests(create_stream_reader(spark, pace), json_dir)
    else:
        requests = stream_table(spark, data_dir, REQUESTS_TABLE, pace)
    await_all(collector.start(requests, pace))
    return intake.from_messages(collector.topics.read())


@job
def stream_critical_event_lane(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DRAIN_TRIGGER,
    lane: Literal["both", "confirmed", "ordinary"] = "both",
) -> DataFrame:
    """Route critical events to a confirmed priority lane, so ordinary events do not block them.

    Each lane is a separate query with its own checkpoint, trigger and scheduler pool. With fair
    scheduling, the confirmed lane gets the next free task slot. Running tasks are never preempted,
    so run each `lane` as a separate application if you need a strict latency bound.
    """
    output_dir = resolve_output_dir(spark, out_dir, "lanes")
    publishers = ConfirmedEventPublisher(spark, output_dir), EventPublisher(
        spark, output_dir
    )
    start_fns = [
        partial(publisher.start, data_dir, pace)
        for publisher in publishers
        if lane in ("both", publisher.name)
    ]
    if uses_fair_scheduler(spark):
        await_all(*(start_query() for start_query in start_fns))
    elif pace.follow and lane == "both":
        raise ArgumentError(
            "To follow both lanes at once, set spark.scheduler.mode to FAIR."
        )
    else:
        # Jobs are scheduled in FIFO order, so run the confirmed lane first.
        run_chained_streams(pace, *start_fns)
    events = union_sections(
        "lane", **{publisher.name: publisher.events.read() for publisher in publishers}
    )
    return events.select(
        "request_id", "event_pos", "lane", "user_id", "event_type", "event_time"
    )


class Collector:
    """Deduplicates requests, publishes their events, and stores rejected requests with errors."""

    def __init__(
        self, spark: SparkSession, out_dir: str, kafka: KafkaCluster = NO_KAFKA
    ):
        self.topics = open_topic_folders(spark, f"{out_dir}/topics")
        self.rejected = AppendTable(
            spark, f"{out_dir}/rejected_requests", _REJECTED_SCHEMA
        )
        self._seen = _open_request_ledger(spark, f"{out_dir}/seen_requests")
        self._out_dir, self._kafka = out_dir, kafka

    def start(self, requests: DataFrame, pace: TriggerConfig) -> StreamingQuery:
        """Start the query on a stream with the `collect_requests` schema."""
        return start(requests, self.publish, self._out_dir, "collector", pace)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate, validate and publish one micro-batch of requests."""
        with (
            cached(self._seen.unseen(batch_df, batch_id)) as requests,
            cached(intake.decode_requests(requests)) as decoded_df,
        ):
            messages = intake.to_messages(intake.get_accepted_events(decoded_df))
            self.topics.append(batch_id, messages)
            if self._kafka.servers:
                # A replayed batch may be written to Kafka twice; duplicates have the same keys.
                self._kafka.write(messages)
            self.rejected.append(
                batch_id, intake.get_rejected_requests(requests, decoded_df)
            )
            self._seen.record(requests, batch_id)


class EventPublisher:
    """Publishes the ordinary lane: accepted events that need no delivery confirmation."""

    name = "ordinary"

    def __init__(self, spark: SparkSession, out_dir: str):
        self._spark, self._out_dir = spark, f"{out_dir}/{self.name}"
        schema = build_schema(_EVENT_KEY_SCHEMA, EVENT_SCHEMA, topic=TEXT)
        self.events = AppendTable(spark, f"{self._out_dir}/events", schema)
        self._seen = _open_request_ledger(spark, f"{self._out_dir}/seen_requests")

    def start(self, data_dir: str, pace: TriggerConfig) -> StreamingQuery:
        """Start the query on the requests in `data_dir`."""
        requests = stream_table(self._spark, data_dir, REQUESTS_TABLE, pace)
        return start(requests, self.write, self._out_dir, self.name, pace)

    def takes(self) -> Column:
        """Return the predicate that routes accepted events to this lane."""
        return ~(col("critical") & _is_confirming_endpoint())

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate one micro-batch of requests and append this lane's accepted events."""
        self._spark.sparkContext.setLocalProperty("spark.scheduler.pool", self.name)
        with cached(self._seen.unseen(batch_df, batch_id)) as requests:
            accepted_events = intake.get_accepted_events(
                intake.decode_requests(requests)
            )
            self.events.append(batch_id, accepted_events.filter(self.takes()))
            self._seen.record(requests, batch_id)


class ConfirmedEventPublisher(EventPublisher):
    """Publishes critical events every second and records confirmations once they are written."""

    name = "confirmed"

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        schema = build_schema(_EVENT_KEY_SCHEMA, confirmed_at=TIME)
        self.confirmations = AppendTable(
            spark, f"{self._out_dir}/confirmations", schema
        )

    def start(self, data_dir: str, pace: TriggerConfig) -> StreamingQuery:
        return super().start(
            data_dir, replace(pace, flush_seconds=_CONFIRMED_FLUSH_SECONDS)
        )

    def takes(self) -> Column:
        return ~super().takes()

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write(batch_df.filter(_is_confirming_endpoint()), batch_id)
        written_events = self.events.read(batch_id)
        self.confirmations.append(
            batch_id, written_events.withColumn("confirmed_at", moment(utc_now()))
        )


def _is_confirming_endpoint() -> Column:
    return col("endpoint").isin(*intake.CONFIRMING_ENDPOINTS)


def _open_request_ledger(spark: SparkSession, path: str) -> DeduplicationLedger:
    return DeduplicationLedger(
        spark, path, build_schema(request_id=BIGINT), "received_at"
    )
