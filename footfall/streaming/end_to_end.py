"""End-to-end pipeline: collector, topics, consumer and query."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, regexp_extract

from footfall.catalog import job
from footfall.functions.columns import alias_columns
from footfall.sources.schemas import TEXT, build_schema
from footfall.sources.storage import resolve_output_dir
from footfall.sources.topics import MESSAGE_SCHEMA
from footfall.streaming.collector import REQUESTS_TABLE, Collector
from footfall.streaming.consumer import Consumer
from footfall.streaming.runner import (
    DRAIN_TRIGGER,
    TriggerConfig,
    create_stream_reader,
    run_chained_streams,
    stream_table,
)


@job
def collect_store_query_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DRAIN_TRIGGER,
    stage: Literal["all", "collect", "consume", "query"] = "all",
) -> DataFrame:
    """Run one or all pipeline stages, from raw requests to event counts per user and type.

    Stages share only the files under `out_dir`, so each can be stopped and restarted independently.
    """
    output_dir = resolve_output_dir(spark, out_dir, "end-to-end")
    collector = Collector(spark, output_dir)
    consumer = Consumer(spark, output_dir, identity=build_schema(msg_key=TEXT))
    topics_path = collector.topics.path
    stage_starters = {
        "collect": lambda: collector.start(
            stream_table(spark, data_dir, REQUESTS_TABLE, pace), pace
        ),
        "consume": lambda: consumer.start(
            stream_topic_folders(spark, topics_path, pace), pace
        ),
    }
    run_chained_streams(
        pace,
        *(start for name, start in stage_starters.items() if stage in ("all", name))
    )
    return count_by_user_and_type(consumer.events.read())


def stream_topic_folders(
    spark: SparkSession, path: str, pace: TriggerConfig
) -> DataFrame:
    """Read topic directories as a stream. With no broker, records have a key but no offset."""
    topic = regexp_extract("_metadata.file_path", "/topic=([^/]+)/load=[^/]+/[^/]+$", 1)
    null_log_position = {
        "partition_no": lit(None).cast("int"),
        "offset_no": lit(None).cast("bigint"),
    }
    messages = create_stream_reader(spark, pace).schema(MESSAGE_SCHEMA).json(path)
    return messages.withColumns({"topic": topic, **null_log_position})


def count_by_user_and_type(events: DataFrame) -> DataFrame:
    """Return the event count and first and last event times per user, event type and topic."""
    return events.groupBy("user_id", "event_type", "topic").agg(
        *alias_columns(
            event_count=count("*"),
            first_event=F.min("event_time"),
            last_event=F.max("event_time"),
        )
    )
