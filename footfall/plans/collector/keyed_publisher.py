"""Republish stored events for consumers that require per-user ordering."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from footfall.catalog import job
from footfall.functions.routing import COMPACT_ROUTES, route_to_topic
from footfall.operators.ordering import SlicedWindow
from footfall.operators.ranking import PROCESSED_TIME_ORDER
from footfall.operators.wire import with_wire_json
from footfall.sources.event_table import read_events
from footfall.sources.storage import materialise, resolve_output_dir
from footfall.sources.topics import NO_KAFKA, KafkaCluster

_ORDERING_KEY = ("topic", "msg_key")


@job
def publish_keyed_by_user(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    kafka: KafkaCluster = NO_KAFKA,
) -> DataFrame:
    """Write every stored event as a wire message keyed by user, as JSON partitioned by topic.

    Each file under `keyed_topics` holds a contiguous range sorted by key and `key_seq`, so
    reading a topic's files in filename order yields every user's messages in order, even when
    they span multiple files.

    If servers are configured, the messages are also published to Kafka. Brokers only preserve
    order per producer, so each key is sent by a single task, just as it is stored in a single
    Kafka partition.
    """
    messages = build_keyed_messages(read_events(spark, data_dir))
    path = f"{resolve_output_dir(spark, out_dir, 'keyed')}/keyed_topics"
    sorted_messages = messages.sortWithinPartitions(*_ORDERING_KEY, "key_seq")
    sorted_messages.write.mode("overwrite").partitionBy("topic").json(path)
    published = spark.read.schema(messages.schema).json(path).select(*messages.columns)
    if kafka.servers:
        kafka.write(
            published.repartition(*_ORDERING_KEY).sortWithinPartitions(
                *_ORDERING_KEY, "key_seq"
            )
        )
    return published


def build_keyed_messages(
    events: DataFrame, routes: Mapping[str, str] = COMPACT_ROUTES
) -> DataFrame:
    """Build one message per event, with `key_seq` giving processing order per topic and user."""
    routed = events.withColumns(
        {"topic": route_to_topic("event_type", routes), "msg_key": "user_id"}
    )
    sort_keys = materialise(routed.select(*_ORDERING_KEY, *PROCESSED_TIME_ORDER))
    numbered = SlicedWindow(
        routed, _ORDERING_KEY, PROCESSED_TIME_ORDER, outline=sort_keys
    ).numbered("key_seq")
    return with_wire_json(numbered, "msg_value").select(
        "id", "topic", "msg_key", "key_seq", "msg_value"
    )
