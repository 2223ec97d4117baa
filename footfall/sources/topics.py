"""Topics of keyed messages, backed by Kafka or, without a broker, by JSON Lines directories."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substr

from footfall.functions.clock import to_utc_ntz
from footfall.functions.columns import alias_columns
from footfall.sources.append_table import AppendTable
from footfall.sources.schemas import TEXT, TIME, build_schema

TOPICS = ("base", "pageview", "click", "search", "purchase", "other")

MESSAGE_SCHEMA = build_schema(msg_key=TEXT, logged_at=TIME, msg_value=TEXT, topic=TEXT)

# Sends are acknowledged by all in-sync replicas, idempotent on retry, batched and compressed.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.linger.ms": "10",
    "kafka.compression.type": "gzip",
}


def open_topic_folders(spark: SparkSession, path: str) -> AppendTable:
    """Open a JSON Lines message table partitioned by topic."""
    return AppendTable(spark, path, MESSAGE_SCHEMA, "topic", "json")


@dataclass(frozen=True)
class KafkaCluster:
    """A Kafka source and sink. Prefixes topics with `topic_prefix`; requires Spark's connector."""

    servers: str | None = None
    topic_prefix: str = ""
    records_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Stream all topics from their earliest offsets, using the `topic_records` schema."""
        kafka_df = (
            spark.readStream.format("kafka").options(**self.source_options()).load()
        )
        return from_kafka_rows(kafka_df, self.topic_prefix)

    def write(self, messages: DataFrame) -> None:
        """Publish messages to their topics, blocking until the broker acknowledges them all."""
        options = {"kafka.bootstrap.servers": self.servers, **PRODUCER_OPTIONS}
        to_kafka_rows(messages, self.topic_prefix).write.format("kafka").options(
            **options
        ).save()

    def source_options(self) -> dict[str, str]:
        """Return the Kafka source options used by `read`."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topic_prefix + topic for topic in TOPICS),
            "startingOffsets": "earliest",
        }
        if self.records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return options


NO_KAFKA = KafkaCluster()


def from_kafka_rows(kafka_df: DataFrame, prefix: str = "") -> DataFrame:
    """Convert Kafka source rows to the `topic_records` schema, with broker timestamps in UTC."""
    return kafka_df.select(
        *alias_columns(
            topic=substr("topic", lit(len(prefix) + 1)),
            partition_no="partition",
            offset_no="offset",
            logged_at=to_utc_ntz("timestamp"),
            msg_key=col("key").cast("string"),
            msg_value=col("value").cast("string"),
        )
    )


def to_kafka_rows(messages: DataFrame, prefix: str = "") -> DataFrame:
    """Convert messages to the schema expected by the Kafka sink."""
    topic = concat(lit(prefix), "topic")
    return messages.select(
        *alias_columns(topic=topic, key="msg_key", value="msg_value")
    )
