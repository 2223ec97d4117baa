"""Operational reports for checking that events are ingested into the event table correctly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    isnotnull,
    lit,
    substring,
    zeroifnull,
)

from footfall.catalog import job
from footfall.functions.columns import alias_columns
from footfall.functions.text import hex_sample
from footfall.operators.ordering import SlicedWindow
from footfall.operators.ranking import (
    EVENT_TIME_ORDER,
    PROCESSED_TIME_ORDER,
    count_by,
    top_n,
)
from footfall.operators.reports import union_sections
from footfall.plans.audits.layout import require_event_table
from footfall.plans.statistics.event_types import summarise_event_types
from footfall.sources.event_table import read_events
from footfall.sources.schemas import LOG_POSITION_COLUMNS
from footfall.sources.storage import materialise

LATEST_EVENTS_LIMIT = 10
PAYLOAD_SAMPLE_LENGTH = 100
LAST_PROCESSED_LIMIT = 5
ENCODING_SAMPLE_COUNT = 3
ENCODING_SAMPLE_LENGTH = 20


@job
def storage_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the table's schema, then report its row count, event types and ten latest events.

    A missing table is created empty. A schema mismatch fails the job.
    """
    require_event_table(spark, data_dir, create=True)
    return build_storage_report(read_events(spark, data_dir))


@job
def data_flow_debug_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the table's row count, event types, last processed records and payload encoding."""
    require_event_table(spark, data_dir)
    return build_flow_report(read_events(spark, data_dir))


def build_storage_report(events: DataFrame) -> DataFrame:
    """Build the `total`, `type` (with each event type's time range) and `latest` sections."""
    type_stats = materialise(summarise_event_types(events))
    event_details = events.select(
        "id",
        "user_id",
        "event_type",
        "source",
        "event_time",
        substring("event_data", 1, PAYLOAD_SAMPLE_LENGTH).alias("data_sample"),
        "session_id",
        "device_info",
        "ip_address",
        "processed_time",
    )
    latest = top_n(event_details, EVENT_TIME_ORDER, LATEST_EVENTS_LIMIT)
    return union_sections(
        "section",
        total=_build_total_row(type_stats),
        type=_rank_types(type_stats),
        latest=latest,
    )


def build_flow_report(events: DataFrame) -> DataFrame:
    """Build the `total`, `recent` (with log positions), `type` and `encoding` sections."""
    type_counts = materialise(count_by(events, "event_type"))
    event_details = events.select(
        "user_id",
        "event_type",
        "source",
        "event_time",
        *PROCESSED_TIME_ORDER,
        *LOG_POSITION_COLUMNS,
    )
    encoding_samples = events.filter(isnotnull("event_data")).select(
        "user_id",
        "event_type",
        *alias_columns(
            age=bitwise_not("id"),
            hex_sample=hex_sample("event_data", ENCODING_SAMPLE_LENGTH),
        ),
    )
    return union_sections(
        "section",
        total=_build_total_row(type_counts),
        recent=top_n(event_details, PROCESSED_TIME_ORDER, LAST_PROCESSED_LIMIT).drop(
            "id"
        ),
        type=_rank_types(type_counts),
        encoding=top_n(encoding_samples, ["age"], ENCODING_SAMPLE_COUNT).drop("age"),
    )


def _build_total_row(type_counts: DataFrame) -> DataFrame:
    total = zeroifnull(F.sum("event_count"))
    return type_counts.agg(
        *alias_columns(
            rank=lit(1), event_type=lit(None).cast("string"), event_count=total
        )
    )


def _rank_types(type_counts: DataFrame) -> DataFrame:
    rank_window = SlicedWindow(
        type_counts, [], ["event_count", "event_type"], descending=True
    )
    return rank_window.numbered("rank").withColumn("rank", col("rank").cast("int"))
