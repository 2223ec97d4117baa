"""Consistency checks on stored events: topic routing, and event time versus processing time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, when

from footfall.catalog import job
from footfall.functions.clock import HOUR, window_start
from footfall.functions.columns import alias_columns, record
from footfall.functions.routing import COMPACT_ROUTES, STANDARD_ROUTES, route_to_topic
from footfall.functions.text import normalize_event_type
from footfall.operators.ranking import count_by
from footfall.sources.event_table import read_events


@job
def routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event's source topic with both publishers' routing rules."""
    return compare_routing_rules(read_events(spark, data_dir))


@job
def board_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile live leaderboard counts with event-time counts, per hour and event type."""
    return compare_event_and_processing_hours(read_events(spark, data_dir))


def compare_routing_rules(events: DataFrame) -> DataFrame:
    """Report each rule set's target topic and which ones match, per topic and normalized type."""
    standard_topic = route_to_topic("routed_type", STANDARD_ROUTES)
    compact_topic = route_to_topic("routed_type", COMPACT_ROUTES)
    topic = col("topic")
    agreement = (
        when((topic == standard_topic) & (topic == compact_topic), "both")
        .when(topic == standard_topic, "standard")
        .when(topic == compact_topic, "compact")
        .otherwise("neither")
    )
    counts = count_by(
        events.filter(topic.isNotNull()),
        topic,
        normalize_event_type().alias("routed_type"),
    )
    audit_cols = alias_columns(
        standard_topic=standard_topic,
        compact_topic=compact_topic,
        agrees_with=agreement,
    )
    return counts.select(topic, "routed_type", *audit_cols, "event_count")


def compare_event_and_processing_hours(events: DataFrame) -> DataFrame:
    """Compare hourly counts by processing time and event time, and break down the difference.

    Events are pre-aggregated by (processing hour, event hour), then exploded to a row for each hour.
    """
    processing_hour = col("handled")
    event_hour = col("happened")
    count = col("event_count")
    with_hours = events.withColumn("handled", window_start("processed_time", HOUR))
    with_hours = with_hours.withColumn("happened", window_start("event_time", HOUR))
    hour_entries = array(
        record(hour_start=processing_hour, on_board=lit(True)),
        record(hour_start=event_hour, on_board=lit(False)),
    )
    on_board = col("on_board")
    conditions = {
        "board_count": on_board,
        "table_count": ~on_board,
        "late_in": on_board & (event_hour < processing_hour),
        "early_in": on_board & (event_hour > processing_hour),
        "moved_out": ~on_board & (event_hour != processing_hour),
    }
    sums = {
        name: F.sum(when(condition, count).otherwise(0))
        for name, condition in conditions.items()
    }
    exploded = count_by(with_hours, "event_type", processing_hour, event_hour).select(
        "*", inline(hour_entries)
    )
    return exploded.groupBy("hour_start", "event_type").agg(*alias_columns(**sums))
