"""Per-user heat maps of recent event types and activity levels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from footfall.catalog import job
from footfall.functions.grading import (
    DEFAULT_GRADING_THRESHOLDS,
    GradingThresholds,
    activity_score,
)
from footfall.operators.joins import union_by_name
from footfall.operators.ranking import PROCESSED_TIME_ORDER, top_n_per_skewed_group
from footfall.plans.browsing.filters import ALL_EVENTS, EventFilter
from footfall.sources.event_table import read_events

HEAT_MAP_EVENT_LIMIT = 50


@job
def user_heat_maps(
    spark: SparkSession,
    data_dir: str,
    last_events: int = HEAT_MAP_EVENT_LIMIT,
    only: EventFilter = ALL_EVENTS,
    grading: GradingThresholds = DEFAULT_GRADING_THRESHOLDS,
) -> DataFrame:
    """Count each user's most recently processed events by type, with an activity score and level.

    An explicitly requested user with no events gets one row with zeros and the lowest level.
    """
    events = only.apply(read_events(spark, data_dir)).select(
        "user_id", "event_type", *PROCESSED_TIME_ORDER
    )
    recent_events = top_n_per_skewed_group(
        events, ["user_id"], PROCESSED_TIME_ORDER, last_events
    )
    if only.user_id is not None:
        recent_events = union_by_name(
            recent_events, spark.range(1).select(lit(only.user_id).alias("user_id"))
        )
    return build_heat_maps(recent_events, ["user_id"], grading)


def build_heat_maps(
    entries: DataFrame,
    keys: list[str],
    grading: GradingThresholds = DEFAULT_GRADING_THRESHOLDS,
) -> DataFrame:
    """Aggregate the entries into one row per `keys` group and event type.

    An entry with a null type is a placeholder: it is not counted, but ensures that an otherwise
    empty group still gets a row. That row's type is the empty string.
    """
    group_window = Window.partitionBy(*keys)
    return (
        entries.groupBy(*keys, "event_type")
        .agg(count("event_type").alias("type_count"))
        .withColumn("recent_events", F.sum("type_count").over(group_window))
        .withColumn("distinct_types", count("event_type").over(group_window))
        .filter("type_count > 0 OR recent_events = 0")
        .fillna({"event_type": ""})
        .withColumn("activity_score", activity_score("recent_events", "distinct_types"))
        .withColumn("activity_level", grading.activity_level("activity_score"))
    )
