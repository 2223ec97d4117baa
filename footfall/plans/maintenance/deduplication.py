"""Deduplication of redelivered records in the event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, zeroifnull

from footfall.catalog import job
from footfall.functions.columns import fingerprint, alias_columns
from footfall.operators.bloom import bloom_prefilter
from footfall.operators.joins import salted_join, broadcast_if_small
from footfall.operators.ranking import PROCESSED_TIME_ORDER, count_by
from footfall.sources.event_table import (
    read_events,
    require_no_event_table,
    write_events,
)
from footfall.sources.schemas import EVENT_COLUMNS, LOG_POSITION_COLUMNS
from footfall.sources.storage import (
    materialise,
    resolve_output_dir,
    require_distinct_dirs,
)
from footfall.sources.tables import write_table


@job
def deduplicate_event_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a new event table without redelivered duplicates, compacted to a few files per date.

    `removed_copies` maps each removed id to the id that was kept in its place. Returns the
    retained rows, each with the number of its duplicates that were removed.
    """
    target_dir = resolve_output_dir(spark, out_dir, "deduplicated")
    require_distinct_dirs(spark, data_dir, target_dir)
    require_no_event_table(spark, target_dir)
    events = read_events(spark, data_dir)
    duplicates = write_table(
        find_redelivered_duplicates(events), f"{target_dir}/removed_copies"
    )
    write_events(
        events.join(broadcast_if_small(duplicates.select("id")), "id", "left_anti"),
        target_dir,
    )
    duplicate_counts = duplicates.groupBy(col("kept_id").alias("id")).agg(
        count("*").alias("copies")
    )
    output_columns = [
        "id",
        "user_id",
        "event_type",
        "event_time",
        "processed_time",
        *LOG_POSITION_COLUMNS,
    ]
    deduplicated = read_events(spark, target_dir).join(
        broadcast_if_small(duplicate_counts), "id", "left"
    )
    return deduplicated.select(
        *output_columns, zeroifnull("copies").alias("copies_removed")
    )


def find_redelivered_duplicates(events: DataFrame) -> DataFrame:
    """Return each duplicate's `id` with the `kept_id` of the earliest processed copy.

    Duplicates have the same event content and log position. Positions are compared first, which
    rules out most rows. For the rest, only a fingerprint is shuffled, never the payload.
    """
    events_with_position = events.dropna(subset=list(LOG_POSITION_COLUMNS))
    duplicate_positions = count_by(events_with_position, *LOG_POSITION_COLUMNS).filter(
        col("event_count") > 1
    )
    candidate_events = bloom_prefilter(
        events_with_position, duplicate_positions.select(*LOG_POSITION_COLUMNS)
    )
    content_hash = fingerprint(*LOG_POSITION_COLUMNS, *EVENT_COLUMNS).alias("content")
    hashed_events = materialise(
        candidate_events.select(content_hash, *PROCESSED_TIME_ORDER)
    )
    duplicate_groups = (
        hashed_events.groupBy("content")
        .agg(
            *alias_columns(
                kept_id=F.min(struct(*PROCESSED_TIME_ORDER))["id"], copies=count("*")
            )
        )
        .filter(col("copies") > 1)
    )
    events_with_kept_id = salted_join(
        hashed_events, duplicate_groups, ["content"], ["id"]
    )
    return events_with_kept_id.filter(col("id") != col("kept_id")).select(
        "id", "kept_id"
    )
