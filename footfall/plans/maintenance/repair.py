"""Repair the event table from the message log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
)

from footfall.catalog import job
from footfall.functions.clock import moment
from footfall.functions.columns import fingerprint, alias_columns
from footfall.operators import wire
from footfall.operators.bloom import bloom_prefilter
from footfall.operators.joins import (
    never_broadcast,
    salted_join,
    broadcast_if_small,
    union_by_name,
)
from footfall.operators.ordering import SlicedWindow
from footfall.sources.event_table import (
    read_events,
    require_no_event_table,
    write_events,
)
from footfall.sources.schemas import (
    EVENT_COLUMNS,
    LOG_POSITION_COLUMNS,
    STORED_EVENTS_SCHEMA,
)
from footfall.sources.storage import (
    materialise,
    resolve_output_dir,
    require_distinct_dirs,
)
from footfall.sources.tables import read_table, write_table

_SENDER_COLUMNS = ("user_id", "event_type", "source", "session_id")


@job
def repair_event_table_from_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the event table, correcting wrong log positions and backfilling missing records.

    `repairs` lists each moved or restored row with its old and new position. Returns every row of
    the new table with the action applied to it. Repairing that table again makes no changes.
    """
    output_path = resolve_output_dir(spark, out_dir, "repaired")
    require_distinct_dirs(spark, data_dir, output_path)
    require_no_event_table(spark, output_path)
    events = read_events(spark, data_dir)
    messages = read_table(spark, data_dir, "topic_records").drop("msg_key").distinct()
    valid_messages = wire.decode_messages(messages).filter(wire.is_valid_event())
    log_records = materialise(
        valid_messages.select(*LOG_POSITION_COLUMNS, "logged_at", *EVENT_COLUMNS)
    )

    position_updates = materialise(find_misplaced_rows(events, log_records))
    position = coalesce("new_position", struct(*LOG_POSITION_COLUMNS))
    corrected = events.join(
        broadcast_if_small(position_updates.select("id", "new_position")), "id", "left"
    ).withColumns({name: position[name] for name in LOG_POSITION_COLUMNS})
    restored = materialise(recover_missing_rows(corrected, log_records))
    inserts = restored.select(
        "id", *alias_columns(action=lit("restored"), new_position=_position())
    )
    repairs = write_table(
        union_by_name(position_updates, inserts), f"{output_path}/repairs"
    )
    write_events(
        union_by_name(corrected, restored).select(*STORED_EVENTS_SCHEMA.names),
        output_path,
    )

    action = coalesce("action", lit("kept"))
    repaired = read_events(spark, output_path).join(
        broadcast_if_small(repairs.select("id", "action")), "id", "left"
    )
    return repaired.select(
        *alias_columns(stored_id=when(action != "restored", col("id")), action=action),
        *LOG_POSITION_COLUMNS,
        *_SENDER_COLUMNS,
        "event_time",
        "processed_time",
    )


def find_misplaced_rows(events: DataFrame, log_records: DataFrame) -> DataFrame:
    """Return the rows that match a decoded log record, but not the one at their stored position.

    A record matches if it has the same sender columns, was logged at or before the row's processed
    time, and has an equal or null event time. An as-of join finds the latest matching record,
    which gives the correct position.
    """
    candidates = materialise(
        log_records.select(
            *alias_columns(
                content=_fingerprint_content(col("event_time")), position=_position()
            ),
            "logged_at",
        )
    )
    fingerprints = array(
        _fingerprint_content(col("event_time")), _fingerprint_content(moment(None))
    )
    log_start_time = moment(candidates.agg(F.min("logged_at")).first()[0])
    event_rows = materialise(
        events.filter(col("processed_time") >= log_start_time).select(
            "id",
            *alias_columns(
                time="processed_time", position=_position(), contents=fingerprints
            ),
        )
    )
    is_match = array_contains("contents", col("content")) & (
        col("logged_at") <= col("time")
    )
    mismatched = salted_join(
        event_rows, never_broadcast(candidates), ["position"], ["id"], "left"
    ).filter(~is_match.eqNullSafe(True))
    timeline = union_by_name(
        mismatched.select(
            "id", "time", "position", explode("contents").alias("content")
        ),
        candidates.select(
            "content",
            *alias_columns(time="logged_at", offer=struct("logged_at", "position")),
        ),
    )
    # Log records have a null id, so they sort before event rows with the same timestamp.
    window = SlicedWindow(materialise(timeline), ["content"], ["time", "id", "offer"])
    matched = window.running(maxima={"match": "offer"}).dropna(subset=["id", "match"])
    matches_by_event = matched.groupBy(
        "id", *alias_columns(action=lit("moved"), old_position="position")
    )
    return matches_by_event.agg(F.max("match")["position"].alias("new_position"))


def recover_missing_rows(events: DataFrame, log_records: DataFrame) -> DataFrame:
    """Build rows with new ids for missing records logged by the time the consumer stopped."""
    max_processed_time, max_id = events.agg(
        F.max("processed_time"), F.max("id")
    ).first()
    expected = log_records.filter(col("logged_at") <= moment(max_processed_time))
    stored_positions = bloom_prefilter(
        events.select(*LOG_POSITION_COLUMNS), expected.select(*LOG_POSITION_COLUMNS)
    ).distinct()
    missing = materialise(
        expected.join(
            never_broadcast(stored_positions), list(LOG_POSITION_COLUMNS), "left_anti"
        )
    )
    derived_columns = {
        "id": col("id") + (max_id or 0),
        "event_time": coalesce("event_time", "logged_at"),
        "processed_time": col("logged_at"),
    }
    return (
        SlicedWindow(missing, [], LOG_POSITION_COLUMNS)
        .numbered("id")
        .withColumns(derived_columns)
    )


def _fingerprint_content(event_time: Column) -> Column:
    return fingerprint(*_SENDER_COLUMNS, event_time.alias("event_time"))


def _position() -> Column:
    return struct(*LOG_POSITION_COLUMNS)
