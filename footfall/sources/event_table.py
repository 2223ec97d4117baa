"""The event table: one row per stored event, partitioned by event date."""

import uuid
from datetime import datetime
from operator import ge, le

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall.functions.clock import UNIX_EPOCH, date_of, moment
from footfall.sources.append_table import AppendTable
from footfall.sources.schemas import DATE, STORED_EVENTS_SCHEMA, build_schema
from footfall.sources.storage import Folder
from footfall.sources.tables import (
    prepare_partitioned_write,
    create_empty_df,
    get_table_dir_name,
    get_table_path,
)

TABLE_NAME = "stored_events"
DATED_EVENTS_SCHEMA = build_schema(STORED_EVENTS_SCHEMA, event_date=DATE)

# Sort order within files, so Parquet statistics can prune reads for a single user.
FILE_SORT_COLUMNS = ("user_id", "event_time")

# Load ID for rows already in the table before a consumer appends its first batch.
EXISTING = "existing"


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event table, deriving `event_date` if it is not a partition column."""
    events = spark.read.schema(STORED_EVENTS_SCHEMA).parquet(
        get_table_path(data_dir, TABLE_NAME)
    )
    if "event_date" not in events.columns:
        events = with_event_date(events)
    return events.select(*DATED_EVENTS_SCHEMA.names)


def with_event_date(events: DataFrame) -> DataFrame:
    """Add the `event_date` partition column."""
    return events.withColumn("event_date", date_of("event_time"))


def open_event_table(spark: SparkSession, data_dir: str) -> AppendTable:
    """Open the event table in `data_dir` for appending, creating it if it is missing."""
    return AppendTable(
        spark, get_table_path(data_dir, TABLE_NAME), DATED_EVENTS_SCHEMA, "event_date"
    )


def has_event_table(spark: SparkSession, data_dir: str) -> bool:
    """Return whether `data_dir` contains an event table, even an empty one."""
    return Folder(spark, data_dir).exists(get_table_dir_name(TABLE_NAME))


def create_event_table(spark: SparkSession, data_dir: str) -> None:
    """Create an empty event table whose schema and partitioning any Parquet reader can infer."""
    path = f"{get_table_path(data_dir, TABLE_NAME)}/event_date={UNIX_EPOCH.date()}/load=empty"
    create_empty_df(spark, STORED_EVENTS_SCHEMA).write.parquet(path)


def require_no_event_table(spark: SparkSession, data_dir: str) -> None:
    """Raise if an event table exists. Events cannot be recomputed and must not be overwritten."""
    if has_event_table(spark, data_dir):
        raise FileExistsError(f"{data_dir} holds an event table already.")


def write_events(events: DataFrame, data_dir: str) -> None:
    """Atomically write a new event table, with a small number of files per date partition."""
    require_no_event_table(events.sparkSession, data_dir)
    folder = Folder(events.sparkSession, data_dir)
    staging_dir = f"_draft-{uuid.uuid4().hex}"
    dated_events = with_event_date(events)
    table = AppendTable(
        events.sparkSession, folder / staging_dir, dated_events.schema, "event_date"
    )
    table.append(
        EXISTING,
        prepare_partitioned_write(dated_events, "event_date", FILE_SORT_COLUMNS),
    )
    folder.move(staging_dir, get_table_dir_name(TABLE_NAME))


def filter_by_event_time(
    events: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to event times between `start` and `end` inclusive; None means unbounded.

    Also filters on `event_date`, when present, to enable partition pruning.
    """
    for bound, compare in ((start, ge), (end, le)):
        if bound is not None:
            events = events.filter(compare(col("event_time"), moment(bound)))
            if "event_date" in events.columns:
                events = events.filter(
                    compare(col("event_date"), date_of(moment(bound)))
                )
    return events


def get_max_id(events: DataFrame) -> int:
    """Return the highest event ID, after which new IDs start, or 0 if the table is empty."""
    return events.agg(F.max("id")).first()[0] or 0


def get_latest_processed_time(events: DataFrame) -> datetime:
    """Return the latest processing time, or the Unix epoch if the table is empty."""
    return events.agg(F.max("processed_time")).first()[0] or UNIX_EPOCH


def filter_processed_as_of(events: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return the events processed at or before `as_of`, or all events if it is None."""
    return (
        events
        if as_of is None
        else events.filter(col("processed_time") <= moment(as_of))
    )


def get_snapshot_as_of(
    events: DataFrame, as_of: datetime | None
) -> tuple[DataFrame, datetime]:
    """Return the events processed at or before `as_of`, along with the snapshot time.

    If `as_of` is None, return all events and the latest processing time.
    """
    return filter_processed_as_of(events, as_of), as_of or get_latest_processed_time(
        events
    )
