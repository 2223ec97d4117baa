"""Migrate the legacy event table into the current schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, struct, zeroifnull

from footfall.catalog import job
from footfall.functions.clock import date_of, is_in_dates
from footfall.functions.columns import alias_columns
from footfall.operators.joins import salted_join
from footfall.operators.ordering import SlicedWindow
from footfall.operators.reports import union_sections
from footfall.sources.event_table import (
    TABLE_NAME,
    has_event_table,
    get_max_id,
    read_events,
    require_no_event_table,
    write_events,
)
from footfall.sources.schemas import (
    BIGINT,
    EVENT_COLUMNS,
    LOG_POSITION_COLUMNS,
    STORED_EVENTS_SCHEMA,
    TEXT,
    build_schema,
)
from footfall.sources.storage import (
    Folder,
    materialise,
    resolve_output_dir,
    require_distinct_dirs,
)
from footfall.sources.tables import (
    collect_distinct_dates,
    read_table,
    get_table_path,
    write_report,
)

# Columns that identify an event across both tables. The payload is excluded as its format differs.
DEDUP_KEY_COLUMNS = ("user_id", "event_type", "source", "event_time", "session_id")

_MERGED_SCHEMA = build_schema(STORED_EVENTS_SCHEMA, origin=TEXT, origin_id=BIGINT)

# Marker file that tells a rerun that this migration wrote the event table in the output directory.
_STARTED_MARKER = "_migration_begun"


@job
def migrate_legacy_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a merged event table with all current rows plus any legacy rows missing from them.

    Each row records its lineage in `origin` and `origin_id`. `migration_report` counts the rows
    read, skipped and written per origin. The job is idempotent: a rerun reuses the existing table.
    """
    output_path = resolve_output_dir(spark, out_dir, "migrated")
    require_distinct_dirs(spark, data_dir, output_path)
    current = read_events(spark, data_dir)
    legacy = read_table(spark, data_dir, "legacy_events")
    output_folder = Folder(spark, output_path)
    if not output_folder.exists(_STARTED_MARKER):
        require_no_event_table(spark, output_path)
        output_folder.write_marker(_STARTED_MARKER)
    if not has_event_table(spark, output_path):
        write_events(merge_legacy_events(current, legacy), output_path)
    merged = (
        spark.read.schema(_MERGED_SCHEMA)
        .parquet(get_table_path(output_path, TABLE_NAME))
        .dropna(subset="origin")
    )
    write_report(
        _build_migration_report(current, legacy, merged),
        f"{output_path}/migration_report",
    )
    return merged.select(
        "origin", "origin_id", *EVENT_COLUMNS, "processed_time", *LOG_POSITION_COLUMNS
    )


def merge_legacy_events(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Union `current` with the legacy-only rows, which get new ids above the current maximum."""
    legacy_only = materialise(_drop_legacy_duplicates(legacy, current))
    converted = (
        SlicedWindow(legacy_only, [], ["id"])
        .numbered("place")
        .select(
            *alias_columns(origin_id="id", id=col("place") + get_max_id(current)),
            *EVENT_COLUMNS,
            coalesce("created_at", "event_time").alias("processed_time"),
        )
    )
    return union_sections(
        "origin", current=current.withColumn("origin_id", col("id")), legacy=converted
    )


def _drop_legacy_duplicates(legacy: DataFrame, current: DataFrame) -> DataFrame:
    # A struct key makes the join null-safe, which is required because session_id can be null.
    dedup_key = struct(*DEDUP_KEY_COLUMNS).alias("twin")
    overlap = current.filter(
        is_in_dates("event_date", collect_distinct_dates(legacy, date_of("event_time")))
    )
    existing_keys = overlap.select(dedup_key).distinct()
    return salted_join(
        legacy.select("*", dedup_key), existing_keys, ["twin"], ["id"], "left_anti"
    ).drop("twin")


def _build_migration_report(
    current: DataFrame, legacy: DataFrame, merged: DataFrame
) -> DataFrame:
    rows_read = count("*").alias("rows_read")
    read_counts = union_sections(
        "origin", current=current.agg(rows_read), legacy=legacy.agg(rows_read)
    )
    rows_written = zeroifnull("count")
    return read_counts.join(merged.groupBy("origin").count(), "origin", "left").select(
        "origin",
        "rows_read",
        *alias_columns(
            rows_skipped=col("rows_read") - rows_written, rows_written=rows_written
        ),
    )
