"""The daily statistics table: one row per user, event type and date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from footfall.functions.clock import date_of, is_in_dates
from footfall.functions.columns import alias_columns
from footfall.operators.joins import union_by_name
from footfall.sources.schemas import BIGINT, DATE, TEXT, TIME, build_schema
from footfall.sources.storage import Folder
from footfall.sources.tables import (
    prepare_partitioned_write,
    collect_distinct_dates,
    create_empty_df,
    replace_partitions,
    write_table,
)

KEY_COLUMNS = ("user_id", "event_type", "stat_date")

# `last_load` is the last load that changed the row; `previous_count` is the count before that load.
DAILY_STATS_SCHEMA = build_schema(
    user_id=TEXT,
    event_type=TEXT,
    stat_date=DATE,
    event_count=BIGINT,
    last_event_time=TIME,
    previous_count=BIGINT,
    last_load=BIGINT,
)


class DailyStats:
    """A date-partitioned Parquet table of event counts, updated by incremental loads.

    Load IDs start at 0. A load's merged partitions are fully staged before they overwrite the
    table's partitions. Merges are idempotent: if one is interrupted, the next call completes it
    from the staged rows, and no load is applied twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._folder.create()

    def read(self) -> DataFrame:
        """Read all rows of the table."""
        return self._rows_in(self._folder.path)

    def last_load(self) -> int:
        """Return the latest load ID, or -1 if nothing has been loaded."""
        return max(map(int, self._folder.names_in("_staged")), default=-1)

    def merge(self, load_id: int, counts: DataFrame) -> None:
        """Upsert a load's `daily_counts`, skipping loads that have already been applied."""
        self._publish_staged()
        if load_id <= self.last_load():
            return
        if load_id == 0:
            # Skip staging: the initial load is by far the largest and overwrites no existing data.
            self._replace_dates(
                _merged(
                    create_empty_df(self._spark, DAILY_STATS_SCHEMA), counts, load_id
                )
            )
        else:
            affected_stats = self.read().filter(
                is_in_dates("stat_date", collect_distinct_dates(counts, "stat_date"))
            )
            write_table(
                _merged(affected_stats, counts, load_id),
                self._folder.claim(f"_staging/{load_id}"),
            )
        self._folder.write_marker(f"_staged/{load_id}")
        self._publish_staged()

    def with_last_actions(self) -> DataFrame:
        """Return every row with its count before the latest load and that load's merge action."""
        in_last_load = col("last_load") == self.last_load()
        action = (
            when(~in_last_load, "unchanged")
            .when(col("previous_count") == 0, "inserted")
            .otherwise("updated")
        )
        previous_count = when(in_last_load, col("previous_count")).otherwise(
            col("event_count")
        )
        return self.read().select(
            *KEY_COLUMNS,
            "event_count",
            "last_event_time",
            *alias_columns(previous_count=previous_count, last_action=action),
        )

    def _publish_staged(self) -> None:
        load_id = self.last_load()
        staging_dir = f"_staging/{load_id}"
        published_marker = f"_published/{load_id}"
        if self._folder.exists(staging_dir) and not self._folder.exists(
            published_marker
        ):
            self._replace_dates(self._rows_in(self._folder / staging_dir))
            self._folder.write_marker(published_marker)
            self._folder.release(staging_dir)

    def _replace_dates(self, df: DataFrame) -> None:
        replace_partitions(
            prepare_partitioned_write(df, "stat_date", ["user_id"]),
            self._folder.path,
            "stat_date",
        )

    def _rows_in(self, path: str) -> DataFrame:
        return (
            self._spark.read.schema(DAILY_STATS_SCHEMA)
            .parquet(path)
            .select(*DAILY_STATS_SCHEMA.names)
        )


def daily_counts(events: DataFrame, *extra_keys: Column) -> DataFrame:
    """Compute `event_count` and `last_event_time` per user, event type and event date."""
    stat_date = date_of("event_time").alias("stat_date")
    return events.groupBy("user_id", "event_type", stat_date, *extra_keys).agg(
        *alias_columns(event_count=count("*"), last_event_time=F.max("event_time"))
    )


def _merged(
    existing_stats: DataFrame, new_counts: DataFrame, load_id: int
) -> DataFrame:
    is_new = col("last_load").isNull()
    has_new_rows = bool_or(is_new)
    existing_count = F.sum(when(is_new, 0).otherwise(col("event_count")))
    return (
        union_by_name(existing_stats, new_counts)
        .groupBy(*KEY_COLUMNS)
        .agg(
            *alias_columns(
                event_count=F.sum("event_count"),
                last_event_time=F.max("last_event_time"),
                previous_count=when(has_new_rows, existing_count).otherwise(
                    F.max("previous_count")
                ),
                last_load=when(has_new_rows, load_id).otherwise(F.max("last_load")),
            )
        )
    )
