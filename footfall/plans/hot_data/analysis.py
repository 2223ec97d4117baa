"""A single hot-data analysis run and the dashboard report built on the same leaderboards."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, least, lit, zeroifnull

from footfall.catalog import job
from footfall.functions.boards import SNAPSHOT_TTL, TOP_TYPES, TOP_USERS
from footfall.functions.clock import HOUR, UNIX_EPOCH, day_start, hour_start, moment
from footfall.functions.columns import alias_columns, record
from footfall.functions.grading import (
    DEFAULT_GRADING_THRESHOLDS,
    GradingThresholds,
    growth_pct,
)
from footfall.operators.counters import aggregate_counters, get_last_write_time
from footfall.operators.ranking import top_n_by_count
from footfall.operators.reports import union_sections
from footfall.sources.event_table import filter_processed_as_of, read_events
from footfall.sources.schemas import BIGINT, DOUBLE, INT, TEXT, TIME, build_schema
from footfall.sources.storage import materialise, resolve_output_dir
from footfall.sources.tables import write_report
from footfall.sources.upsert_table import UpsertTable

ANALYSIS_SCHEMA = build_schema(
    section=TEXT,
    rank=INT,
    member=TEXT,
    event_count=BIGINT,
    level=TEXT,
    previous_count=BIGINT,
    growth_pct=DOUBLE,
)
SNAPSHOT_SCHEMA = build_schema(
    rank=INT, event_type=TEXT, event_count=BIGINT, snapshot_time=TIME, valid_until=TIME
)


@job
def hot_data_analysis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime | None = None,
    types: int = TOP_TYPES,
    users: int = TOP_USERS,
    grading: GradingThresholds = DEFAULT_GRADING_THRESHOLDS,
) -> DataFrame:
    """Grade the top types and users, find this hour's trends and replace the top-types snapshot.

    The snapshot is valid for an hour. If there are no events, the existing snapshot is kept.
    """
    counters, now = recompute_leaderboards(read_events(spark, data_dir), as_of)
    analysis = materialise(analyse_leaderboards(counters, now, types, users, grading))
    TopTypesSnapshot(spark, resolve_output_dir(spark, out_dir, "hot-data")).replace(
        analysis, now
    )
    return analysis


@job
def hot_data_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build the dashboard's top-N lists and leaderboard sizes, and overwrite the JSON report."""
    report = build_dashboard(
        *recompute_leaderboards(read_events(spark, data_dir), as_of)
    )
    return write_report(
        report, f"{resolve_output_dir(spark, out_dir, 'hot-data')}/hot_data_report"
    )


class TopTypesSnapshot:
    """Persisted top event types from the latest analysis run, replaced atomically."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self._table = UpsertTable(
            spark, f"{out_dir}/top_types_snapshot", SNAPSHOT_SCHEMA, ["rank"]
        )

    def replace(self, analysis: DataFrame, now: datetime) -> None:
        """Overwrite the snapshot with the hot types found at `now`. No-op if there are none."""
        hot_types = analysis.filter(col("section") == "hot_type").withColumnRenamed(
            "member", "event_type"
        )
        if not hot_types.isEmpty():
            validity_columns = {
                "snapshot_time": moment(now),
                "valid_until": moment(now + SNAPSHOT_TTL),
            }
            self._table.replace(
                self._table.next_batch_id(), hot_types.withColumns(validity_columns)
            )

    def read(self, now: datetime) -> DataFrame:
        """Return the snapshot's entries, or no rows if it has expired by `now`."""
        return self._table.read().filter(col("valid_until") > moment(now))


def recompute_leaderboards(
    events: DataFrame, as_of: datetime | None
) -> tuple[DataFrame, datetime]:
    """Return all leaderboard counters at `as_of` (default: the last write), and that timestamp."""
    counters = materialise(aggregate_counters(filter_processed_as_of(events, as_of)))
    return counters, as_of or get_last_write_time(counters) or UNIX_EPOCH


def analyse_leaderboards(
    counters: DataFrame,
    now: datetime,
    types: int = TOP_TYPES,
    users: int = TOP_USERS,
    grading: GradingThresholds = DEFAULT_GRADING_THRESHOLDS,
) -> DataFrame:
    """Build the `hot_type`, `active_user` and `trend` sections from the leaderboard counters.

    Trends compare the current hour's top N with the previous hour's. A type outside the
    previous top N is treated as new, regardless of its actual count in that hour.
    """
    get_top_members = partial(_get_top_members, counters)
    current_hour = hour_start(moment(now))
    previous_top_types = get_top_members("hourly", types, current_hour - HOUR).select(
        "member", *alias_columns(before="event_count")
    )
    trends = (
        get_top_members("hourly", types, current_hour)
        .join(previous_top_types, "member", "left")
        .withColumn("previous_count", zeroifnull("before"))
        .filter(grading.is_trend("event_count", "previous_count"))
        .withColumn("growth_pct", growth_pct("event_count", "previous_count"))
    )
    return union_sections(
        "section",
        hot_type=get_top_members("type", types).withColumn(
            "level", grading.hot_level("event_count")
        ),
        active_user=get_top_members("user", users).withColumn(
            "level", grading.activity_level("event_count")
        ),
        trend=trends,
    ).select(*ANALYSIS_SCHEMA.names)


def build_dashboard(counters: DataFrame, now: datetime) -> DataFrame:
    """Build the four top-N lists and the leaderboard sizes from the leaderboard counters."""
    type_count, user_count = (
        count_if(col("board") == board) for board in ("type", "user")
    )
    sizes = {
        "types": type_count,
        "users": user_count,
        "snapshot": least(type_count, lit(TOP_TYPES)),
    }
    size_rows = array(
        *(record(member=lit(name), event_count=size) for name, size in sizes.items())
    )
    report = union_sections(
        "section",
        top_types=_get_top_members(counters, "type", TOP_TYPES),
        top_users=_get_top_members(counters, "user", TOP_USERS),
        current_hour=_get_top_members(
            counters, "hourly", TOP_TYPES, hour_start(moment(now))
        ),
        today=_get_top_members(counters, "daily", TOP_TYPES, day_start(moment(now))),
        board_sizes=counters.agg(size_rows.alias("lines")).select(inline("lines")),
    )
    return report.select(
        "section",
        "member",
        "rank",
        *alias_columns(amount="event_count", report_time=moment(now)),
    )


def _get_top_members(
    counters: DataFrame, board: str, size: int, start: Column | None = None
) -> DataFrame:
    """Return the top members of an all-time leaderboard, or of the time bucket at `start`."""
    board_counters = counters.filter(col("board") == board)
    if start is not None:
        board_counters = board_counters.filter(col("bucket_start") == start)
    return top_n_by_count(
        board_counters.select("member", "event_count"), "member", size
    )
