"""Message log audits: length violations, event table reconciliation, consumer lag and offset gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    length,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from footfall.catalog import job
from footfall.functions.clock import HOUR, elapsed, hour_start, moment
from footfall.functions.columns import alias_columns, record
from footfall.operators import wire
from footfall.operators.intake import (
    STORED,
    committed_offsets,
    decode_records,
    latest_commit,
)
from footfall.operators.joins import lookup_join, never_broadcast
from footfall.operators.ordering import SlicedWindow
from footfall.operators.ranking import PROCESSED_TIME_ORDER
from footfall.sources.event_table import read_events
from footfall.sources.schemas import (
    LOG_PARTITION_COLUMNS,
    LOG_POSITION_COLUMNS,
    TEXT_LIMITS,
)
from footfall.sources.storage import materialise, resolve_output_dir
from footfall.sources.tables import read_table, get_table_path, write_table


@job
def column_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged values that exceed their column's length limit in the serving database."""
    return find_length_violations(read_table(spark, data_dir, "topic_records"))


@job
def log_table_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each log record as stored, duplicated, skipped, lost or pending.

    Lost records are written to `replay`, a data directory that the consumer can read.
    """
    reconciled = materialise(
        reconcile_records(
            read_table(spark, data_dir, "topic_records"),
            read_events(spark, data_dir),
            read_table(spark, data_dir, "offset_commits"),
        )
    )
    output_root = resolve_output_dir(spark, out_dir, "reconciliation")
    replay_path = get_table_path(f"{output_root}/replay", "topic_records")
    write_table(
        reconciled.filter(col("status") == "lost").select("lost_record.*"), replay_path
    )
    return reconciled.drop("lost_record")


@job
def consumer_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly lag between each log partition's end offset and committed offset."""
    return compute_hourly_lag(
        read_table(spark, data_dir, "topic_records"),
        read_table(spark, data_dir, "offset_commits"),
    )


@job
def stored_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the event table, without reading the log."""
    return find_offset_gaps(read_events(spark, data_dir))


def find_length_violations(records: DataFrame) -> DataFrame:
    """Return one row for each field of a well-formed record that exceeds its length limit.

    Redeliveries are deduplicated after filtering to avoid shuffling the full log.
    """
    lengths = (
        record(
            field=lit(wire.TEXT_FIELDS[name]),
            actual_length=length(name),
            max_length=lit(limit),
        )
        for name, limit in TEXT_LIMITS.items()
    )
    return (
        wire.decode_messages(records)
        .filter("well_formed")
        .select(*LOG_POSITION_COLUMNS, inline(array(*lengths)))
        .filter(col("actual_length") > col("max_length"))
        .distinct()
    )


def reconcile_records(
    records: DataFrame, events: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return `stored_rows` and `status` per distinct record, with lost records in `lost_record`.

    A record is lost if it is storable and its offset was committed, but it is not in the table.
    """
    # The table retains much more history than the log, so filter out older rows before the shuffle.
    start_offsets = materialise(
        records.groupBy(*LOG_PARTITION_COLUMNS).agg(F.min("offset_no").alias("start"))
    )
    event_offsets = lookup_join(
        events.select(*LOG_POSITION_COLUMNS),
        start_offsets,
        LOG_PARTITION_COLUMNS,
        ["offset_no"],
    )
    stored_counts = (
        event_offsets.filter(col("offset_no") >= col("start"))
        .groupBy(*LOG_POSITION_COLUMNS)
        .count()
    )
    join_keys = list(LOG_POSITION_COLUMNS)
    with_counts = records.dropDuplicates(join_keys).join(
        never_broadcast(stored_counts), join_keys, "left"
    )
    with_commits = lookup_join(
        with_counts,
        committed_offsets(commits),
        LOG_PARTITION_COLUMNS,
        ["offset_no"],
        "left",
    )
    # Only records missing from the table need to be parsed.
    unmatched_message = when(isnull("count"), col("msg_value"))
    status = (
        when(col("count") > 1, "duplicated")
        .when(col("count") == 1, "stored")
        .when(col("outcome") != STORED, "skipped")
        .when(col("offset_no") < col("next_offset"), "lost")
        .otherwise("pending")
    )
    return decode_records(
        with_commits.withColumn("msg_value", unmatched_message)
    ).select(
        *LOG_POSITION_COLUMNS,
        *alias_columns(
            stored_rows=zeroifnull("count"),
            status=status,
            lost_record=when(status == "lost", struct(*records.columns)),
        ),
    )


def compute_hourly_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each partition's offsets and lag at the end of every hour with any log activity.

    Both inputs are aggregated to one row per partition and hour before the window forward-fills them.
    """
    hourly_offsets = materialise(
        records.groupBy(
            *LOG_PARTITION_COLUMNS, (hour_start("logged_at") + HOUR).alias("since")
        ).agg(*alias_columns(lowest=F.min("offset_no"), highest=F.max("offset_no")))
    )
    hourly_commits = commits.groupBy(
        *LOG_PARTITION_COLUMNS, (hour_start("committed_at") + HOUR).alias("since")
    ).agg(latest_commit().alias("commit"))
    last_check_time = moment(hourly_offsets.agg(F.max("since")).first()[0])
    running_window = Window.partitionBy(*LOG_PARTITION_COLUMNS).orderBy("since")
    offset_states = hourly_offsets.join(
        hourly_commits, [*LOG_PARTITION_COLUMNS, "since"], "full"
    ).select(
        *LOG_PARTITION_COLUMNS,
        "since",
        *alias_columns(
            until=least(lead("since").over(running_window) - HOUR, last_check_time),
            start_offset=F.min("lowest").over(running_window),
            end_offset=F.max("highest").over(running_window) + 1,
            committed_offset=F.max("commit").over(running_window)["next_offset"],
        ),
    )
    lag = col("end_offset") - coalesce("committed_offset", "start_offset")
    return (
        offset_states.filter(isnotnull("end_offset") & (col("since") <= col("until")))
        .withColumn("hours", explode(sequence(lit(0), elapsed("since", "until", HOUR))))
        .withColumn("check_time", col("since") + lit(HOUR) * col("hours"))
        .join(
            hourly_offsets.select(*alias_columns(check_time="since")).distinct(),
            "check_time",
            "left_semi",
        )
        .withColumn("offset_lag", greatest(lag, lit(0)))
        .select(
            "check_time",
            *LOG_PARTITION_COLUMNS,
            "end_offset",
            "committed_offset",
            "offset_lag",
        )
    )


def find_offset_gaps(events: DataFrame) -> DataFrame:
    """Return one row per offset gap, with the processing times before and after it.

    Rows with the same offset are ordered by processing time, so a gap is bounded by the last row
    processed at the lower offset and the first row processed at the higher offset.
    """
    event_offsets = materialise(
        events.select(*LOG_POSITION_COLUMNS, *PROCESSED_TIME_ORDER).dropna(
            subset=list(LOG_POSITION_COLUMNS)
        )
    )
    offset_window = SlicedWindow(
        event_offsets, LOG_PARTITION_COLUMNS, ["offset_no", *PROCESSED_TIME_ORDER]
    )
    with_previous = offset_window.preceding(
        struct("offset_no", "processed_time"), "below"
    )
    gap_start = col("below.offset_no") + 1
    gap_end = col("offset_no") - 1
    return with_previous.filter(gap_start <= gap_end).select(
        *LOG_PARTITION_COLUMNS,
        *alias_columns(
            gap_start=gap_start,
            gap_end=gap_end,
            missing_records=gap_end - gap_start + 1,
            before_time="below.processed_time",
            after_time="processed_time",
        ),
    )
