"""Streaming consumer that writes records from all topics to the event table exactly once."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from footfall.catalog import job
from footfall.functions.clock import moment, utc_now
from footfall.functions.columns import alias_columns
from footfall.operators import wire
from footfall.operators.bloom import bloom_prefilter
from footfall.operators.intake import (
    REJECTED,
    STORED,
    committed_offsets,
    decode_records,
)
from footfall.operators.joins import lookup_join
from footfall.operators.ordering import SlicedWindow
from footfall.sources.append_table import AppendTable
from footfall.sources.event_table import (
    EXISTING,
    FILE_SORT_COLUMNS,
    get_max_id,
    open_event_table,
    read_events,
    with_event_date,
)
from footfall.sources.schemas import (
    LOG_PARTITION_COLUMNS,
    LOG_POSITION_SCHEMA,
    LOG_POSITION_COLUMNS,
    TABLE_SCHEMAS,
    TEXT,
    build_schema,
)
from footfall.sources.storage import (
    cached,
    materialise,
    resolve_output_dir,
    require_distinct_dirs,
)
from footfall.sources.tables import (
    prepare_partitioned_write,
    read_table,
    get_table_path,
)
from footfall.sources.topics import NO_KAFKA, KafkaCluster
from footfall.streaming.memory import DeduplicationLedger
from footfall.streaming.runner import (
    DRAIN_TRIGGER,
    TriggerConfig,
    await_all,
    start,
    stream_table,
)

RECORDS_TABLE = "topic_records"

_QUARANTINE_SCHEMA = build_schema(
    TABLE_SCHEMAS[RECORDS_TABLE],
    errors=ArrayType(build_schema(field=TEXT, message=TEXT)),
)


@job
def consume_to_event_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DRAIN_TRIGGER,
    kafka: KafkaCluster = NO_KAFKA,
) -> DataFrame:
    """Consume all topics into the event table in `out_dir`, and return that table.

    Records are read from `data_dir`, or from Kafka if servers are configured. Invalid records go
    to `quarantined_records`. The output directory can be used as the `data_dir` of any other job.
    """
    consumer = Consumer(spark, resolve_output_dir(spark, out_dir, "consumer"))
    records = (
        kafka.read(spark)
        if kafka.servers
        else stream_table(spark, data_dir, RECORDS_TABLE, pace)
    )
    await_all(consumer.start(records, pace))
    return consumer.events.read().select(
        *LOG_POSITION_COLUMNS,
        "user_id",
        "event_type",
        "source",
        "event_time",
        "event_date",
        "event_data",
        "session_id",
        "device_info",
        "ip_address",
    )


@job
def resume_consumer_after_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DRAIN_TRIGGER,
    in_place: bool = False,
) -> DataFrame:
    """Resume from a stopped consumer's committed offsets, and return the appended rows.

    Writes existing and new offset commits to `out_dir`, along with a date-partitioned copy of the
    event table to which the backlog is appended. If the table already has this layout, set
    `in_place` to append to it directly.
    """
    output_dir = resolve_output_dir(spark, out_dir, "resumed")
    require_distinct_dirs(spark, data_dir, output_dir)
    events = open_event_table(spark, data_dir if in_place else output_dir)
    if not in_place:
        events.append(
            EXISTING,
            prepare_partitioned_write(
                read_events(spark, data_dir), "event_date", FILE_SORT_COLUMNS
            ),
        )
    consumer = ResumedConsumer(
        spark, output_dir, events, read_table(spark, data_dir, "offset_commits")
    )
    await_all(consumer.start(stream_table(spark, data_dir, RECORDS_TABLE, pace), pace))
    output_columns = [
        "id",
        "user_id",
        "event_type",
        "source",
        "event_time",
        "session_id",
    ]
    return consumer.appended().select(*LOG_POSITION_COLUMNS, *output_columns)


class Consumer:
    """Stores each record exactly once, regardless of redelivery or late arrival.

    `identity` is the schema of the deduplication key. Records are also deduplicated by log position
    against rows that predate the first batch, e.g. from a deduplication job or a previous consumer.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        identity: StructType = LOG_POSITION_SCHEMA,
        events: AppendTable | None = None,
    ):
        self.events = events or open_event_table(spark, out_dir)
        self.quarantine = AppendTable(
            spark, f"{out_dir}/quarantined_records", _QUARANTINE_SCHEMA
        )
        self._seen = DeduplicationLedger(
            spark, f"{out_dir}/seen_records", identity, "logged_at"
        )
        self._out_dir = out_dir
        self._identity = identity.names

    def start(self, records: DataFrame, pace: TriggerConfig) -> StreamingQuery:
        """Start the query on a stream with the `topic_records` schema."""
        return start(records, self.consume, self._out_dir, "consumer", pace)

    def consume(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate, decode and store one micro-batch of raw records."""
        with self.new_records(batch_df, batch_id) as records:
            self.store(records, batch_id)

    @contextmanager
    def new_records(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the batch's new, decoded records, and mark them as seen if the block succeeds.

        Only rejected records keep `msg_value`, to avoid caching events both raw and decoded.
        """
        decoded_df = decode_records(self._not_inherited(batch_df, batch_id))
        rejected_payload = when(col("outcome") == REJECTED, col("msg_value"))
        with cached(decoded_df.withColumn("msg_value", rejected_payload)) as records:
            yield records
            self._seen.record(records, batch_id)

    def store(self, records: DataFrame, batch_id: int) -> None:
        """Write a batch's new, decoded records to the event and quarantine tables.

        IDs continue from the previous batch. The shuffle that assigns them also range-partitions
        the rows by date and user, so each task writes a small number of sorted files.
        """
        last_id = self._last_id_before(batch_id)
        valid_df = with_event_date(records.filter(col("outcome") == STORED))
        file_order_window = SlicedWindow(
            valid_df, [], ["event_date", *FILE_SORT_COLUMNS, *self._identity]
        )
        numbered_df = file_order_window.numbered("id").withColumns(
            {"id": col("id") + last_id, "processed_time": moment(utc_now())}
        )
        metadata = {"last_id": last_id + file_order_window.row_count}
        self.events.append(self._load_of(batch_id), numbered_df, metadata)
        rejected_df = records.filter(col("outcome") == REJECTED)
        self.quarantine.append(
            batch_id, rejected_df.withColumn("errors", wire.errors())
        )

    def _not_inherited(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return unseen records, checking pre-existing rows only if the offsets may overlap."""
        unseen_df = self._seen.unseen(batch_df, batch_id)
        positions = batch_df.select(*LOG_POSITION_COLUMNS)
        if self._inherited is None:
            return unseen_df
        joined_df = lookup_join(
            positions, self._inherited_ends, LOG_PARTITION_COLUMNS, ["offset_no"]
        )
        possible_duplicates = materialise(
            joined_df.filter("offset_no <= last_offset").select(*LOG_POSITION_COLUMNS)
        )
        if possible_duplicates.isEmpty():
            return unseen_df
        existing_positions = bloom_prefilter(
            self._inherited.select(*LOG_POSITION_COLUMNS), possible_duplicates
        )
        return unseen_df.join(
            existing_positions.distinct(), list(LOG_POSITION_COLUMNS), "left_anti"
        )

    @cached_property
    def _inherited(self) -> DataFrame | None:
        return (
            None if self.events.note(EXISTING) is None else self.events.read(EXISTING)
        )

    @cached_property
    def _inherited_ends(self) -> DataFrame:
        by_partition = self._inherited.groupBy(*LOG_PARTITION_COLUMNS)
        return materialise(by_partition.agg(F.max("offset_no").alias("last_offset")))

    def _load_of(self, batch_id: int) -> str:
        return str(batch_id)

    def _last_id_before(self, batch_id: int) -> int:
        if batch_id:
            return self.events.note(self._load_of(batch_id - 1))["last_id"]
        return 0 if self._inherited is None else get_max_id(self._inherited)


class ResumedConsumer(Consumer):
    """A consumer that resumes from a previous consumer's event table and offset commits.

    Records that the previous consumer stored but never acknowledged are not stored again. Load IDs
    get a unique prefix to avoid collisions with the previous consumer's numbered loads.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, events: AppendTable, commits: DataFrame
    ):
        super().__init__(spark, out_dir, events=events)
        table_name = "offset_commits"
        self.commits = AppendTable(
            spark, get_table_path(out_dir, table_name), TABLE_SCHEMAS[table_name]
        )
        self._takeover = self.commits.note(EXISTING) or {
            "name": uuid.uuid4().hex,
            "last_id": get_max_id(events.read()),
        }
        self.commits.append(EXISTING, commits, self._takeover)
        self._resume_at = materialise(committed_offsets(commits))

    def appended(self) -> DataFrame:
        """Return the rows appended since resuming."""
        return self.events.read().filter(col("id") > self._takeover["last_id"])

    def consume(self, batch_df: DataFrame, batch_id: int) -> None:
        backlog_df = self._backlog_of(batch_df)
        super().consume(backlog_df, batch_id)
        self._acknowledge(backlog_df, batch_id)

    @cached_property
    def _inherited(self) -> DataFrame:
        return self.events.read().filter(col("id") <= self._takeover["last_id"])

    def _load_of(self, batch_id: int) -> str:
        return f"{self._takeover['name']}-{batch_id}"

    def _backlog_of(self, batch_df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            batch_df, self._resume_at, LOG_PARTITION_COLUMNS, ["offset_no"], "left"
        )
        is_uncommitted = isnull("next_offset") | (
            col("offset_no") >= col("next_offset")
        )
        return joined_df.filter(is_uncommitted).select(*batch_df.columns)

    def _acknowledge(self, backlog_df: DataFrame, batch_id: int) -> None:
        next_offsets = backlog_df.select(
            *LOG_PARTITION_COLUMNS, (col("offset_no") + 1).alias("next_offset")
        )
        prior_commits = self.commits.read(batch_id - 1 if batch_id else EXISTING)
        offsets = (
            next_offsets.unionByName(committed_offsets(prior_commits))
            .groupBy(*LOG_PARTITION_COLUMNS)
            .agg(
                *alias_columns(
                    next_offset=F.max("next_offset"), committed_at=moment(utc_now())
                )
            )
        )
        self.commits.append(batch_id, offsets)
