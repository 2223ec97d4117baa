"""Streaming updates to the serving database and cache."""

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from footfall.catalog import job
from footfall.operators.cache_writes import (
    CACHE_WRITE_SCHEMA,
    replay_cache_writes,
    build_counter_writes,
    build_list_writes,
)
from footfall.operators.counters import (
    aggregate_streaming_counters,
    with_counter_expiry,
)
from footfall.operators.recent_lists import LIST_TTL
from footfall.plans.serving.sync import SERVING_TABLE, exceeds_length_limit
from footfall.sources.append_table import AppendTable
from footfall.sources.schemas import BIGINT, STORED_EVENTS_SCHEMA, build_schema
from footfall.sources.serving import (
    DEFAULT_DELIVERY_POLICY,
    Cache,
    Database,
    Delivery,
    Store,
)
from footfall.sources.storage import cached, resolve_output_dir
from footfall.streaming.memory import from_epoch_micros
from footfall.streaming.recent_lists import TTL_MICROS, stream_list_changes
from footfall.streaming.runner import (
    DRAIN_TRIGGER,
    TriggerConfig,
    advance_state,
    await_all,
    start,
    stream_table,
)


@job
def stream_serving_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DRAIN_TRIGGER,
    database: str | None = None,
    cache: str | None = None,
    delivery: Delivery = DEFAULT_DELIVERY_POLICY,
) -> DataFrame:
    """Write each micro-batch's events to the database and the resulting updates to the cache.

    `database` is a mysql:// URL and `cache` a redis:// URL. Either can instead be a directory to
    use as a file sink; both default to directories under `out_dir`. Events that exceed the
    database's length limits are quarantined in `overlong_events`. Later runs resume from the
    checkpoint. Returns the cache contents, reconstructed by replaying the outbox tables.
    """
    output_dir = resolve_output_dir(spark, out_dir, "serving-updates")

    def create_sink(
        location: str | None, store_type: str, name: str, schema: StructType
    ) -> OutboxSink:
        store = _resolve_store(location or "")
        path = location if location and not store else f"{output_dir}/{store_type}"
        return OutboxSink(spark, f"{path}/{name}", schema, store, delivery)

    events_sink = create_sink(database, "database", SERVING_TABLE, STORED_EVENTS_SCHEMA)
    counters_sink = create_sink(cache, "cache", "counters", CACHE_WRITE_SCHEMA)
    lists_sink = create_sink(cache, "cache", "recent_lists", CACHE_WRITE_SCHEMA)
    quarantine_table = AppendTable(
        spark, f"{output_dir}/overlong_events", STORED_EVENTS_SCHEMA
    )

    def send_events(batch_df: DataFrame, batch_id: int) -> None:
        # Allow more concurrent writers than output partitions to avoid a sort in each task.
        batch_df.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", "3")
        events_sink.send_except(
            batch_df, batch_id, exceeds_length_limit(), quarantine_table
        )

    def send_lists(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            ttl_cutoff = batch_df.agg(F.max("head") - TTL_MICROS).first()[0]
            unexpired_df = batch_df.filter(col("head") >= ttl_cutoff)
            expires_at = from_epoch_micros("head") + LIST_TTL
            lists_sink.send(
                build_list_writes(unexpired_df.withColumn("expires_at", expires_at)),
                batch_id,
            )

    events_df = stream_table(spark, data_dir, "stored_events", pace)
    counter_writes_df = build_counter_writes(
        with_counter_expiry(aggregate_streaming_counters(events_df))
    )
    await_all(
        start(events_df, send_events, output_dir, "served_events", pace),
        start(
            counter_writes_df, counters_sink.send, output_dir, "served_counters", pace
        ),
        start(
            stream_list_changes(events_df), send_lists, output_dir, "served_lists", pace
        ),
    )
    return replay_cache_writes(counters_sink.delivered(), lists_sink.delivered())


class OutboxSink:
    """Delivers micro-batches to a store through an outbox table that records each exactly once.

    The whole cluster writes the outbox, while only a few connections forward it to the store.
    Replayed batches are resent from the outbox. If there is no store, only the outbox is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        store: Store | None,
        delivery: Delivery,
    ):
        self._record = AppendTable(spark, path, build_schema(schema, batch_id=BIGINT))
        self._store, self._delivery = store, delivery

    def send(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deliver one batch, blocking until the store has acknowledged every row."""
        if self._record.note(batch_id) is not None:
            advance_state(batch_df)
        self._record.append(batch_id, _with_batch_id(batch_df, batch_id))
        self._forward(batch_id)

    def send_except(
        self,
        batch_df: DataFrame,
        batch_id: int,
        is_invalid: Column,
        quarantine_table: AppendTable,
    ) -> None:
        """Like `send`, but route invalid rows to `quarantine_table`. For stateless streams only."""
        self._record.append_except(
            batch_id, _with_batch_id(batch_df, batch_id), is_invalid, quarantine_table
        )
        self._forward(batch_id)

    def delivered(self) -> DataFrame:
        """Return all delivered rows from the outbox, with their `batch_id`."""
        return self._record.read()

    def _forward(self, batch_id: int) -> None:
        if self._store:
            outbox_df = self._record.read(batch_id).drop("batch_id")
            self._delivery.deliver(outbox_df, self._store).count()


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id).cast("bigint"))


def _resolve_store(location: str) -> Store | None:
    scheme = urlsplit(location).scheme
    if scheme == "mysql":
        return Database.at(location, SERVING_TABLE)
    return Cache.at(location) if scheme in ("redis", "rediss") else None
