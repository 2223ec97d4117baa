"""Helpers for reading tables as streams and processing them with foreachBatch."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from footfall.arguments import require_positive
from footfall.functions.strict_json import allow_duplicate_keys
from footfall.sources.schemas import TABLE_SCHEMAS
from footfall.sources.storage import Folder
from footfall.sources.tables import get_table_dir_name
from footfall.sources.upsert_table import UpsertTable

_log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], object]

_POLL_SECONDS = 0.2

# A micro-batch is cached for only a few writes. Let AQE coalesce its partitions, or even a tiny
# batch writes one file per shuffle partition. Cache compression costs more than all its uses.
_BATCH_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    By default the query processes all available input and stops. With `follow` it keeps running
    and triggers every `flush_seconds`. Micro-batches are limited by `files_per_batch` if set,
    otherwise by `bytes_per_batch`. Files more than `file_age_days` older than the newest file
    are neither tracked nor ingested.
    """

    follow: bool = False
    flush_seconds: int = 10
    files_per_batch: int | None = None
    bytes_per_batch: int = 256 * 2**30
    file_age_days: int = 36_500

    def __post_init__(self):
        require_positive(
            flush_seconds=self.flush_seconds,
            files_per_batch=self.files_per_batch,
            bytes_per_batch=self.bytes_per_batch,
            file_age_days=self.file_age_days,
        )


DRAIN_TRIGGER = TriggerConfig()


def create_stream_reader(spark: SparkSession, pace: TriggerConfig) -> DataStreamReader:
    """Create a recursive file stream reader with the rate limits from `pace`."""
    # By default Spark skips a file that is a week older than the newest one it has seen.
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=f"{pace.file_age_days}d"
    )
    if pace.files_per_batch:
        return reader.option("maxFilesPerTrigger", pace.files_per_batch)
    return reader.option("maxBytesPerTrigger", pace.bytes_per_batch)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, pace: TriggerConfig
) -> DataFrame:
    """Read a table in `data_dir` as a streaming DataFrame."""
    folder = Folder(spark, data_dir)
    table_dir_name = get_table_dir_name(name)
    # The file source accepts a directory or a glob, but not a plain path to a single file.
    path = folder / (
        f"{{{table_dir_name}}}" if folder.has_file(table_dir_name) else table_dir_name
    )
    return create_stream_reader(spark, pace).schema(TABLE_SCHEMAS[name]).parquet(path)


def create_stream_writer(
    stream: DataFrame, out_dir: str, name: str, pace: TriggerConfig
) -> DataStreamWriter:
    """Create a stream writer with the trigger from `pace` and a checkpoint under `out_dir`."""
    writer = stream.writeStream.option(
        "checkpointLocation", f"{out_dir}/_checkpoints/{name}"
    )
    if pace.follow:
        return writer.trigger(processingTime=f"{pace.flush_seconds} seconds")
    return writer.trigger(availableNow=True)


def start(
    stream: DataFrame,
    handle: BatchHandler,
    out_dir: str,
    name: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to `handle`.

    A batch is committed to the checkpoint only after `handle` returns. After a failure the
    batch is replayed with the same batch ID, so the handler must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The batch uses the query's own session, so the caller's config is not affected.
        for key, value in _BATCH_SETTINGS.items():
            batch_df.sparkSession.conf.set(key, value)
        start_time = time.monotonic()
        handle(batch_df, batch_id)
        _log.info(
            "%s: handled batch %d in %.1f s",
            name,
            batch_id,
            time.monotonic() - start_time,
        )

    allow_duplicate_keys(stream.sparkSession)
    writer = create_stream_writer(stream, out_dir, name, pace).outputMode("update")
    return writer.foreachBatch(process_batch).start()


def run(
    stream: DataFrame,
    handle: BatchHandler,
    out_dir: str,
    name: str,
    pace: TriggerConfig,
) -> None:
    """Like `start`, but block until the query terminates."""
    await_all(start(stream, handle, out_dir, name, pace))


def make_upsert_handler(table: UpsertTable) -> BatchHandler:
    """Return a batch handler that upserts a streaming aggregation's updated rows into `table`."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_batch_id():
            advance_state(batch_df)
        else:
            table.upsert(batch_id, batch_df)

    return upsert_batch


def advance_state(batch_df: DataFrame) -> None:
    """Write an already stored batch to the noop sink, since Spark updates state only on evaluation."""
    batch_df.write.format("noop").mode("overwrite").save()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. On the first failure, stop the rest and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def run_chained_streams(
    pace: TriggerConfig, *query_factories: Callable[[], StreamingQuery]
) -> None:
    """Run a chain of streaming queries, each reading the previous query's output.

    With `pace.follow` the queries run concurrently; otherwise they run sequentially.
    """
    queries = []
    for start_query in query_factories:
        queries.append(start_query())
        if not pace.follow:
            await_all(*queries)
    await_all(*queries)
