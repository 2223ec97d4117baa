"""Deduplicate client retries, which appear in the log as identical messages at new offsets."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from footfall.catalog import job
from footfall.functions.clock import MICROSECOND
from footfall.functions.columns import alias_columns
from footfall.operators.runs import SessionizationRule
from footfall.sources.schemas import (
    BIGINT,
    LOG_POSITION_SCHEMA,
    LOG_POSITION_COLUMNS,
    TEXT,
    TIME,
    build_schema,
)
from footfall.sources.storage import cached, resolve_output_dir
from footfall.streaming.consumer import RECORDS_TABLE
from footfall.streaming.memory import RunTable, DeduplicationLedger
from footfall.streaming.runner import DRAIN_TRIGGER, TriggerConfig, run, stream_table

RETRY_WINDOW = timedelta(minutes=10)

# Messages share a common prefix, so the hash comes first in the key purely to speed up sorting.
RETRY_RULE = SessionizationRule(
    keys=["value_hash", "msg_value"],
    time="logged_at",
    pause=RETRY_WINDOW + MICROSECOND,
    folds={"original": F.min, "sends": F.sum},
)
_RETRY_CHAIN_SCHEMA = build_schema(
    value_hash=BIGINT,
    msg_value=TEXT,
    started_at=TIME,
    ended_at=TIME,
    original=build_schema(build_schema(logged_at=TIME), LOG_POSITION_SCHEMA),
    sends=BIGINT,
)


@job
def stream_drop_client_retries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DRAIN_TRIGGER,
) -> DataFrame:
    """Deduplicate identical messages at most ten minutes apart, keeping the first in `kept_records`.

    A late-arriving record may turn out to be the original, or may merge two retry chains.
    """
    output_dir = resolve_output_dir(spark, out_dir, "retries")
    ledger = DeduplicationLedger(
        spark, f"{output_dir}/chained_records", LOG_POSITION_SCHEMA, "logged_at"
    )
    retry_chains = RunTable(
        spark, f"{output_dir}/kept_records", RETRY_RULE, _RETRY_CHAIN_SCHEMA
    )
    chain_cols = alias_columns(
        value_hash=xxhash64("msg_value"),
        original=struct("logged_at", *LOG_POSITION_COLUMNS),
        sends=lit(1),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(ledger.unseen(batch, batch_id)) as records:
            retry_chains.add(
                records.select("msg_value", "logged_at", *chain_cols), batch_id
            )
            ledger.record(records, batch_id)

    messages = stream_table(spark, data_dir, RECORDS_TABLE, pace).dropna(
        subset="msg_value"
    )
    run(messages.drop("msg_key"), process_batch, output_dir, "retries", pace)
    return retry_chains.read().select(
        *(f"original.{name}" for name in (*LOG_POSITION_COLUMNS, "logged_at")),
        "msg_value",
        (col("sends") - 1).alias("retries"),
    )
