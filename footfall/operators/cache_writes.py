"""Build and replay Redis-compatible cache writes for counters and recent-event lists.

Writes set absolute values and absolute expiry times, so they are idempotent.
Stored timestamps are interpreted as UTC.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    get_json_object,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from footfall.functions.clock import UNIX_EPOCH, elapsed, moment
from footfall.functions.columns import ColumnOrName, to_column, alias_columns
from footfall.operators.joins import union_by_name
from footfall.operators.recent_lists import LIST_TTL
from footfall.sources.schemas import TEXT, TIME, build_schema

# `expires_at` holds the same expiry as the commands, at microsecond instead of millisecond precision.
CACHE_WRITE_SCHEMA = build_schema(
    key=TEXT, commands=ArrayType(ArrayType(TEXT)), expires_at=TIME
)

# Cache keys of the two leaderboards that never expire.
_OVERALL_KEYS = {"type": "stats:event_type_count", "user": "stats:user_event_count"}


def build_counter_writes(counters: DataFrame) -> DataFrame:
    """Build writes that upsert counters into leaderboard sorted sets. Expiry is only extended."""
    key = concat_ws(":", lit("stats"), "board", "bucket")
    for board, overall_key in _OVERALL_KEYS.items():
        key = when(col("board") == board, overall_key).otherwise(key)
    expire_commands = (
        when(isnotnull("expires_at"), _expire_command(key, option))
        for option in ("NX", "GT")
    )
    commands = array_compact(
        array(_command("ZADD", key, "event_count", "member"), *expire_commands)
    )
    return counters.select(*alias_columns(key=key, commands=commands), "expires_at")


def build_list_writes(recent_lists: DataFrame) -> DataFrame:
    """Build writes that overwrite each user's list with `texts` (newest first) and set its expiry."""
    key = concat(lit("user:"), "user_id", lit(":recent_events"))
    push_command = concat(_command("RPUSH", key), "texts")
    commands = array(_command("DEL", key), push_command, _expire_command(key))
    return recent_lists.select(*alias_columns(key=key, commands=commands), "expires_at")


def replay_cache_writes(
    writes: DataFrame, list_writes: DataFrame | None = None
) -> DataFrame:
    """Return the cache state after applying the writes in `batch_id` order.

    There is one row per `cache_key` and `member`. For a counter, `amount` is the count. For a list
    entry, `member` is its id and `amount` its 1-based position. Keys that expired before the latest
    write to any list are omitted.

    If list writes are stored separately from counter writes, pass them as `list_writes`. Otherwise
    all of `writes` has to be scanned for each kind.
    """
    counter_writes = writes
    if list_writes is None:
        is_list = col("commands")[0][0] == "DEL"
        list_writes = writes.filter(is_list)
        counter_writes = writes.filter(~is_list)
    last_write_time = list_writes.agg(F.max("expires_at") - LIST_TTL).first()[0]
    latest_aggs = alias_columns(
        commands=max_by("commands", "batch_id"), expires_at=F.max("expires_at")
    )

    push_command = col("commands")[1]
    ids = transform(
        F.slice(push_command, 3, size(push_command)),
        lambda e: get_json_object(e, "$.id"),
    )
    list_entries = (
        list_writes.groupBy("key")
        .agg(*latest_aggs)
        .select("key", "expires_at", posexplode(ids).alias("place", "member"))
        .withColumn("amount", col("place").cast("bigint") + 1)
    )
    counts = (
        counter_writes.groupBy("key", col("commands")[0][3].alias("member"))
        .agg(*latest_aggs)
        .withColumn("amount", col("commands")[0][2].cast("bigint"))
    )
    expiring_counts = counts.dropna(subset="expires_at").withColumn(
        "expires_at", F.max("expires_at").over(Window.partitionBy("key"))
    )
    unexpired = union_by_name(list_entries, expiring_counts).filter(
        col("expires_at") >= moment(last_write_time)
    )
    return union_by_name(unexpired, counts.filter(isnull("expires_at"))).select(
        col("key").alias("cache_key"), "member", "amount", "expires_at"
    )


def _command(name: str, *arguments: ColumnOrName) -> Column:
    return array(
        lit(name), *(to_column(argument).cast("string") for argument in arguments)
    )


def _expire_command(key: Column, *options: str) -> Column:
    epoch_millis = elapsed(moment(UNIX_EPOCH), "expires_at", timedelta(milliseconds=1))
    return _command("PEXPIREAT", key, epoch_millis, *map(lit, options))
