"""Maintain a list of the most recently processed events for each user."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    col,
    explode,
    from_json,
    inline,
    size,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from footfall.catalog import job
from footfall.functions.clock import MICROSECOND
from footfall.functions.columns import MICROSECOND_JSON_OPTIONS, alias_columns
from footfall.operators.joins import union_by_name
from footfall.operators.ranking import PROCESSED_TIME_ORDER, top_n_per_group
from footfall.operators.recent_lists import MAX_LIST_LENGTH, LIST_TTL, serialize_entry
from footfall.session import register_module_by_value
from footfall.sources.schemas import BIGINT, TEXT, TIME, build_schema
from footfall.sources.storage import Folder, cached, resolve_output_dir
from footfall.sources.upsert_table import UpsertTable
from footfall.streaming.memory import to_epoch_micros
from footfall.streaming.runner import DRAIN_TRIGGER, TriggerConfig, run, stream_table

TTL_MICROS = LIST_TTL // MICROSECOND

_KEY_SCHEMA = build_schema(user_id=TEXT, id=BIGINT)
_EVENT_SCHEMA = build_schema(
    event_type=TEXT, source=TEXT, event_time=TIME, event_data=TEXT, session_id=TEXT
)
_ENTRY_SCHEMA = build_schema(_KEY_SCHEMA, _EVENT_SCHEMA, processed_time=TIME)
_HEAD_SCHEMA = build_schema(head=BIGINT, user_id=TEXT, ids=ArrayType(BIGINT))
_CHANGE_SCHEMA = build_schema(
    _HEAD_SCHEMA, texts=ArrayType(TEXT), old_head=BIGINT, old_ids=ArrayType(BIGINT)
)
_STATE_SCHEMA = build_schema(
    ticks=ArrayType(BIGINT), ids=ArrayType(BIGINT), texts=ArrayType(TEXT)
)

# Sentinel timestamp for the head of a never-written list and the cutoff before the first batch.
_NEVER = -1

Write = tuple[int, int, str]


@job
def maintain_recent_lists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DRAIN_TRIGGER,
) -> DataFrame:
    """Maintain each user's last 100 events in `recent_lists`, expiring lists idle for 24 hours."""
    output_dir = resolve_output_dir(spark, out_dir, "recent-lists")
    lists = RecentLists(spark, output_dir)
    events = stream_table(spark, data_dir, "stored_events", pace).select(
        *_ENTRY_SCHEMA.names
    )
    run(stream_list_changes(events), lists.update, output_dir, "recent_lists", pace)
    return lists.read()


def stream_list_changes(events: DataFrame) -> DataFrame:
    """Return a change stream with one row per list modified by each batch of `events`.

    `ids` and `texts` (the events as JSON) hold the list, newest first. `head` is the time of its
    latest write in epoch micros. `old_ids` and `old_head` hold the values before the batch.

    The state store keeps up to `MAX_LIST_LENGTH` recent writes per user. This includes expired
    writes, because a late write can close the inactivity gap and restore them.
    """
    register_module_by_value(__name__)
    writes = events.select(
        "user_id",
        *alias_columns(
            tick=to_epoch_micros("processed_time"),
            id="id",
            text=serialize_entry(events.columns),
        ),
    )
    return (
        writes.mapInArrow(_keep_latest_writes, writes.schema)
        .groupBy("user_id")
        .applyInPandasWithState(
            _write, _CHANGE_SCHEMA, _STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
        )
    )


class RecentLists:
    """Stores the entries of active lists, plus an index of list heads in expiry order.

    Positions are not stored, so a batch writes only inserted and deleted entries. It reads only
    the heads of the lists that expire in that batch.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self._entries = UpsertTable(
            spark, f"{out_dir}/recent_lists", _ENTRY_SCHEMA, _KEY_SCHEMA.names
        )
        self._heads = UpsertTable(
            spark, f"{out_dir}/list_heads", _HEAD_SCHEMA, ["head", "user_id"]
        )
        self._horizons = Folder(spark, f"{out_dir}/list_heads/_horizons")

    def read(self) -> DataFrame:
        """Return the entries of all active lists, with `list_pos` 1 for the newest entry."""
        ranked = top_n_per_group(
            self._entries.read(),
            ["user_id"],
            PROCESSED_TIME_ORDER,
            MAX_LIST_LENGTH,
            "list_pos",
        )
        return ranked.select(
            "user_id", "list_pos", "id", *_EVENT_SCHEMA.names, "processed_time"
        )

    def update(self, changes: DataFrame, batch_id: int) -> None:
        """Apply a batch from `stream_list_changes` and delete expired lists."""
        with cached(changes):
            previous_cutoff, cutoff = self._advance(changes, batch_id)
            stored_ids = when(
                col("old_head") >= previous_cutoff, col("old_ids")
            ).otherwise(array())
            active_lists = changes.withColumn("old_ids", stored_ids).where(
                col("head") >= cutoff
            )
            stale_entries = stale_heads = None
            if batch_id:
                expiring_lists = self._heads.before(
                    batch_id, _is_expiring(previous_cutoff, cutoff)
                )
                stale_entries, stale_heads = _find_stale_keys(
                    active_lists, expiring_lists, cutoff
                )
            self._entries.upsert(
                batch_id, _extract_added_entries(active_lists), stale_entries
            )
            self._heads.upsert(batch_id, active_lists, stale_heads)

    def _advance(self, changes: DataFrame, batch_id: int) -> tuple[int, int]:
        """Advance the expiry cutoff (the oldest unexpired `head`) and return its old and new values."""
        previous_cutoff = (
            self._horizons.read_marker(f"{batch_id - 1}")["head"]
            if batch_id
            else _NEVER
        )
        latest_head = changes.agg(F.max("head")).first()[0] or _NEVER
        cutoff = max(previous_cutoff, latest_head - TTL_MICROS)
        if not self._horizons.exists(f"{batch_id}"):
            self._horizons.claim(f"{batch_id}")
            self._horizons.write_marker(f"{batch_id}", {"head": cutoff})
            self._horizons.release(f"{batch_id - 2}")
        return previous_cutoff, cutoff


def _is_expiring(previous_cutoff: int, cutoff: int) -> Column:
    return (col("head") >= previous_cutoff) & (col("head") < cutoff)


def _find_stale_keys(
    active_lists: DataFrame, expiring_lists: DataFrame, cutoff: int
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of the stored entries and stored heads to delete in this batch.

    For `active_lists`, evicted entries are derived from the change row itself. For
    `expiring_lists`, all entries are deleted unless the batch has renewed the list.
    """
    replaced = active_lists.where(size("old_ids") > 0)
    was_expiring = col("old_head") < cutoff
    renewed = replaced.where(was_expiring).select(col("user_id").alias("renewed"))
    expired = expiring_lists.join(
        renewed, col("user_id").eqNullSafe(col("renewed")), "left_anti"
    )
    evicted = replaced.select("user_id", array_except("old_ids", "ids").alias("ids"))
    head_changes = replaced.where(~was_expiring & (col("old_head") != col("head")))
    old_heads = head_changes.select("user_id", col("old_head").alias("head"))
    return _extract_entry_keys(union_by_name(evicted, expired)), union_by_name(
        old_heads, expiring_lists
    )


def _extract_entry_keys(lists: DataFrame) -> DataFrame:
    return lists.select("user_id", explode(array_distinct("ids")).alias("id"))


def _extract_added_entries(lists: DataFrame) -> DataFrame:
    added_json = F.filter(
        "texts", lambda _, index: ~array_contains("old_ids", col("ids")[index])
    )
    entries = lists.select(explode(added_json).alias("text"))
    return entries.select(
        inline(array(from_json("text", _ENTRY_SCHEMA, MICROSECOND_JSON_OPTIONS)))
    )


def _keep_latest_writes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop writes superseded by `MAX_LIST_LENGTH` newer ones for the same user, before the shuffle.

    Writes for a user with a full list are buffered while more keep arriving. This limits skew: even
    a hot key with a third of all rows emits only `MAX_LIST_LENGTH` rows per task.
    """
    buffered = []
    for batch in batches:
        writes = pa.concat_tables([pa.table(batch), *buffered])
        user_codes = (
            writes["user_id"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        counts = np.bincount(user_codes)
        ranks = np.argsort(np.lexsort((writes["id"], writes["tick"], user_codes)))
        keep_mask = np.cumsum(counts)[user_codes] - ranks <= MAX_LIST_LENGTH
        is_hot_key = (counts[user_codes] >= MAX_LIST_LENGTH) & np.isin(
            user_codes, user_codes[: batch.num_rows]
        )
        buffered = [writes.filter(keep_mask & is_hot_key)]
        yield from writes.filter(keep_mask & ~is_hot_key).to_batches()
    for writes in buffered:
        yield from writes.to_batches()


def _write(
    key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    old_writes = writes = list(zip(*state.get)) if state.exists else []
    for batch in batches:
        new_writes = zip(*(batch[name].tolist() for name in ("tick", "id", "text")))
        writes = sorted([*writes, *new_writes], reverse=True)[:MAX_LIST_LENGTH]
    # Late writes can never restore a write more than `MAX_LIST_LENGTH` TTLs older than the latest.
    writes = [
        write
        for write in writes
        if writes[0][0] - write[0] <= MAX_LIST_LENGTH * TTL_MICROS
    ]
    state.update(tuple(map(list, zip(*writes))))
    old_list = _drop_expired_writes(old_writes)
    new_list = _drop_expired_writes(writes)
    if new_list != old_list:
        timestamps, ids, texts = map(list, zip(*new_list))
        old_head = old_list[0][0] if old_list else _NEVER
        old_ids = [write[1] for write in old_list]
        change = (timestamps[0], *key, ids, texts, old_head, old_ids)
        yield pd.DataFrame([change], columns=_CHANGE_SCHEMA.names, dtype=object)


def _drop_expired_writes(writes: list[Write]) -> list[Write]:
    gaps = (later[0] - earlier[0] for later, earlier in pairwise(writes))
    expiry_indices = (
        index for index, gap in enumerate(gaps, start=1) if gap > TTL_MICROS
    )
    return writes[: next(expiry_indices, None)]
