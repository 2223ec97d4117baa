"""Ingestion transforms for collector requests and consumer records, in batch or streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    inline,
    sort_array,
    split,
    struct,
    when,
)

from footfall.functions.columns import alias_columns
from footfall.functions.routing import client_address, is_critical, route_to_topic
from footfall.operators import wire
from footfall.sources.schemas import EVENT_COLUMNS, LOG_PARTITION_COLUMNS

# Endpoints that acknowledge a critical event only after its delivery is confirmed.
CONFIRMING_ENDPOINTS = ("/collect", "/collect/batch")

STORED = "stored"
REJECTED = "rejected"
DROPPED = "dropped"


def decode_requests(requests: DataFrame) -> DataFrame:
    """Decode requests into one row per event, without applying defaults."""
    return wire.decode_request_bodies(
        requests, "body", col("endpoint").endswith("/batch")
    ).drop("body")


def get_accepted_events(decoded: DataFrame) -> DataFrame:
    """Return the valid events with defaults applied, their `topic` and the `critical` flag."""
    enriched = decoded.filter(wire.is_valid_event()).withColumns(
        {
            "event_time": coalesce("event_time", "received_at"),
            "ip_address": coalesce(
                "ip_address", client_address("forwarded_for", "remote_addr")
            ),
            "topic": route_to_topic("event_type"),
            "critical": is_critical("event_type"),
        }
    )
    return enriched.select(
        "request_id",
        "event_pos",
        "endpoint",
        "received_at",
        "topic",
        "critical",
        *EVENT_COLUMNS,
    )


def get_rejected_requests(
    requests: DataFrame, decoded: DataFrame, require_time: bool = False
) -> DataFrame:
    """Return one row per invalid request, with its raw body and all its validation `errors`."""
    is_unreadable = col("event_pos") == wire.WHOLE_BODY_INDEX
    event_errors = when(
        is_unreadable, array(wire.build_error("body", "Unreadable"))
    ).otherwise(wire.errors(require_time))
    request_errors = (
        decoded.select("request_id", "event_pos", inline(event_errors))
        .groupBy("request_id")
        .agg(
            sort_array(collect_list(struct("event_pos", "field", "message"))).alias(
                "errors"
            )
        )
    )
    return requests.join(request_errors, "request_id")


def to_messages(accepted: DataFrame) -> DataFrame:
    """Encode accepted events as topic messages, keyed by request ID and event position.

    Unlike a random key, this key is stable across retries of the publish.
    """
    key = concat_ws(":", "request_id", "event_pos")
    return accepted.select(
        *alias_columns(
            msg_key=key,
            logged_at="received_at",
            msg_value=wire.encode_event(),
            topic="topic",
        )
    )


def from_messages(messages: DataFrame) -> DataFrame:
    """Decode messages produced by `to_messages` back into accepted events."""
    request_id, event_pos = (split("msg_key", ":")[index] for index in (0, 1))
    return wire.decode_messages(messages).select(
        request_id.cast("bigint").alias("request_id"),
        event_pos.cast("int").alias("event_pos"),
        "topic",
        is_critical("event_type").alias("critical"),
        *EVENT_COLUMNS,
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Decode each log record's event and add its `outcome`: stored, rejected or dropped."""
    return wire.decode_messages(records).withColumns(
        {
            "outcome": _classify_record(),
            "event_time": coalesce("event_time", "logged_at"),
        }
    )


def latest_commit() -> Column:
    """Return an aggregate selecting the latest commit, even if an earlier offset was higher."""
    return F.max(struct("committed_at", "next_offset"))


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed `next_offset` for each log partition that has a commit."""
    return commits.groupBy(*LOG_PARTITION_COLUMNS).agg(
        latest_commit()["next_offset"].alias("next_offset")
    )


def _classify_record() -> Column:
    return (
        when(wire.is_empty_message("msg_value"), DROPPED)
        .when(wire.is_valid_event(), STORED)
        .otherwise(REJECTED)
    )
