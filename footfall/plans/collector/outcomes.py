"""Derive the response status of each collector request."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    posexplode_outer,
    try_variant_get,
    when,
)

from footfall.catalog import job
from footfall.functions import strict_json
from footfall.functions.columns import alias_columns
from footfall.functions.routing import is_critical
from footfall.operators import wire
from footfall.operators.joins import never_broadcast
from footfall.sources.tables import read_table

CONFIRMATION_TIMEOUT = timedelta(seconds=5)


@job
def batch_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Say for each call to /collect/batch whether it was ACCEPTED, PARTIAL or UNREADABLE."""
    return compute_batch_outcomes(
        read_table(spark, data_dir, "collect_requests"),
        read_table(spark, data_dir, "send_receipts"),
    )


@job
def single_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collector's response status for each single-event request."""
    return compute_single_outcomes(
        read_table(spark, data_dir, "collect_requests"),
        read_table(spark, data_dir, "send_receipts"),
    )


def compute_single_outcomes(
    requests: DataFrame, receipts: DataFrame, timeout: timedelta = CONFIRMATION_TIMEOUT
) -> DataFrame:
    """Compute the `status` of each single-event request.

    A valid critical event at /collect is synchronous: it is CONFIRMED if the broker confirmed an
    attempt within `timeout`, and DELIVERY_FAILED otherwise. All other requests are UNREADABLE,
    INVALID or ACCEPTED.
    """
    single_requests = requests.filter(col("endpoint").isin("/collect", "/api/events"))
    requires_confirmation = (col("endpoint") == "/collect") & is_critical("event_type")
    immediate_status = (
        when(~col("well_formed"), "UNREADABLE")
        .when(~wire.is_valid_event(), "INVALID")
        .when(~requires_confirmation, "ACCEPTED")
    )
    parsed_type = when(col("well_formed"), col("event_type"))
    classified = wire.decode_messages(single_requests, "body").select(
        "request_id",
        "endpoint",
        *alias_columns(event_type=parsed_type, at_once=immediate_status)
    )
    confirmations = (
        receipts.filter((col("event_pos") == 0) & _is_confirmed_within(timeout))
        .groupBy("request_id")
        .agg(F.min("finished_at").alias("earliest"))
    )
    delivery_status = when(isnull("earliest"), "DELIVERY_FAILED").otherwise("CONFIRMED")
    outcome_columns = alias_columns(
        status=coalesce("at_once", delivery_status),
        confirmed_at=when(isnull("at_once"), col("earliest")),
    )
    joined = classified.distinct().join(
        never_broadcast(confirmations), "request_id", "left"
    )
    return joined.select("request_id", "endpoint", "event_type", *outcome_columns)


def compute_batch_outcomes(
    requests: DataFrame, receipts: DataFrame, timeout: timedelta = CONFIRMATION_TIMEOUT
) -> DataFrame:
    """Compute each batch's `status` and its total, successful and critical event counts.

    A critical event succeeds if the broker confirmed an attempt within `timeout`. Other events
    are fire-and-forget: any send attempt counts as a success.
    """
    batches = requests.filter(col("endpoint") == "/collect/batch").select(
        "request_id", "body"
    )
    elements = (
        strict_json.with_json(batches.distinct(), "document", "body")
        .withColumn("elements", strict_json.elements("document"))
        .select(
            "request_id",
            col("elements").isNotNull().alias("readable"),
            posexplode_outer("elements").alias("event_pos", "element"),
        )
        .withColumn(
            "critical", is_critical(try_variant_get("element", "$.eventType", "string"))
        )
    )
    is_confirmed = _is_confirmed_within(timeout)
    send_results = receipts.groupBy("request_id", "event_pos").agg(
        bool_or(is_confirmed).alias("confirmed")
    )
    succeeded = when(col("critical"), col("confirmed")).otherwise(
        isnotnull("confirmed")
    )
    counts = (
        elements.join(
            never_broadcast(send_results), ["request_id", "event_pos"], "left"
        )
        .groupBy("request_id", "readable")
        .agg(
            *alias_columns(
                total_events=count("event_pos"),
                ok_events=count_if(succeeded),
                critical_events=count_if("critical"),
            )
        )
    )
    status = (
        when(~col("readable"), "UNREADABLE")
        .when(col("ok_events") == col("total_events"), "ACCEPTED")
        .otherwise("PARTIAL")
    )
    return counts.withColumn("status", status).drop("readable")


def _is_confirmed_within(timeout: timedelta) -> Column:
    return col("error_text").isNull() & (col("finished_at") <= col("sent_at") + timeout)
