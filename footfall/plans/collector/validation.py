"""Reports for client developers on validation errors and ignored fields in their requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    first,
    inline,
    struct,
)

from footfall.catalog import job
from footfall.functions import strict_json
from footfall.functions.columns import alias_columns
from footfall.operators.intake import decode_requests, get_rejected_requests
from footfall.operators.wire import WIRE_FIELDS
from footfall.sources.storage import resolve_output_dir
from footfall.sources.tables import read_table, write_table


@job
def strict_validation_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List all validation errors for each collected event, checked before defaults are applied.

    The reject table `strict_rejects` stores each invalid request's raw body with its errors.
    """
    requests = _deduplicate_requests(read_table(spark, data_dir, "collect_requests"))
    rejected = get_rejected_requests(
        requests, decode_requests(requests), require_time=True
    )
    path = f"{resolve_output_dir(spark, out_dir, 'validation')}/strict_rejects"
    return write_table(rejected, path).select("request_id", inline("errors"))


@job
def unknown_wire_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the request fields the collector ignores, with counts and first and last seen times."""
    return find_unknown_fields(read_table(spark, data_dir, "collect_requests"))


def find_unknown_fields(requests: DataFrame) -> DataFrame:
    """Return one row per unknown top-level field in any event object, valid or not."""
    bodies = requests.select("request_id", "received_at", "body").distinct()
    events = coalesce(strict_json.elements("document"), array("document"))
    return (
        strict_json.with_json(bodies, "document", "body")
        .withColumn("event", explode(events))
        .withColumn("field", explode(strict_json.object_keys("event")))
        .filter(~col("field").isin(*WIRE_FIELDS))
        .groupBy("field")
        .agg(
            *alias_columns(
                event_count=count("*"),
                request_count=count_distinct("request_id"),
                first_seen=F.min("received_at"),
                last_seen=F.max("received_at"),
            )
        )
    )


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by `request_id`.

    Unlike with `distinct`, the shuffle is reused to aggregate errors and join them back.
    """
    non_key_struct = struct(
        *(name for name in requests.columns if name != "request_id")
    )
    deduplicated = requests.groupBy("request_id").agg(
        first(non_key_struct).alias("rest")
    )
    return deduplicated.select("request_id", "rest.*")
