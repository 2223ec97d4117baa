"""Helpers for reading query service requests and matching them to event lists."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, explode, least, lit

from footfall.sources.tables import read_table

_ANY_TYPE = "*"


def read_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the query requests of the given kind."""
    return read_table(spark, data_dir, "query_requests").filter(col("kind") == kind)


def row_limit(default: int, max_limit: int | None = None) -> Column:
    """Return the request's row limit, or `default` if it is null, capped at `max_limit`."""
    limit = coalesce("row_limit", lit(default)).cast("bigint")
    return limit if max_limit is None else least(limit, lit(max_limit))


def build_type_filter_key() -> Column:
    """Build the `type_filter` join key from the event type, or use the wildcard if it is null.

    Type keys are prefixed to avoid colliding with the wildcard, as any string can be a type name.
    """
    return coalesce(concat(lit("="), "event_type"), lit(_ANY_TYPE)).alias("type_filter")


def explode_type_filters(events: DataFrame) -> DataFrame:
    """Emit each event twice: with the wildcard `type_filter` and with its own type's key."""
    return events.withColumn(
        "type_filter", explode(array(lit(_ANY_TYPE), build_type_filter_key()))
    )
