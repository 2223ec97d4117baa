"""Detect daily heavy-hitter users with a bounded-size frequent-items sketch."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, count, inline, lit
from pyspark.sql.types import ArrayType

from footfall.arguments import require_fraction
from footfall.catalog import job
from footfall.functions.clock import date_of
from footfall.functions.columns import alias_columns
from footfall.sources.schemas import BIGINT, DATE, TEXT, build_schema
from footfall.sources.storage import resolve_output_dir
from footfall.sources.upsert_table import UpsertTable
from footfall.streaming.runner import (
    DRAIN_TRIGGER,
    TriggerConfig,
    run,
    stream_table,
    make_upsert_handler,
)

_DAILY_SUMMARY_SCHEMA = build_schema(
    processed_date=DATE,
    day_events=BIGINT,
    users=ArrayType(build_schema(item=TEXT, count=BIGINT)),
)

# A frequent-items sketch with n counters has an error of at most 3.5 / n of the row count. Using
# this many counters per unit of 1 / share keeps the error below one eighth of the target share.
_COUNTERS_PER_CANDIDATE = 30


@job
def approx_heavy_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = DRAIN_TRIGGER,
    share: float = 0.01,
) -> DataFrame:
    """Return all users with at least `share` of a day's events, and none below half that share.

    The only streaming state is one frequent-items sketch per day. Its size depends on `share`,
    not on the number of users.
    """
    require_fraction(share=share)
    output_dir = resolve_output_dir(spark, out_dir, "heavy-users")
    summary_table = UpsertTable(
        spark, f"{output_dir}/heavy_users", _DAILY_SUMMARY_SCHEMA, ["processed_date"]
    )
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(_COUNTERS_PER_CANDIDATE / share)
    sketch = call_function(
        "approx_top_k", col("user_id"), lit(top_k), lit(max_items_tracked)
    )
    summaries = (
        stream_table(spark, data_dir, "stored_events", pace)
        .groupBy(date_of("processed_time").alias("processed_date"))
        .agg(*alias_columns(day_events=count("*"), users=sketch))
    )
    run(summaries, make_upsert_handler(summary_table), output_dir, "heavy_users", pace)
    return (
        summary_table.read()
        .select(
            "processed_date",
            inline("users").alias("user_id", "approx_events"),
            "day_events",
        )
        .filter(col("approx_events") >= 0.75 * share * col("day_events"))
    )
