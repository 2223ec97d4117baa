"""Per-user recent event lists: newest write first, with a maximum length and a list-level TTL."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lag, row_number, struct, to_json

from footfall.functions.clock import moment
from footfall.functions.columns import MICROSECOND_JSON_OPTIONS
from footfall.operators.ranking import PROCESSED_TIME_ORDER

MAX_LIST_LENGTH = 100
LIST_TTL = timedelta(hours=24)


def serialize_entry(columns: Sequence[str]) -> Column:
    """Serialize the given event columns as a JSON list entry."""
    return to_json(struct(*columns), MICROSECOND_JSON_OPTIONS)


def get_unexpired_entries(writes: DataFrame, now: datetime) -> DataFrame:
    """Return the entries of lists that have not expired at `now`, given each user's latest writes.

    Each entry includes its position (`list_pos`) and its list's expiry time (`expires_at`).
    """
    expires_at = F.max("processed_time").over(Window.partitionBy("user_id")) + LIST_TTL
    entries = get_writes_since_expiry(writes, "user_id").withColumn(
        "expires_at", expires_at
    )
    return entries.filter(col("expires_at") >= moment(now))


def get_writes_since_expiry(writes: DataFrame, key: str) -> DataFrame:
    """Return the writes made since each list last expired, with `list_pos` 1 for the newest.

    `writes` must have at most `MAX_LIST_LENGTH` rows per `key`. A list expires whenever the gap
    between consecutive writes exceeds `LIST_TTL`.
    """
    newest_first = Window.partitionBy(key).orderBy(*map(desc, PROCESSED_TIME_ORDER))
    write_time = col("processed_time")
    gap = coalesce(lag(write_time).over(newest_first), write_time) - write_time
    return (
        writes.withColumns({"_pause": gap, "list_pos": row_number().over(newest_first)})
        .withColumn("_pause", F.max("_pause").over(newest_first))
        .filter(col("_pause") <= LIST_TTL)
        .drop("_pause")
    )
