"""Table-backed streaming state for jobs that would otherwise keep all history in the state store.

A watermark bounds state by dropping late data. These jobs must not drop any rows, so they store
their state in time-sorted tables, and each batch reads only the time ranges it affects.
"""

from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from footfall.functions.clock import (
    HOUR,
    MICROSECOND,
    time_bucket_index,
    date_of,
    is_in_dates,
    moment,
    window_start,
)
from footfall.functions.columns import (
    ColumnOrName,
    any_of,
    alias_columns,
    integer_divide,
)
from footfall.operators.bloom import bloom_prefilter
from footfall.operators.runs import SessionizationRule
from footfall.sources.append_table import AppendTable
from footfall.sources.schemas import BIGINT, build_schema
from footfall.sources.storage import materialise
from footfall.sources.tables import SMALL_PAGES, collect_distinct_dates
from footfall.sources.upsert_table import KeyFilter, UpsertTable

# Maximum number of time ranges that one batch looks up in a table.
_MAX_TIME_RANGES = 32

# Loads spanning more hours, such as the initial load, go to the `_ANY_HOUR` partition instead.
_MAX_HOURS_PER_LOAD = 24
_ANY_HOUR = -1
_MICROS_PER_HOUR = HOUR // MICROSECOND


class DeduplicationLedger:
    """Deduplicates rows across batches, no matter how late a duplicate arrives.

    The deduplication key is the `identity` columns plus the non-null `time` column. The ledger is
    append-only, and each batch reads only the partitions that can contain its hours.
    """

    def __init__(self, spark: SparkSession, path: str, identity: StructType, time: str):
        self._time = time
        self._key = {
            "_time": to_epoch_micros(time),
            "_identity": struct(*identity.names),
        }
        schema = build_schema(_time=BIGINT, _identity=identity, hour=BIGINT)
        self._table = AppendTable(spark, path, schema, "hour", options=SMALL_PAGES)

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct rows that no earlier batch has recorded."""
        rows = batch.distinct()
        if batch_id == 0:
            return rows
        keys = batch.select(*alias_columns(**self._key))
        hourly_ranges = _collect_hourly_ranges(batch, self._time)
        partitions = [
            _ANY_HOUR,
            *(start // _MICROS_PER_HOUR for start, _ in hourly_ranges),
        ]
        time_filter = any_of(
            col("_time").between(*time_range)
            for time_range in _merge_time_ranges(hourly_ranges)
        )
        seen_keys = bloom_prefilter(
            self._table.read_before(batch_id, partitions).filter(time_filter), keys
        )
        new_rows = rows.withColumns(self._key).join(
            seen_keys, keys.columns, "left_anti"
        )
        return new_rows.select(*batch.columns)

    def record(self, rows: DataFrame, batch_id: int) -> None:
        """Mark the rows as seen. Call this last, after all derived output has been written."""
        keys = rows.select(*alias_columns(**self._key)).withColumn(
            "hour", integer_divide("_time", _MICROS_PER_HOUR)
        )
        if len(_collect_hourly_ranges(rows, self._time)) > _MAX_HOURS_PER_LOAD:
            keys = keys.repartitionByRange("_time").withColumn("hour", lit(_ANY_HOUR))
        self._table.append(batch_id, keys.sortWithinPartitions("hour", "_time"))


class RunTable:
    """Sessions defined by a `SessionizationRule`, updated incrementally as rows arrive in any order.

    Sessions are sorted by end time, so a batch skips those that timed out before its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: SessionizationRule,
        schema: StructType,
    ):
        self._rule = rule
        self._bounds = {
            "_last": to_epoch_micros("ended_at"),
            "_first": to_epoch_micros("started_at"),
        }
        table_schema = build_schema(build_schema(_last=BIGINT, _first=BIGINT), schema)
        self._table = UpsertTable(
            spark, path, table_schema, [*self._bounds, *rule.keys]
        )

    def read(self) -> DataFrame:
        """Return all sessions, including those that a later row may still extend."""
        return self._table.read().drop(*self._bounds)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Sessionize new rows, extending or merging any stored sessions within the session gap."""
        gap_micros = self._rule.pause // MICROSECOND
        time_ranges = (
            _merge_time_ranges(_collect_hourly_ranges(rows, self._rule.time))
            if batch_id
            else []
        )
        time_filter = any_of(
            (col("_last") > start - gap_micros) & (col("_first") < end + gap_micros)
            for start, end in time_ranges
        )
        stored = self._table.before(
            batch_id,
            time_filter,
            build_approximate_key_filter(rows.select(*self._rule.keys)),
        )
        stored = materialise(stored) if time_ranges else stored
        merged = self._rule.merge(
            self._rule.pieces(rows).unionByName(stored.drop(*self._bounds))
        )
        self._table.swap(batch_id, stored, merged.withColumns(self._bounds))


def to_epoch_micros(time: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds, since Parquet statistics don't prune on TIMESTAMP_NTZ."""
    return time_bucket_index(time, MICROSECOND)


def from_epoch_micros(micros_col: str) -> Column:
    """Convert the output of `to_epoch_micros` back to a timestamp."""
    return moment(datetime.min) + lit(MICROSECOND) * col(micros_col)


def build_approximate_key_filter(keys: DataFrame) -> KeyFilter:
    """Build a Bloom prefilter on `keys`. It allows false positives but has no shuffle to skew."""
    return lambda stored: bloom_prefilter(stored, keys)


def near_days(
    rows: DataFrame, time: str, batch_id: int, first: int, last: int
) -> Column:
    """Return a predicate matching rows whose `day` is `first` to `last` days after any batch date."""
    batch_dates = collect_distinct_dates(rows, date_of(time)) if batch_id else []
    ordinals = {
        day.toordinal() + offset
        for day in batch_dates
        for offset in range(first, last + 1)
    }
    valid_ordinals = range(date.min.toordinal(), date.max.toordinal() + 1)
    return is_in_dates(
        "day",
        (
            date.fromordinal(ordinal)
            for ordinal in sorted(ordinals)
            if ordinal in valid_ordinals
        ),
    )


def increment_counters(
    table: UpsertTable, stored: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Add `deltas` to the `stored` counters and return the new totals for the keys in `deltas`."""
    stored = stored.join(deltas.select(*table.keys), table.keys, "left_semi")
    totals = (
        F.sum(name).alias(name) for name in table.schema.names if name not in table.keys
    )
    return deltas.unionByName(stored).groupBy(*table.keys).agg(*totals)


def _collect_hourly_ranges(rows: DataFrame, time: str) -> list[tuple[int, int]]:
    """Collect the min and max epoch micros per hour. The result is bounded by the number of hours."""
    bounds = rows.groupBy(window_start(time, HOUR)).agg(
        to_epoch_micros(F.min(time)), to_epoch_micros(F.max(time))
    )
    return sorted((start, end) for _, start, end in bounds.collect())


def _merge_time_ranges(hourly_ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most `_MAX_TIME_RANGES` ranges, splitting at the largest gaps."""
    if not hourly_ranges:
        return []
    gaps = [(earlier[1], later[0]) for earlier, later in pairwise(hourly_ranges)]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_TIME_RANGES - 1]
    )
    starts = [hourly_ranges[0][0], *(gap_end for _, gap_end in largest_gaps)]
    ends = [*(gap_start for gap_start, _ in largest_gaps), hourly_ranges[-1][1]]
    return list(zip(starts, ends))
