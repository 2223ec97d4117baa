"""Batch evaluation of time-range queries without comparing every range with every event.

A range join costs O(ranges * events). Instead, both boundaries of every range are sorted together
with the events, and a running count gives the number of events before each boundary.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.functions.clock import (
    HOUR,
    time_bucket_index,
    date_of,
    hour_start,
    is_in_dates,
    window_start,
)
from footfall.functions.columns import alias_columns, integer_divide, record
from footfall.operators.bloom import bloom_prefilter
from footfall.operators.joins import (
    lookup_join,
    never_broadcast,
    salted_join,
    repartition_for_fanout,
    union_by_name,
)
from footfall.operators.ordering import SlicedWindow
from footfall.operators.ranking import count_by, sum_counts_by
from footfall.sources.storage import materialise
from footfall.sources.tables import collect_distinct_dates

# On equal timestamps, starts sort before events and ends after them, so both are inclusive.
_START, _EVENT, _END = range(3)

_BLOCKS_PER_STRETCH = 4096

RANGE_COLUMNS = ("start_time", "end_time")
_HOUR_AND_TYPE = ("hour_start", "event_type")


class RangeIndex(NamedTuple):
    """Events with `list_no`, their position within their key (oldest first), and ranges with the
    positions `first_no` and `last_no` of their first and last event."""

    events: DataFrame
    ranges: DataFrame


def build_range_index(
    events: DataFrame, ranges: DataFrame, keys: Sequence[str], time: str
) -> RangeIndex:
    """Find each range's first and last position among the events with the same `keys`.

    Events are ordered by `time`, then `id`. `ranges` must have distinct rows with `start_time` at
    or before `end_time`. A range without events gets a `last_no` of `first_no - 1`.
    """
    timeline = materialise(
        _interleave_events_and_boundaries(events, ranges, keys, time)
    )
    indexed_events = timeline.filter(col("_kind") == _EVENT).select(
        *events.columns, "list_no"
    )
    return RangeIndex(indexed_events, _get_range_positions(timeline))


def count_in_ranges(
    events: DataFrame, ranges: DataFrame, keys: Sequence[str], time: str = "event_time"
) -> DataFrame:
    """Add `event_count` to each range: the number of events in it that have the same `keys`."""
    indexed_ranges = _get_range_positions(
        _interleave_events_and_boundaries(
            events.select(*keys, time, "id"), ranges, keys, time
        )
    )
    count = col("last_no") - col("first_no") + 1
    return indexed_ranges.select(*ranges.columns, count.alias("event_count"))


def join_span_entries(
    spans: DataFrame, entries: DataFrame, keys: Sequence[str], block: int = 1
) -> DataFrame:
    """Join each span to the entries with the same `keys` and `list_no` in `first_no`..`last_no`.

    The join key includes the position's block, which distributes a long list over many tasks, and
    blocks shared by many spans are salted. Long spans shuffle less with a larger `block` size.
    """
    first_block = integer_divide("first_no", block)
    last_block = integer_divide("last_no", block)
    chunk_end = least(col("_stretch") + _BLOCKS_PER_STRETCH - 1, last_block)
    # Split very long spans into chunks and repartition them before exploding into blocks.
    chunks = spans.filter(col("first_no") <= col("last_no")).withColumn(
        "_stretch", explode(sequence(first_block, last_block, lit(_BLOCKS_PER_STRETCH)))
    )
    repartitioned = materialise(repartition_for_fanout(chunks, *chunks.columns))
    span_blocks = repartitioned.withColumn(
        "_block", explode(sequence(col("_stretch"), chunk_end))
    )
    entries_with_block = never_broadcast(
        entries.withColumn("_block", integer_divide("list_no", block))
    )
    return (
        salted_join(span_blocks, entries_with_block, [*keys, "_block"], spans.columns)
        .filter(col("list_no").between(col("first_no"), col("last_no")))
        .drop("_stretch", "_block")
    )


def hourly_counts(events: DataFrame, time: str = "event_time") -> DataFrame:
    """Build the hourly rollup: `event_count` per `hour_start` and `event_type`."""
    return count_by(events, window_start(time, HOUR).alias("hour_start"), "event_type")


def type_counts_in_ranges(
    events: DataFrame, rollup: DataFrame, ranges: DataFrame, time: str = "event_time"
) -> DataFrame:
    """Count the events of each type in each distinct range, mostly from their hourly `rollup`.

    Returns one row per range and type with events: `rollup_count` from the range's full hours,
    `edge_count` from the raw events of its partial hours, and their sum `event_count`.
    The result is partitioned by range, so ranking or joining it by range needs no extra shuffle.
    """
    valid_ranges = (
        ranges.filter(col("start_time") <= col("end_time"))
        .select(*RANGE_COLUMNS)
        .distinct()
    )
    query_ranges = repartition_for_fanout(materialise(valid_ranges), *RANGE_COLUMNS)
    subtotals = union_by_name(
        _count_full_hours(rollup, query_ranges),
        _count_partial_hours(events, rollup, query_ranges, time),
    )
    sums = {name: zeroifnull(F.sum(name)) for name in ("rollup_count", "edge_count")}
    return (
        repartition_for_fanout(subtotals, *RANGE_COLUMNS)
        .groupBy(*RANGE_COLUMNS, "event_type")
        .agg(
            *alias_columns(
                event_count=sums["rollup_count"] + sums["edge_count"], **sums
            )
        )
        .filter(col("event_count") > 0)
    )


def _first_covered_hour() -> Column:
    start = col("start_time")
    return when(hour_start(start) == start, start).otherwise(hour_start(start) + HOUR)


def _count_full_hours(rollup: DataFrame, query_ranges: DataFrame) -> DataFrame:
    """Sum full hours from segment tree cells of 1, 2, 4... hours, at most two of each size."""
    hour_ranges = query_ranges.withColumns(
        {
            "_from": time_bucket_index(_first_covered_hour(), HOUR),
            "_until": time_bucket_index("end_time", HOUR),
        }
    )
    max_hours = hour_ranges.agg(F.max(col("_until") - col("_from"))).first()[0] or 1
    widths = explode(lit([2**level for level in range(max(max_hours, 1).bit_length())]))
    width = col("_width")

    # At each width, only a range's first or last cell can lack its sibling; parents cover the rest.
    low = integer_divide(col("_from") + width - 1, width)
    high = integer_divide("_until", width)
    unpaired_cells = array(when(low % 2 == 1, low), when(high % 2 == 1, high - 1))
    range_cells = (
        hour_ranges.withColumn("_width", widths)
        .filter(low < high)
        .withColumn("_cell", explode(unpaired_cells))
        .dropna(subset="_cell")
    )
    cell = integer_divide(time_bucket_index("hour_start", HOUR), width).alias("_cell")
    cell_counts = sum_counts_by(
        rollup.withColumn("_width", widths), "_width", cell, "event_type"
    )
    # Many ranges share each wide cell, and the join fans them out by the cell's event types.
    matched = lookup_join(
        range_cells, materialise(cell_counts), ["_width", "_cell"], RANGE_COLUMNS
    )
    counts = sum_counts_by(matched, *RANGE_COLUMNS, "event_type")
    return counts.withColumnRenamed("event_count", "rollup_count")


def _count_partial_hours(
    events: DataFrame, rollup: DataFrame, query_ranges: DataFrame, time: str
) -> DataFrame:
    """Return subtotals that sum to the raw event count outside each range's full hours.

    For each boundary and event type, count the events before the boundary within its hour. The
    end boundary adds its count. The start boundary subtracts its count from the hour's total,
    or from the end's count if both fall in the same hour.
    """
    start = col("start_time")
    end = col("end_time")
    is_start = col("_kind") == _START
    boundaries = (
        query_ranges.select(*RANGE_COLUMNS, inline(_boundary_markers(time)))
        .filter(~is_start | (start < _first_covered_hour()))
        .withColumn("hour_start", hour_start(time))
    )
    hour_totals = rollup.select(*_HOUR_AND_TYPE, "event_count")
    boundaries_by_type = lookup_join(
        boundaries, hour_totals, ["hour_start"], RANGE_COLUMNS
    )
    if time == "event_time" and "event_date" in events.columns:
        events = events.filter(
            is_in_dates("event_date", collect_distinct_dates(boundaries, date_of(time)))
        )
    candidate_events = bloom_prefilter(
        events.select(
            "event_type", time, "id", window_start(time, HOUR).alias("hour_start")
        ),
        boundaries.select("hour_start"),
    )
    timeline = union_by_name(
        candidate_events.withColumn("_kind", lit(_EVENT)),
        boundaries_by_type.withColumn("id", xxhash64(*RANGE_COLUMNS)),
    )
    boundary_counts = _with_list_position(timeline, _HOUR_AND_TYPE, time).filter(
        col("_kind") != _EVENT
    )
    start_hour_total = when(start < hour_start(end), col("event_count")).otherwise(0)
    subtotal = when(is_start, start_hour_total - col("list_no")).otherwise(
        col("list_no")
    )
    return boundary_counts.select(
        *RANGE_COLUMNS, "event_type", subtotal.alias("edge_count")
    )


def _boundary_markers(time: str) -> Column:
    """Return start and end markers for the row's range, to be sorted together with the events."""
    return array(
        record(**{time: "start_time"}, _kind=lit(_START)),
        record(**{time: "end_time"}, _kind=lit(_END)),
    )


def _interleave_events_and_boundaries(
    events: DataFrame, ranges: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Union the events with the range boundaries, adding `_kind` and `list_no` to each row."""
    boundaries = ranges.select(
        *keys,
        inline(_boundary_markers(time)),
        xxhash64("*").alias("id"),
        struct("*").alias("_range")
    )
    return _with_list_position(
        union_by_name(events.withColumn("_kind", lit(_EVENT)), boundaries), keys, time
    )


def _get_range_positions(timeline: DataFrame) -> DataFrame:
    """Return each range with the `first_no` and `last_no` derived from its boundary markers."""
    return (
        timeline.filter(col("_kind") != _EVENT)
        .groupBy("_range")
        .agg(*alias_columns(first_no=F.min("list_no") + 1, last_no=F.max("list_no")))
        .select("_range.*", "first_no", "last_no")
    )


def _with_list_position(
    timeline: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Add `list_no`: the running count of events with the same keys, including the current row."""
    is_event = (col("_kind") == _EVENT).cast("int")
    window = SlicedWindow(materialise(timeline), keys, [time, "_kind", "id"])
    return window.running(sums={"list_no": is_event})
