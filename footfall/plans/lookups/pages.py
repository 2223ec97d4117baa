"""Batch lookups for offset-based and cursor-based event pagination."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, zeroifnull

from footfall.catalog import job
from footfall.functions.clock import HOUR, hour_start, window_start
from footfall.functions.columns import alias_columns, integer_divide
from footfall.operators.bloom import bloom_prefilter
from footfall.operators.joins import lookup_join, union_by_name
from footfall.operators.ordering import SlicedWindow
from footfall.operators.ranges import join_span_entries, hourly_counts
from footfall.operators.ranking import EVENT_TIME_ORDER, sum_counts_by
from footfall.plans.browsing.filters import EVENT_VIEW_COLUMNS
from footfall.plans.browsing.pages import DEFAULT_PAGE_SIZE
from footfall.plans.lookups.requests import (
    build_type_filter_key,
    explode_type_filters,
    read_requests,
    row_limit,
)
from footfall.sources.event_table import read_events
from footfall.sources.storage import materialise
from footfall.sources.tables import read_table

MAX_PAGE_SIZE = 100

_LIST_HOUR_KEY = ["type_filter", "hour_start"]


@job
def event_page_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer requests for a page of events, optionally filtered by type, with pagination totals."""
    return lookup_offset_pages(
        read_requests(spark, data_dir, "event_page"), read_events(spark, data_dir)
    )


@job
def cursor_page_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer requests for the page of events after a cursor, optionally filtered by type."""
    requests = read_table(spark, data_dir, "cursor_requests")
    return lookup_cursor_pages(requests, read_events(spark, data_dir))


def lookup_offset_pages(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per request and event, or a single row with `row_pos` 0 for an empty page."""
    offset = zeroifnull("page_no") * _resolve_page_size()
    page_requests = requests.select(
        "request_id",
        build_type_filter_key(),
        *alias_columns(size=_resolve_page_size(), skipped=offset),
    )
    return _fetch_pages(
        page_requests.filter("size >= 1 AND skipped >= 0"),
        _count_by_list_hour(events),
        events,
    )


def lookup_cursor_pages(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per request and event older than its cursor, up to the page size.

    The cursor need not match a stored event. A request without a cursor gets the first page.
    A partially null cursor or a size below 1 returns no rows.
    """
    rollup = _count_by_list_hour(events)
    page_requests = requests.select(
        "request_id",
        build_type_filter_key(),
        *alias_columns(
            size=_resolve_page_size(), event_time="after_time", id="after_id"
        ),
    ).filter("size >= 1")
    first_page_requests = page_requests.filter(
        "event_time IS NULL AND id IS NULL"
    ).withColumn("skipped", lit(0))
    cursor_requests = _with_cursor_offsets(
        page_requests.dropna(subset=list(EVENT_TIME_ORDER)), rollup, events
    )
    pages = _fetch_pages(
        materialise(union_by_name(cursor_requests, first_page_requests)), rollup, events
    )
    return pages.filter("row_pos > 0").drop("total_elements", "total_pages")


def _resolve_page_size() -> Column:
    return row_limit(DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE)


def _count_by_list_hour(events: DataFrame) -> DataFrame:
    return materialise(
        sum_counts_by(explode_type_filters(hourly_counts(events)), *_LIST_HOUR_KEY)
    )


def _with_cursor_offsets(
    cursors: DataFrame, rollup: DataFrame, events: DataFrame
) -> DataFrame:
    """Count the events at or newer than each cursor, using `rollup` for hours with no cursor."""
    hour = hour_start("event_time").alias("hour_start")
    cursor_hours = materialise(cursors.select("type_filter", hour).distinct())
    candidate_events = bloom_prefilter(
        explode_type_filters(events.select("event_type", *EVENT_TIME_ORDER, hour)),
        cursor_hours,
    )
    cursor_hour_events = lookup_join(
        materialise(candidate_events), cursor_hours, _LIST_HOUR_KEY, ["id"], "left_semi"
    )
    full_hour_counts = rollup.join(cursor_hours, _LIST_HOUR_KEY, "left_anti")
    sweep_points = union_by_name(
        cursor_hour_events.withColumn("event_count", lit(1)),
        full_hour_counts.withColumnRenamed("hour_start", "event_time"),
        cursors,
    ).select(*cursors.columns, "event_count")
    # A cursor row has a null count, so it sorts after the event it points to.
    sort_columns = [*EVENT_TIME_ORDER, "event_count", "request_id"]
    descending_window = SlicedWindow(
        materialise(sweep_points), ["type_filter"], sort_columns, descending=True
    )
    running_totals = descending_window.running(sums={"skipped": "event_count"})
    return running_totals.dropna(subset="request_id").drop("event_count")


def _fetch_pages(
    page_requests: DataFrame, rollup: DataFrame, events: DataFrame
) -> DataFrame:
    """Fetch up to `size` events from each request's list, starting at offset `skipped`.

    The hourly rollup identifies the hours that overlap a page, so only their events are sorted.
    """
    page_bounds = materialise(_compute_page_bounds(page_requests, rollup))
    overlapping_hours = materialise(_find_overlapping_hours(rollup, page_bounds))
    events_with_hour = events.select(
        "id", *EVENT_VIEW_COLUMNS, window_start("event_time", HOUR).alias("hour_start")
    )
    candidate_events = explode_type_filters(
        bloom_prefilter(events_with_hour, overlapping_hours.select("hour_start"))
    )
    matched_events = materialise(
        lookup_join(candidate_events, overlapping_hours, _LIST_HOUR_KEY, ["id"])
    )
    entries = (
        SlicedWindow(matched_events, _LIST_HOUR_KEY, EVENT_TIME_ORDER, descending=True)
        .numbered("place_in_hour")
        .withColumn("list_no", col("newer_events") + col("place_in_hour"))
    )
    page_rows = join_span_entries(page_bounds, entries, ["type_filter"]).withColumn(
        "row_pos", col("list_no") - col("first_no") + 1
    )
    empty_pages = page_bounds.filter(col("first_no") > col("last_no")).withColumn(
        "row_pos", lit(0)
    )
    return union_by_name(page_rows, empty_pages).select(
        "request_id",
        col("row_pos").cast("int"),
        "total_elements",
        "total_pages",
        "id",
        *EVENT_VIEW_COLUMNS,
    )


def _compute_page_bounds(page_requests: DataFrame, rollup: DataFrame) -> DataFrame:
    """Compute each page's first and last position in its list, and the pagination totals."""
    size = col("size")
    offset = col("skipped")
    total = zeroifnull("event_count")
    list_totals = sum_counts_by(rollup, "type_filter")
    return lookup_join(
        page_requests, list_totals, ["type_filter"], ["request_id"], "left"
    ).select(
        "request_id",
        "type_filter",
        *alias_columns(
            first_no=offset + 1,
            last_no=least(offset + size, total),
            total_elements=total,
            total_pages=integer_divide(total + size - 1, size),
        ),
    )


def _find_overlapping_hours(rollup: DataFrame, page_bounds: DataFrame) -> DataFrame:
    """Find each list's hours that overlap a page, with the number of `newer_events` in the list.

    A page overlaps an hour if it starts by the hour's last position and ends at or after its first.
    """
    descending_window = Window.partitionBy("type_filter").orderBy(desc("hour_start"))
    running_total = F.sum("event_count").over(descending_window)
    hour_ends = rollup.select(
        *_LIST_HOUR_KEY,
        *alias_columns(
            place=running_total, newer_events=running_total - col("event_count")
        ),
    )
    page_starts = page_bounds.select(
        "type_filter", *alias_columns(place="first_no"), "last_no"
    ).distinct()
    sweep_points = materialise(union_by_name(hour_ends, page_starts))
    running_maxima = SlicedWindow(
        sweep_points, ["type_filter"], ["place", "hour_start"]
    ).running(maxima={"reach": "last_no"})
    return running_maxima.filter(col("reach") > col("newer_events")).select(
        *_LIST_HOUR_KEY, "newer_events"
    )
