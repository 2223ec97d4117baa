"""Event pagination, newest first. Ties are broken by higher id to keep pages stable."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall.arguments import ArgumentError, require_positive
from footfall.catalog import job
from footfall.functions.clock import moment
from footfall.functions.columns import alias_columns, integer_divide
from footfall.operators.ordering import SlicedWindow
from footfall.operators.ranking import EVENT_TIME_ORDER, top_n
from footfall.plans.browsing.filters import ALL_EVENTS, EVENT_VIEW_COLUMNS, EventFilter
from footfall.sources.event_table import filter_by_event_time, read_events
from footfall.sources.storage import materialise, resolve_output_dir
from footfall.sources.tables import write_table

DEFAULT_PAGE_SIZE = 20

# Pages ending within this many rows use a top-N query; deeper pages require numbering all rows.
_SHALLOW_PAGINATION_ROWS = 1000


@job
def event_page(
    spark: SparkSession,
    data_dir: str,
    page_no: int = 0,
    size: int = DEFAULT_PAGE_SIZE,
    only: EventFilter = ALL_EVENTS,
) -> DataFrame:
    """Return one page of the matching events, with total event and page counts."""
    return page(
        only.apply(read_events(spark, data_dir)).select("id", *EVENT_VIEW_COLUMNS),
        page_no,
        size,
    )


@job
def events_after_cursor(
    spark: SparkSession,
    data_dir: str,
    last_time: datetime | None = None,
    last_id: int | None = None,
    size: int = DEFAULT_PAGE_SIZE,
    only: EventFilter = ALL_EVENTS,
) -> DataFrame:
    """Return the page after a cursor using keyset pagination, whose cost does not grow with depth.

    Returns the first page if no cursor is given.
    """
    return get_page_after(
        only.apply(read_events(spark, data_dir)), last_time, last_id, size
    )


@job
def paged_event_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Export every event with its page number and row position, overall and within its type.

    Each file of `paged_events` holds a sorted range of pages, so a filter on `page_no`
    reads only the row groups of those pages.
    """
    paged = paginate(read_events(spark, data_dir), size)
    path = f"{resolve_output_dir(spark, out_dir, 'export')}/paged_events"
    return write_table(paged, path, sort_by=["page_no", "row_pos"])


def page(events: DataFrame, page_no: int, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Return page `page_no` (0-based) with `row_pos` and the total event and page counts.

    An empty page is returned as a single row with the totals and `row_pos` 0.
    """
    require_positive(size=size)
    if page_no < 0:
        raise ArgumentError(
            f"Pages are numbered from 0, so there is no page {page_no}."
        )
    offset, total = page_no * size, events.count()
    totals = alias_columns(
        total_elements=lit(total).cast("bigint"),
        total_pages=lit(math.ceil(total / size)).cast("bigint"),
    )
    if offset >= total:
        nulls = (
            lit(None).cast(field.dataType).alias(field.name) for field in events.schema
        )
        return events.sparkSession.range(1).select(
            lit(0).alias("row_pos"), *totals, *nulls
        )
    if offset + size <= _SHALLOW_PAGINATION_ROWS:
        numbered = top_n(events, EVENT_TIME_ORDER, offset + size, "list_no")
    else:
        numbered = SlicedWindow(events, [], EVENT_TIME_ORDER, descending=True).numbered(
            "list_no"
        )
    page_events = numbered.filter(col("list_no").between(offset + 1, offset + size))
    row_pos = (col("list_no") - offset).cast("int").alias("row_pos")
    return page_events.select(row_pos, *totals, *events.columns)


def get_page_after(
    events: DataFrame,
    last_time: datetime | None,
    last_id: int | None,
    size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return the page after the cursor, or the page starting at `last_time` if no id is given."""
    if last_time is None and last_id is not None:
        raise ArgumentError("A cursor with last_id needs last_time too.")
    remaining = filter_by_event_time(events, None, last_time).select(
        "id", *EVENT_VIEW_COLUMNS
    )
    if last_id is not None:
        remaining = remaining.filter(
            (col("event_time") < moment(last_time)) | (col("id") < last_id)
        )
    return top_n(remaining, EVENT_TIME_ORDER, size, "row_pos")


def paginate(events: DataFrame, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Assign each event a page number and row position, overall and within its event type."""
    require_positive(size=size)

    def to_page_no(row_number_column: str) -> Column:
        return integer_divide(col(row_number_column) - 1, size)

    def to_row_pos(row_number_column: str) -> Column:
        return ((col(row_number_column) - 1) % size + 1).cast("int")

    projected = events.select("id", "user_id", "event_type", "event_time")
    by_type = SlicedWindow(
        projected, ["event_type"], EVENT_TIME_ORDER, descending=True
    ).numbered("type_no")
    global_window = SlicedWindow(
        materialise(by_type), [], EVENT_TIME_ORDER, descending=True
    )
    pagination_columns = alias_columns(
        page_no=to_page_no("list_no"),
        row_pos=to_row_pos("list_no"),
        type_page_no=to_page_no("type_no"),
        type_row_pos=to_row_pos("type_no"),
    )
    return global_window.numbered("list_no").select(
        "id", *pagination_columns, "user_id", "event_type", "event_time"
    )
