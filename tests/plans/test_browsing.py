"""Tests for ad hoc queries on the event table."""

import pytest

from footfall.plans.browsing.filters import EventFilter
from footfall.plans.browsing.latest import (
    event_history,
    last_handled_events,
    latest_events_per_user,
)
from footfall.plans.browsing.pages import (
    event_page,
    events_after_cursor,
    page,
    get_page_after,
)
from footfall.plans.hot_data.heat_maps import user_heat_maps
from footfall.plans.statistics.event_types import top_event_types, total_events
from footfall.sources.event_table import read_events
from tests.support.awkward import DST_GAP_START, awkward_tables
from tests.support.rows import at, event, get_physical_plan, values, write_tables

NEWEST_FIRST = sorted(
    awkward_tables()["stored_events"],
    key=lambda row: (row["event_time"], row["id"]),
    reverse=True,
)
IDS = [row["id"] for row in NEWEST_FIRST]


def collect_ids(df):
    return [id_ for _, id_ in values(df, "row_pos", "id")]


@pytest.mark.parametrize(
    ("only", "holds"),
    [
        (EventFilter(user_id="guest"), lambda row: row["user_id"] == "guest"),
        (
            EventFilter(user_id="", event_type="*"),
            lambda row: (row["user_id"], row["event_type"]) == ("", "*"),
        ),
        (EventFilter(user_prefix="%"), lambda row: row["user_id"].startswith("%")),
        (EventFilter(has_payload=True), lambda row: row["event_data"] is not None),
        (
            EventFilter(start=DST_GAP_START, end=DST_GAP_START),
            lambda row: row["event_time"] == DST_GAP_START,
        ),
        (
            EventFilter(end=DST_GAP_START),
            lambda row: row["event_time"] <= DST_GAP_START,
        ),
    ],
)
def test_filters_select_and_count_matching_events(spark, awkward_dir, only, holds):
    expected = [row["id"] for row in NEWEST_FIRST if holds(row)]
    assert [
        row.id for row in event_history(spark, awkward_dir, only).collect()
    ] == expected
    assert values(total_events(spark, awkward_dir, only)) == [(len(expected),)]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, usual_dir):
    plan = get_physical_plan(
        top_event_types(spark, usual_dir, only=EventFilter(user_id="ann"))
    )
    assert "EqualTo(user_id,ann)" in plan
    assert "ReadSchema: struct<user_id:string,event_type:string>" in plan


@pytest.mark.parametrize("page_no", [0, 9, 10, len(IDS) // 100])
def test_pagination_order_is_consistent_at_small_and_large_offsets(
    spark, awkward_dir, page_no
):
    assert (
        collect_ids(event_page(spark, awkward_dir, page_no, size=100))
        == IDS[page_no * 100 :][:100]
    )


def test_page_honors_size_and_returns_totals_when_out_of_range(spark, awkward_dir):
    assert collect_ids(event_page(spark, awkward_dir, size=5000)) == IDS
    out_of_range_df = event_page(spark, awkward_dir, page_no=1, size=5000)
    assert values(out_of_range_df) == [(0, len(IDS), 1, *[None] * 8)]


def test_cursor_pagination_returns_all_events(spark, awkward_dir):
    seen_ids, cursor = [], ()
    while rows := sorted(
        events_after_cursor(spark, awkward_dir, *cursor, size=700).collect()
    ):
        seen_ids += [row.id for row in rows]
        cursor = rows[-1].event_time, rows[-1].id
    assert seen_ids == IDS


def test_cursor_pagination_breaks_timestamp_ties_by_id(spark, awkward_dir):
    first_tie_index = next(
        index
        for index, row in enumerate(NEWEST_FIRST)
        if row["event_time"] == DST_GAP_START
    )
    next_page_df = get_page_after(
        read_events(spark, awkward_dir), DST_GAP_START, IDS[first_tie_index + 1], 100
    )
    assert collect_ids(next_page_df) == IDS[first_tie_index + 2 :][:100]


@pytest.mark.parametrize(("page_no", "size"), [(-1, 20), (0, 0)])
def test_invalid_page_number_or_size_is_rejected(spark, awkward_dir, page_no, size):
    with pytest.raises(ValueError):
        page(read_events(spark, awkward_dir), page_no, size)


def test_latest_events_per_user_honors_limit(spark, tmp_path):
    data_dir = write_tables(tmp_path, stored_events=[event() for _ in range(1002)])
    assert latest_events_per_user(spark, data_dir, limit=1001).count() == 1001


def test_user_prefix_filter_selects_synthetic_traffic(spark, tmp_path):
    rows = [
        event(f"probe-{n}", id=n, processed_time=at(seconds=-n)) for n in range(1, 6)
    ]
    data_dir = write_tables(tmp_path, stored_events=[*rows, event("Probe-0")])
    assert collect_ids(
        last_handled_events(spark, data_dir, 3, EventFilter(user_prefix="probe-"))
    ) == [1, 2, 3]


def test_filtering_by_unknown_user_returns_empty_heat_map(spark, tmp_path):
    data_dir = write_tables(tmp_path, stored_events=[event()])
    for user_id, expected in [
        ("ann", ("PAGE_VIEW", 1, 1, 1, 11.0)),
        ("bob", ("", 0, 0, 0, 0.0)),
    ]:
        heat_map_df = user_heat_maps(spark, data_dir, only=EventFilter(user_id=user_id))
        assert values(heat_map_df) == [(user_id, *expected, "LOW")]
