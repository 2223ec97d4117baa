"""Examples for the bulk lookup jobs."""

from datetime import datetime

from tests.examples import ONE_MICROSECOND, Example
from tests.support.rows import NOON, at, event, make_query_request

# Two of ann's events tie at noon, and two fall one microsecond outside the 12:00-13:00 range.
EVENTS = [
    event("ann", "A", NOON - ONE_MICROSECOND, id=9),
    event("ann", "A", NOON, id=1),
    event("ann", "B", NOON, id=2),
    event("ann", "A", at(hours=1), id=3),
    event("ann", "B", at(hours=1) + ONE_MICROSECOND, id=4),
    event("Ann", "a", at(minutes=30), id=5),
]
HOUR = {"start_time": NOON, "end_time": at(hours=1)}
ZERO_LENGTH_RANGE = {"start_time": NOON, "end_time": NOON}
REVERSED_RANGE = {"start_time": at(hours=1), "end_time": NOON}

# The first two writes are exactly one day apart; the gap before the third is a microsecond longer.
WRITES = [
    event("ann", "A", at(days=-1), id=1),
    event("ann", "B", NOON, id=2),
    event("ann", "A", at(days=1) + ONE_MICROSECOND, id=3),
    *(event("bob", "AB"[event_id >= 160], id=event_id) for event_id in range(100, 205)),
]


def make_lookup_tables(query_type, events, *request_params):
    """Build input tables with the events and one request per parameter set, with IDs from 1."""
    requests = [
        make_query_request(request_id, query_type, **params)
        for request_id, params in enumerate(request_params, start=1)
    ]
    return {
        "stored_events": events,
        "query_requests": [*requests, make_query_request(0, "other")],
    }


def make_ranked_rows(request_id, *results):
    """Build one request's expected rows, prefixing each result with the request ID and its rank."""
    rows = (result if isinstance(result, tuple) else (result,) for result in results)
    return [(request_id, rank, *row) for rank, row in enumerate(rows, start=1)]


EXAMPLES = {
    "user_event_lookups": Example(
        make_lookup_tables(
            "user_events",
            EVENTS + [event("bob", id=event_id) for event_id in range(1000, 2001)],
            dict(user_id="ann"),
            dict(user_id="ann", event_type="A", row_limit=2),
            dict(user_id="ann", row_limit=0),
            dict(user_id=None),
            dict(user_id="bob"),
            dict(user_id="bob", row_limit=1001),
        ),
        make_ranked_rows(1, 4, 3, 2, 1, 9)
        + make_ranked_rows(2, 3, 1)
        + make_ranked_rows(5, *range(2000, 1900, -1))
        + make_ranked_rows(6, *range(2000, 1000, -1)),
        "request_id row_pos id",
    ),
    "user_range_event_lookups": Example(
        make_lookup_tables(
            "user_range_events",
            EVENTS,
            dict(user_id="ann", row_limit=1, **HOUR),
            dict(user_id="ann", event_type="A", **ZERO_LENGTH_RANGE),
            dict(user_id="ann", **REVERSED_RANGE),
            dict(user_id="ann", start_time=NOON),
        ),
        make_ranked_rows(1, 3, 2, 1) + make_ranked_rows(2, 1),
        "request_id row_pos id",
    ),
    "user_range_count_lookups": Example(
        make_lookup_tables(
            "user_range_count",
            EVENTS,
            dict(user_id="ann", event_type="B", **HOUR),
            dict(user_id="ann", **ZERO_LENGTH_RANGE),
            dict(user_id="ann", **REVERSED_RANGE),
            dict(user_id="ann", end_time=NOON),
            dict(user_id="nobody", **HOUR),
            HOUR,
        ),
        [(1, "ann", 3), (2, "ann", 2), (3, "ann", 0), (4, "ann", 0)]
        + [(5, "nobody", 0), (6, None, 0)],
    ),
    "event_page_lookups": Example(
        make_lookup_tables(
            "event_page",
            EVENTS
            + [
                event("bob", "C", at(days=-1), id=event_id)
                for event_id in range(100, 201)
            ],
            dict(row_limit=2, page_no=1),
            dict(event_type="A"),
            dict(event_type="A", row_limit=3, page_no=1),
            dict(event_type="unknown"),
            dict(event_type="C", row_limit=500, page_no=1),
            dict(page_no=-1),
            dict(row_limit=0),
        ),
        make_ranked_rows(1, (107, 54, 5), (107, 54, 2))
        + make_ranked_rows(2, (3, 1, 3), (3, 1, 1), (3, 1, 9))
        + [(3, 0, 3, 1, None), (4, 0, 0, 0, None), (5, 1, 101, 2, 100)],
        "request_id row_pos total_elements total_pages id",
    ),
    "cursor_page_lookups": Example(
        {
            "stored_events": EVENTS,
            "cursor_requests": [
                dict(request_id=1, row_limit=2),
                dict(request_id=2, after_time=NOON, after_id=2),
                dict(
                    request_id=3, after_time=at(minutes=30), after_id=5, event_type="B"
                ),
                dict(request_id=4, after_time=NOON - ONE_MICROSECOND, after_id=9),
                dict(request_id=5, after_time=NOON),
            ],
        },
        make_ranked_rows(1, 4, 3) + make_ranked_rows(2, 1, 9) + make_ranked_rows(3, 2),
        "request_id row_pos id",
    ),
    "user_prefix_lookups": Example(
        make_lookup_tables(
            "user_prefix",
            EVENTS,
            *(dict(user_id=prefix) for prefix in ["an", "", "A", "a_", None]),
        ),
        make_ranked_rows(1, (5, 4), (5, 3), (5, 2))
        + make_ranked_rows(2, (6, 4), (6, 3), (6, 5))
        + make_ranked_rows(3, (1, 5)),
        "request_id row_pos matched_events id",
    ),
    "recent_list_lookups": Example(
        make_lookup_tables(
            "recent_events",
            WRITES,
            dict(user_id="ann", requested_at=NOON - ONE_MICROSECOND),
            dict(user_id="ann", requested_at=at(days=1)),
            dict(user_id="ann", requested_at=at(days=1) + ONE_MICROSECOND),
            dict(user_id="bob", requested_at=at(days=1) + ONE_MICROSECOND),
            dict(user_id="bob"),
            dict(user_id="bob", row_limit=101),
        ),
        make_ranked_rows(1, 1)
        + make_ranked_rows(2, 2, 1)
        + make_ranked_rows(3, 3)
        + make_ranked_rows(5, *range(204, 184, -1))
        + make_ranked_rows(6, *range(204, 104, -1)),
        "request_id list_pos id",
    ),
    "heat_map_lookups": Example(
        make_lookup_tables(
            "recent_events",
            WRITES,
            dict(user_id="bob", row_limit=-1),
            dict(user_id="ann", requested_at=at(days=2)),
            dict(user_id="bob", requested_at=at(days=1) + ONE_MICROSECOND),
            dict(user_id=None),
        ),
        [
            (1, "A", "bob", 5, 50, 2, 70.0, "LOW"),
            (1, "B", "bob", 45, 50, 2, 70.0, "LOW"),
            (2, "A", "ann", 1, 1, 1, 11.0, "LOW"),
            (3, "", "bob", 0, 0, 0, 0.0, "LOW"),
            (4, "", None, 0, 0, 0, 0.0, "LOW"),
        ],
    ),
    "query_cache_audit": Example(
        {
            "stored_events": [
                event(),
                event(time=at(minutes=40)),
                event(time=at(minutes=41)),
            ],
            "query_requests": [
                *(
                    make_query_request(
                        n, "user_summary", at(minutes=40 * n), user_id="ann"
                    )
                    for n in range(7)
                ),
                make_query_request(
                    10, "user_events", NOON - ONE_MICROSECOND, user_id="ann"
                ),
                make_query_request(
                    11, "user_events", NOON, user_id="ann", row_limit=100
                ),
                make_query_request(12, "user_events", NOON, user_id="ann"),
                make_query_request(
                    13, "user_events", at(hours=1) - ONE_MICROSECOND, user_id="ann"
                ),
                make_query_request(14, "user_events", at(hours=1), user_id="ann"),
                make_query_request(
                    15, "user_events", at(hours=1), user_id="ann", row_limit=5
                ),
                make_query_request(16, "user_events", user_id="ann", event_type="A"),
                make_query_request(17, "user_summary"),
            ],
        },
        [
            *((n, False, None, 0) for n in (0, 2, 4, 6, 10, 11, 14, 15)),
            (1, True, NOON, 1),
            (3, True, at(minutes=80), 0),
            (5, True, at(minutes=160), 0),
            (12, True, NOON, 0),
            (13, True, NOON, 2),
        ],
        "request_id hit filled_at unseen_events",
    ),
    "trailing_period_counts": Example(
        make_lookup_tables(
            "type_period",
            EVENTS,
            dict(event_type="A", period_text="HOUR", requested_at=at(hours=1)),
            dict(event_type="A", period_text=""),
            dict(event_type="B", period_text=" week"),
            dict(event_type="a", period_text="month", requested_at=at(days=21)),
            dict(period_text="week"),
        ),
        [
            (1, "A", "HOUR", NOON, at(hours=1), 2),
            (2, "A", "day", at(days=-1), NOON, 2),
            (3, "B", " week", at(days=-1), NOON, 1),
            (4, "a", "month", datetime(2025, 2, 28, 12), datetime(2025, 3, 31, 12), 1),
            (5, None, "week", at(days=-7), NOON, 0),
        ],
    ),
    "range_top_types": Example(
        make_lookup_tables(
            "range_stats",
            EVENTS,
            HOUR,
            HOUR | dict(row_limit=1),
            ZERO_LENGTH_RANGE,
            REVERSED_RANGE,
        ),
        make_ranked_rows(1, ("A", 2), ("a", 1), ("B", 1))
        + make_ranked_rows(2, ("A", 2))
        + make_ranked_rows(3, ("B", 1), ("A", 1)),
    ),
    "range_counts_from_rollup": Example(
        make_lookup_tables(
            "range_stats",
            EVENTS,
            HOUR | dict(row_limit=1),
            dict(start_time=NOON - ONE_MICROSECOND, end_time=at(minutes=29)),
            REVERSED_RANGE,
        ),
        [(1, "A", 2, 1, 1), (1, "B", 1, 1, 0), (1, "a", 1, 1, 0)]
        + [(2, "A", 2, 0, 2), (2, "B", 1, 0, 1)],
    ),
    "period_board_lookups": Example(
        make_lookup_tables(
            "period_stats",
            EVENTS,
            dict(period_text="2025-03-10-12"),
            dict(period_text="2025-03-10-12", requested_at=at(hours=24.5), row_limit=1),
            dict(
                period_text="2025-03-10-12",
                requested_at=at(hours=24.5) + ONE_MICROSECOND,
            ),
            dict(
                period_text="2025-03-10",
                requested_at=at(days=7, hours=1) + ONE_MICROSECOND,
                row_limit=2,
            ),
            dict(
                period_text="2025-03-10",
                requested_at=at(days=7, hours=1) + 2 * ONE_MICROSECOND,
            ),
            dict(period_text="2025-3-10"),
        ),
        make_ranked_rows(1, ("B", 1), ("A", 1))
        + make_ranked_rows(2, ("a", 1))
        + make_ranked_rows(4, ("A", 3), ("B", 2)),
        "request_id rank event_type event_count",
    ),
    "top_snapshot_lookups": Example(
        make_lookup_tables(
            "top_snapshot",
            EVENTS,
            *(
                dict(requested_at=request_time)
                for request_time in [
                    NOON - ONE_MICROSECOND,
                    NOON,
                    at(hours=2) - ONE_MICROSECOND,
                ]
            ),
            dict(requested_at=at(hours=2)),
        ),
        make_ranked_rows(2, ("A", 1, NOON))
        + make_ranked_rows(
            3, ("A", 2, at(hours=1)), ("a", 1, at(hours=1)), ("B", 1, at(hours=1))
        ),
        "request_id rank event_type event_count snapshot_time",
    ),
}
