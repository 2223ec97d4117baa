"""Example inputs and expected outputs for counts, top-N rankings and activity levels."""

from datetime import datetime

from tests.examples import ONE_MICROSECOND, Example
from tests.support.rows import (
    NOON,
    at,
    event,
    log_record,
    make_query_request,
    make_wire_event,
)


def many(count, *args, **columns):
    return [event(*args, **columns) for _ in range(count)]


def dated(time, kind="A"):
    """Build an event with the given event time and a processing time of noon."""
    return event("ann", kind, time, processed_time=NOON)


# Event counts at and just below each activity level threshold, plus a tie.
ACTIVITY_LEVEL_CASES = [
    ("a", 1000, "VERY_HIGH"),
    ("b", 999, "HIGH"),
    ("c", 500, "HIGH"),
    ("d", 499, "MEDIUM"),
    ("e", 100, "MEDIUM"),
    ("🙂", 99, "LOW"),
    ("～", 99, "LOW"),
]
USERS = {
    "stored_events": [
        row for user, count, _ in ACTIVITY_LEVEL_CASES for row in many(count, user)
    ]
}
RANKED_USERS = [
    (rank, *user) for rank, user in enumerate(ACTIVITY_LEVEL_CASES, start=1)
]

EXAMPLES = {
    "user_activity_ranking": Example(
        USERS, RANKED_USERS, "rank user_id event_count activity_level"
    ),
    "top_active_users": Example(USERS, RANKED_USERS),
    "user_summaries": Example(
        {
            "stored_events": [
                *map(dated, [at(days=-30) - ONE_MICROSECOND, at(days=-30), NOON]),
                dated(NOON + ONE_MICROSECOND, "a"),
            ],
            "query_requests": [
                *(
                    make_query_request(n, "user_summary", user_id=["x", "x", None][n])
                    for n in range(3)
                ),
                make_query_request(3, "user_events", user_id="y"),
            ],
        },
        [("ann", "A", 3, 4, 2), ("ann", "a", 1, 4, 2), ("x", "", 0, 0, 0)],
    ),
    "user_heat_maps": Example(
        {
            "stored_events": [
                event("ann", "pushed out", at(days=1), processed_time=NOON),
                *(event("ann", event_type) for event_type in "A" * 46 + "aBCD"),
                event("bob", "A", at(days=-99)),
            ]
        },
        [
            ("ann", "A", 46, 50, 5, 100.0, "MEDIUM"),
            *(("ann", event_type, 1, 50, 5, 100.0, "MEDIUM") for event_type in "aBCD"),
            ("bob", "A", 1, 1, 1, 11.0, "LOW"),
        ],
    ),
    "trending_all_hours": Example(
        {
            "stored_events": [
                row
                for hour, count in {0: 10, 1: 12, 2: 15, 3: 12, 4: 9, 6: 1}.items()
                for row in many(count, "ann", "A", at(hours=hour))
            ]
        },
        [
            (at(hours=2), "A", 15, 12, 25.0),
            (at(hours=4), "A", 9, 12, -25.0),
            (at(hours=6), "A", 1, 0, 100.0),
        ],
    ),
    "today_and_current_hour_stats": Example(
        {
            "stored_events": [
                *map(
                    dated,
                    [
                        at(hours=-12) - ONE_MICROSECOND,
                        at(hours=-12),
                        NOON + ONE_MICROSECOND,
                    ],
                ),
                *map(dated, [NOON - ONE_MICROSECOND, NOON], "BC"),
            ]
        },
        [
            ("current_hour", 1, "C", 1, "2025-03-10 12:00", NOON),
            *(
                ("today", rank, event_type, 1, "2025-03-10", NOON)
                for rank, event_type in enumerate("CBA", 1)
            ),
        ],
    ),
    "top_lists_ignoring_case": Example(
        {
            "stored_events": list(
                map(event, ["Maß", "MASS ", " mass"], ["é", "É ", "e"])
            )
        },
        [
            *[("type", 1, "É", 2, 2), ("type", 2, "E", 1, 1)],
            *[("user", 1, "MASS", 2, 2), ("user", 2, " MASS", 1, 1)],
        ],
    ),
    "top_types_per_period": Example(
        {
            "stored_events": [
                event("ann", "A", NOON - ONE_MICROSECOND),
                dated(at(days=-5)),
                dated(NOON, "B"),
            ]
        },
        [
            ("2025-03-10", 1, "A", 2),
            ("2025-03-10", 2, "B", 1),
            ("2025-03-10-11", 1, "A", 1),
            ("2025-03-10-12", 1, "B", 1),
            ("2025-03-10-12", 2, "A", 1),
        ],
    ),
    "trailing_type_counts": Example(
        {
            "stored_events": [
                *map(
                    dated,
                    [
                        NOON + ONE_MICROSECOND,
                        at(hours=-1),
                        at(hours=-1) - ONE_MICROSECOND,
                        at(days=-28),
                    ],
                ),
                dated(at(days=-28) - ONE_MICROSECOND, "too old"),
            ]
        },
        [
            ("A", "hour", at(hours=-1), NOON, 1),
            ("A", "day", at(days=-1), NOON, 2),
            ("A", "week", at(days=-7), NOON, 2),
            ("A", "month", datetime(2025, 2, 10, 12), NOON, 3),
        ],
    ),
    "type_distribution": Example(
        {
            "stored_events": list(
                map(dated, [at(days=9), at(days=-9), NOON, NOON], "AAAa")
            )
        },
        [("A", 3, at(days=-9), at(days=9)), ("a", 1, NOON, NOON)],
    ),
    "stream_live_leaderboards": Example(
        {
            "topic_records": [
                *(
                    log_record(n, make_wire_event(userId=user))
                    for n, user in enumerate("aabcdefghijk")
                ),
                *[log_record(2, make_wire_event(userId="b"))] * 5,
                log_record(20, make_wire_event(userId="b", source=None)),
            ]
        },
        [
            ("type", 1, "PAGE_VIEW", 12),
            ("user", 1, "a", 2),
            *(
                ("user", rank, user, 1)
                for rank, user in enumerate("kjihgfedc", start=2)
            ),
        ],
    ),
    "stream_user_realtime_stats": Example(
        {
            "stored_events": [
                event("ann", "A", id=1, session_id="s"),
                event(
                    "ann",
                    "B",
                    id=2,
                    source="app",
                    processed_time=at(hours=-12) - ONE_MICROSECOND,
                ),
                event("ann", "C", at(days=-3), id=3, processed_time=at(hours=-12)),
                event("bob", "A", at(days=-1), id=4),
            ]
        },
        [
            ("ann", 3, 2, at(days=-3), NOON, "B", "app", None),
            ("bob", 1, 0, at(days=-1), at(days=-1), "A", "web", None),
        ],
    ),
    "stream_hot_data_analysis": Example(
        {
            "stored_events": [
                *many(50, "ann", "steady", NOON - ONE_MICROSECOND),
                *many(50, "ann", "steady"),
                *many(49, "bob", "new"),
                *many(50, "bob", "old", at(days=-1)),
            ]
        },
        [
            ("active_user", 1, "ann", 100, "MEDIUM"),
            ("active_user", 2, "bob", 99, "LOW"),
            ("hot_type", 1, "steady", 100, "HOT"),
            ("hot_type", 2, "old", 50, "TRENDING"),
            ("hot_type", 3, "new", 49, "NORMAL"),
            ("trend", 2, "new", 49, None),
        ],
        "section rank member event_count level",
    ),
}
