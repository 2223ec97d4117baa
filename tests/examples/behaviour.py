"""Examples for session, retention, search and commerce jobs. `NOON` falls on a Monday."""

from datetime import date
from decimal import Decimal

from tests.examples import ONE_MICROSECOND, Example
from tests.support.rows import NOON, at, event


def stored(*rows):
    return {"stored_events": list(rows)}


def session(session_id, event_types, **columns):
    """Build a session's events with identical timestamps, so only their IDs determine the order."""
    return [
        event("ann", event_type, session_id=session_id, **columns)
        for event_type in event_types.split()
    ]


def make_product_event(event_type, product_id, event_time=NOON, user="ann", **payload):
    return event(user, event_type, event_time, {"product_id": product_id, **payload})


EXAMPLES = {
    "session_summaries": Example(
        stored(
            event("v-1", "B", id=2, session_id="s"),
            event("v-1", "A", id=1, session_id="s"),
            event("ann", "purchase", at(seconds=1), id=4, session_id="s"),
            event("v-1", "A", at(seconds=1), id=3, session_id="s"),
            event("ann", "PURCHASE ", id=5, session_id="S"),
            event(id=6, session_id=""),
            event(id=7),
        ),
        [
            ("S", NOON, NOON, 0, 1, 1, 1, "PURCHASE ", "PURCHASE ", "ann", False),
            (
                "s",
                NOON,
                at(seconds=1),
                1_000_000,
                4,
                2,
                3,
                "A",
                "purchase",
                "ann",
                True,
            ),
        ],
    ),
    "purchase_funnel": Example(
        stored(
            *session(
                "1", "ADD_TO_CART product_view SEARCH ADD_TO_CART PURCHASE CHECKOUT"
            ),
            *session("2", "ADD_TO_CART PRODUCT_VIEW PRODUCT_VIEW CHECKOUT"),
            *session("1", "PURCHASE", source="app"),
            *session("", "PRODUCT_VIEW", source="none"),
        ),
        [
            *(("app", step, 0, None) for step in (1, 2, 3, 4)),
            *[
                ("web", 1, 2, None),
                ("web", 2, 1, 50.0),
                ("web", 3, 1, 100.0),
                ("web", 4, 0, 0.0),
            ],
        ],
        "source step_no session_count conversion_pct",
    ),
    "top_session_paths": Example(
        stored(
            *session("1", "a A A A B"), *session("2", "A A B"), *session("3", "Z Z")
        ),
        [(1, "A", "A", "B", 2, 2), (2, "A", "A", "A", 2, 1)],
    ),
    "weekly_retention_cohorts": Example(
        stored(
            event("ann", time=at(hours=-12) - ONE_MICROSECOND),
            event("ann", time=at(hours=-12)),
            *(event("bob", time=at(days=days)) for days in (0, 14, 20)),
            event("Bob"),
        ),
        [
            (date(2025, 3, 3), 0, 1, 1, 100.0),
            (date(2025, 3, 3), 1, 1, 1, 100.0),
            (date(2025, 3, 10), 0, 2, 2, 100.0),
            (date(2025, 3, 10), 2, 1, 2, 50.0),
        ],
    ),
    "rolling_active_users": Example(
        stored(
            event("ann"),
            *(event("bob", time=at(days=days)) for days in (6, 7, 7, 29, 30)),
            event("cyd", time=at(days=30)),
        ),
        [
            (date(2025, 3, 10), 1, 1, 1, 1, 100.0),
            (date(2025, 3, 16), 1, 2, 2, 1, 100.0),
            (date(2025, 3, 17), 1, 1, 2, 0, 0.0),
            (date(2025, 4, 8), 1, 1, 2, 0, 0.0),
            (date(2025, 4, 9), 2, 2, 2, 1, 50.0),
        ],
    ),
    "search_term_report": Example(
        stored(
            event("ann", "search", payload={"query": " Red\t Shoes", "results": "000"}),
            event("ann", "SEARCH", payload={"query": "red shoes", "results": 5}),
            event("bob", "SEARCH", payload={"query": "red shoes", "results": -1}),
            event("bob", "SEARCH", payload={"query": "É", "results": 1234567890}),
            event("bob", "SEARCH", payload={"query": " "}),
            event("bob", "SEARCH ", payload={"query": "other type"}),
        ),
        [("red shoes", 3, 2, 1, 2.5), ("é", 1, 1, 0, None)],
    ),
    "click_position_grid": Example(
        stored(
            *(
                event(
                    user, "link_click", payload={"element": "buy", "position": position}
                )
                for user, position in zip(
                    "abaaaa", "0,0|49,49|1,1|-1,50|1, 2|1234567,0".split("|")
                )
            ),
            event("ann", "CLICK", payload={"position": "0,0"}),
        ),
        [("buy", -1, 1, 1, 1, 25.0), ("buy", 0, 0, 3, 2, 75.0)],
    ),
    "daily_product_revenue": Example(
        stored(
            *(
                make_product_event("PURCHASE", "p", amount=amount)
                for amount in (1.005, 1.005, "-0.125", "1e3")
            ),
            make_product_event("purchase", "p", user="bob", amount=10**12),
            make_product_event("PURCHASE", 7, at(hours=12)),
            make_product_event("PURCHASE", None, amount=5),
        ),
        [
            (date(2025, 3, 10), "p", 4, 2, Decimal("0.88"), 2),
            (date(2025, 3, 11), "7", 1, 1, Decimal("0.00"), 1),
        ],
    ),
    "purchase_attribution": Example(
        stored(
            event("ann", "SEARCH", id=1),
            event("ann", "link_click", id=2),
            event("ann", "PURCHASE", id=3),
            event("ann", "purchase", at(days=1), id=4),
            event("ann", "PURCHASE", at(days=1) + ONE_MICROSECOND, id=5),
            event("Ann", "PURCHASE", at(hours=1), id=6),
        ),
        [
            (4, 2, "LINK_CLICK", NOON),
            *((purchase_id, None, None, None) for purchase_id in (3, 5, 6)),
        ],
        "purchase_id touch_id touch_type touched_at",
    ),
    "abandoned_carts": Example(
        stored(
            *(
                make_product_event("ADD_TO_CART", "left", at(days=days))
                for days in (-3, -2, -2, -1)
            ),
            make_product_event("PURCHASE", "left", at(days=-3)),
            make_product_event("PURCHASE", "left", user="bob"),
            make_product_event("PURCHASE", "left", NOON + ONE_MICROSECOND)
            | {"processed_time": NOON},
            make_product_event("ADD_TO_CART", "fresh", at(days=-1) + ONE_MICROSECOND),
        ),
        [("ann", "left", 3, at(days=-2), at(days=-1))],
    ),
}
