"""Examples for collector responses and for message log audits and monitoring."""

from tests.examples import ONE_MICROSECOND, Example
from tests.support.rows import (
    NOON,
    at,
    event,
    log_record,
    make_send_receipt,
    make_collect_request,
    make_wire_event,
)

PURCHASE_EVENT = make_wire_event(eventType="purchase")
SLOW_ACK_SECONDS = 5.000001


def commit(next_offset, committed_at):
    return {
        "topic": "other",
        "partition_no": 0,
        "next_offset": next_offset,
        "committed_at": committed_at,
    }


def placed(offset_no, minutes, topic="t"):
    return event(
        time=at(minutes=minutes), topic=topic, partition_no=0, offset_no=offset_no
    )


EXAMPLES = {
    "batch_request_outcomes": Example(
        {
            "collect_requests": [
                *[make_collect_request(1, [PURCHASE_EVENT, make_wire_event(), 7])] * 2,
                make_collect_request(
                    2, [PURCHASE_EVENT, {"eventType": "CHECKOUT"}, make_wire_event()]
                ),
                make_collect_request(3, []),
                make_collect_request(4, make_wire_event(), "/collect/batch"),
                make_collect_request(5, [PURCHASE_EVENT], "/api/events/batch"),
            ],
            "send_receipts": [
                *[
                    make_send_receipt(1, 0, 5),
                    make_send_receipt(1, 1, 99, error_text="lost"),
                    make_send_receipt(1, 2),
                ]
                * 2,
                *[
                    make_send_receipt(2, 0, SLOW_ACK_SECONDS),
                    make_send_receipt(2, 1, error_text=""),
                    make_send_receipt(2, 3),
                ],
            ],
        },
        [
            (1, 3, 3, 1, "ACCEPTED"),
            (2, 3, 0, 2, "PARTIAL"),
            (3, 0, 0, 0, "ACCEPTED"),
            (4, 0, 0, 0, "UNREADABLE"),
        ],
    ),
    "single_request_outcomes": Example(
        {
            "collect_requests": [
                *[make_collect_request(1, PURCHASE_EVENT)] * 2,
                make_collect_request(2, PURCHASE_EVENT),
                make_collect_request(3, PURCHASE_EVENT, "/api/events"),
                make_collect_request(4, make_wire_event(eventTime=None)),
                make_collect_request(5, PURCHASE_EVENT | {"source": " "}),
                make_collect_request(6, PURCHASE_EVENT | {"eventTime": "soon"}),
                make_collect_request(7, [PURCHASE_EVENT], "/collect"),
                make_collect_request(8, [PURCHASE_EVENT]),
            ],
            "send_receipts": [
                *[
                    make_send_receipt(1, error_text="x"),
                    make_send_receipt(1, 0, 5),
                    make_send_receipt(1, 0, 1, at(hours=1)),
                ],
                *[
                    make_send_receipt(2, 0, SLOW_ACK_SECONDS),
                    make_send_receipt(2, 1),
                    make_send_receipt(3),
                    make_send_receipt(5),
                ],
            ],
        },
        [
            (1, "purchase", "CONFIRMED", at(seconds=5)),
            (2, "purchase", "DELIVERY_FAILED", None),
            (3, "purchase", "ACCEPTED", None),
            (4, "PAGE_VIEW", "ACCEPTED", None),
            (5, "purchase", "INVALID", None),
            (6, None, "UNREADABLE", None),
            (7, None, "UNREADABLE", None),
        ],
        "request_id event_type status confirmed_at",
    ),
    "unknown_wire_fields": Example(
        {
            "collect_requests": [
                *[
                    make_collect_request(
                        1,
                        [
                            {"USERID": None},
                            make_wire_event(USERID=1, page={"inner": 1}),
                            ["x"],
                        ],
                    )
                ]
                * 2,
                make_collect_request(
                    2, {"USERID": 2}, "/collect/batch", received_at=at(days=1)
                ),
                make_collect_request(3, '{"cut": 1'),
            ]
        },
        [
            ("USERID", 3, 2, at(seconds=1), at(days=1)),
            ("page", 1, 1, at(seconds=1), at(seconds=1)),
        ],
    ),
    "delivery_health_by_hour": Example(
        {
            "send_receipts": [
                *(make_send_receipt(request_id, 0, 1) for request_id in range(19)),
                *[make_send_receipt(19, 0, 1, error_text="x")] * 2,
                make_send_receipt(20, 0, 1.001, at(hours=1)),
                make_send_receipt(21, 0, 0, at(hours=2), error_text="x"),
            ]
        },
        [
            (NOON, 20, 95.0, 1000.0, 1000.0, 19 / 3600, True),
            (at(hours=1), 1, 100.0, 1001.0, 1001.0, 1 / 3600, False),
            (at(hours=2), 1, 0.0, 0.0, 0.0, 0.0, False),
        ],
    ),
    "undelivered_events": Example(
        {
            "collect_requests": [
                make_collect_request(
                    1,
                    [
                        make_wire_event(),
                        PURCHASE_EVENT,
                        make_wire_event(),
                        make_wire_event(userId=""),
                    ],
                )
            ]
            * 2,
            "send_receipts": [
                *[
                    make_send_receipt(1, 0, error_text="first"),
                    make_send_receipt(1, 0, 99),
                ],
                *[
                    make_send_receipt(1, 1, 1, error_text="sooner"),
                    make_send_receipt(1, 1, 2, error_text="later"),
                ]
                * 2,
            ],
        },
        [(1, True, 2, "later"), (2, False, 0, None)],
        "event_pos critical attempts last_error",
    ),
    "producer_metrics": Example(
        {
            "send_receipts": [
                *[
                    make_send_receipt(1, 0, 59.999999),
                    make_send_receipt(1, 1),
                    make_send_receipt(2, event_type="B"),
                ]
                * 2,
                make_send_receipt(3, 0, 120, error_text=""),
            ]
        },
        [
            (NOON, "B", 1, 3, 0, 3 / 60),
            (NOON, "PAGE_VIEW", 2, 3, 0, 3 / 60),
            (at(minutes=2), "PAGE_VIEW", 2, 3, 1, 3 / 180),
        ],
    ),
    "consumer_processing_stats": Example(
        {
            "topic_records": [
                *[log_record(0, make_wire_event(eventTime=None))] * 3,
                *map(
                    log_record,
                    range(1, 5),
                    ["null", "", "[]", make_wire_event(source="\t")],
                ),
                log_record(5, make_wire_event()),
                log_record(6, None, logged_at=at(hours=1)),
            ]
        },
        [
            ("other", NOON, 8, 2, 2, 2, 2, 50.0),
            ("other", at(hours=1), 1, 0, 1, 0, 0, 0.0),
        ],
    ),
    "column_limit_violations": Example(
        {
            "topic_records": [
                *[
                    log_record(
                        0,
                        make_wire_event(
                            userId="🙂" * 100, source=" " * 51, deviceInfo="d" * 256
                        ),
                    )
                ]
                * 2,
                log_record(1, make_wire_event(userId="u" * 101, eventTime="never")),
            ]
        },
        [("other", 0, 0, "deviceInfo", 256, 255), ("other", 0, 0, "source", 51, 50)],
    ),
    "consumer_lag_by_hour": Example(
        {
            "topic_records": [
                log_record(4, None),
                log_record(9, None, logged_at=at(hours=1)),
                *(
                    log_record(offset, None, partition_no=1, logged_at=at(hours=3))
                    for offset in (7, 9)
                ),
            ],
            "offset_commits": [
                commit(8, NOON),
                commit(2, at(hours=1)),
                commit(3, at(hours=1)),
            ],
        },
        [
            (at(hours=1), "other", 0, 5, 8, 0),
            (at(hours=2), "other", 0, 10, 3, 7),
            (at(hours=4), "other", 0, 10, 3, 7),
            (at(hours=4), "other", 1, 10, None, 3),
        ],
    ),
    "stored_offset_gaps": Example(
        {
            "stored_events": [
                *map(placed, [3, 4, 4, 8, 8, None], [0, 9, 1, 7, 5, 0]),
                placed(6, 0, topic="T"),
            ]
        },
        [("t", 0, 5, 7, 3, at(minutes=9), at(minutes=5))],
    ),
    "board_clock_drift": Example(
        {
            "stored_events": [
                event(time=event_time, processed_time=NOON)
                for event_time in (NOON - ONE_MICROSECOND, at(minutes=59), at(hours=1))
            ]
        },
        [
            (at(hours=-1), "PAGE_VIEW", 0, 1, 0, 0, 1),
            (NOON, "PAGE_VIEW", 3, 1, 1, 1, 0),
            (at(hours=1), "PAGE_VIEW", 0, 1, 0, 0, 1),
        ],
    ),
    "routing_audit": Example(
        {
            "stored_events": [
                *(
                    event("ann", event_type, topic="click")
                    for event_type in ("click", "CLICK", "LINK_CLICK")
                ),
                *(
                    event("ann", event_type, topic="search")
                    for event_type in ("SEARCH", "SEARCH ")
                ),
                event(),
            ]
        },
        [
            ("click", "CLICK", "other", "click", "compact", 2),
            ("click", "LINK_CLICK", "click", "other", "standard", 1),
            ("search", "SEARCH", "search", "search", "both", 1),
            ("search", "SEARCH ", "other", "other", "neither", 1),
        ],
    ),
}
