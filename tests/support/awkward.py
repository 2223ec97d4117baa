"""Small synthetic tables of edge cases, with many deliberately corrupted values.

The data is skewed: a third of the rows share one user, session, hour or message. Timestamps fall
on, or one microsecond either side of, business rule boundaries and span a DST transition.
"""

import json
import random
from datetime import datetime, timedelta
from functools import cache

START = datetime(2025, 3, 1)
NUM_DAYS = 16
DST_GAP_START = datetime(2025, 3, 9, 2)

USERS = ["Guest", "guest ", " guest", "", "%", "a_b", "é", "é", "～", "😀", "😀1"]
USERS += [f"u{number}" for number in range(25)]
EVENT_TYPES = ["PAGE_VIEW", "PRODUCT_VIEW"] * 3 + [
    "NOTIFICATION_RECEIVED",
    "NOTIFICATION_CLICKED",
] * 2
EVENT_TYPES += [
    "ADD_TO_CART",
    "CHECKOUT",
    "PURCHASE",
    "SEARCH",
    "CLICK",
    "BUTTON_CLICK",
    "LINK_CLICK",
]
EVENT_TYPES += [
    "LOGIN_FAILURE",
    "Login_Failure",
    "purchase",
    "PURCHASE ",
    "page_view",
    "",
    "*",
    "=*",
]
PARTITIONS = [("other", 0), ("other", 1), ("click", 0), ("Click", 0), ("purchase", 2)]
LIMITS = [None, None, -1, 0, 1, 3, 20, 150, 2**31 - 1]
QUERY_KINDS = [
    "user_events",
    "user_range_events",
    "user_range_count",
    "user_summary",
    "user_prefix",
    "recent_events",
    "type_period",
    "range_stats",
    "period_stats",
    "event_page",
    "top_snapshot",
]
INVALID_MESSAGES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    "{'userId': 'u1'}",
    '{"userId":',
    "{} x",
]


@cache
def awkward_tables(seed=0):
    """Return edge-case rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(random.Random(seed))
    events = generator.stored_events()
    requests = generator.collect_requests()
    return {
        "stored_events": events,
        "legacy_events": generator.legacy_events(events),
        "topic_records": generator.topic_records(),
        "offset_commits": generator.offset_commits(),
        "collect_requests": requests,
        "send_receipts": generator.send_receipts(requests),
        "query_requests": generator.query_requests(),
        "cursor_requests": generator.cursor_requests(events),
    }


class _EdgeCaseGenerator:
    def __init__(self, rng):
        self.chance, self.pick = rng, rng.choice

    def hot(self, hot_value, other_values):
        return hot_value if self.chance.random() < 1 / 3 else self.pick(other_values)

    def time(self):
        hours = [
            START + timedelta(days=day, hours=hour)
            for day in range(NUM_DAYS)
            for hour in (0, 22, 23)
        ]
        minutes = self.pick([0, 0, 5, 10, 30, 55])
        micros = self.pick([0, 0, 0, -1, 1])
        return self.hot(DST_GAP_START, hours) + timedelta(
            minutes=minutes, microseconds=micros
        )

    def with_copies(self, rows):
        return (
            rows
            + self.chance.choices(rows, k=len(rows) // 8)
            + [rows[0]] * (len(rows) // 2)
        )

    def payload(self):
        pick = self.pick
        return {
            "page": pick(
                [
                    "/",
                    "/a",
                    "/b",
                    "purchase",
                    "",
                    7,
                    None,
                    *(f"/p{n}" for n in range(20)),
                ]
            ),
            "referrer": pick(
                [
                    "/",
                    "/a",
                    "https://elsewhere.example/",
                    None,
                    ["/b"],
                    f"/p{pick(range(20))}",
                ]
            ),
            "product_id": self.hot(
                "p0", [None, {}, 5, True, *(f"p{n}" for n in range(90))]
            ),
            "amount": pick(
                [1.005, -2.675, 7, "3.50", "-0.125", "1,5", "1e3", 1e12, True, None]
            ),
            "query": pick(["Red  Shoes", " red\tshoes ", "É", " ", " ", 12, None]),
            "results": pick([0, "0", "007", 12, -1, "many", 1234567890, None]),
            "element": pick(["buy", "Buy", None]),
            "position": pick(
                [
                    "0,0",
                    "-1,49",
                    "50,-50",
                    "-51,999999",
                    "1, 2",
                    "1,2\n",
                    "1234567,1",
                    5,
                ]
            ),
            "notice_id": self.hot("n0", ["n1", "n2", None]),
            **pick([{}, {"a": {"b": [1, [2, {"c": None}], []]}, "a.b": 1}]),
        }

    def stored_events(self):
        rows = []
        for _ in range(1200):
            timestamp, (topic, partition_no) = self.time(), self.pick(PARTITIONS)
            payload_json = json.dumps(self.payload())
            outlier_time = self.pick(
                [
                    datetime(2001, 1, 1),
                    datetime(2031, 6, 1),
                    datetime(1969, 12, 31, 23, 59),
                ]
            )
            rows.append(
                {
                    "user_id": self.hot("guest", USERS),
                    "event_type": self.pick(EVENT_TYPES),
                    "source": self.hot("web", ["Web", "web ", "app"]),
                    "event_time": self.pick(
                        [timestamp] * 30 + [self.time()] * 9 + [outlier_time]
                    ),
                    "event_data": self.pick(
                        [payload_json] * 40
                        + [payload_json[:-1], payload_json + "}", *INVALID_MESSAGES]
                    ),
                    "session_id": self.hot(
                        "s0", [None, "", " ", *(f"s{n}" for n in range(40))]
                    ),
                    "device_info": self.pick([None, "phone"]),
                    "ip_address": self.hot("192.0.2.7", [None, "", "2001:db8::1"]),
                    "processed_time": timestamp,
                    "topic": self.pick([topic] * 12 + [None]),
                    "partition_no": self.pick([partition_no] * 12 + [None]),
                    "offset_no": self.pick([None, *range(2**40, 2**40 + 200)]),
                }
            )
        rows = self.with_copies(rows)
        ids = self.chance.sample(range(-100, 10_000), len(rows))
        delays = [timedelta(0)] * 4 + [timedelta(minutes=5)]
        return [
            row
            | {"id": id_, "processed_time": row["processed_time"] + self.pick(delays)}
            for row, id_ in zip(rows, ids)
        ]

    def legacy_events(self, events):
        overrides = [
            {},
            {},
            {"event_data": "{}"},
            {"session_id": None},
            {"source": "WEB"},
        ]
        rows = [row | self.pick(overrides) for row in self.chance.sample(events, 80)]
        return [
            row | {"id": id_, "created_at": self.pick([None, self.time()])}
            for id_, row in enumerate(self.with_copies(rows))
        ]

    def wire_event(self):
        iso_time = self.time().isoformat(timespec="microseconds")
        overrides = [
            {
                "userId": self.pick(
                    [None, "", " \t", " ", 12345, True, {}, "u" * 101, "😀" * 100]
                )
            },
            {"eventType": self.pick([None, ["PURCHASE"], "T" * 51])},
            {"source": self.pick([None, " "])},
            {
                "eventTime": self.pick(
                    [
                        None,
                        5,
                        "2025-02-30T00:00:00",
                        "2025-03-01T24:00:00",
                        iso_time[:16],
                    ]
                )
            },
            {"eventData": self.pick([None, "{}", [], 0])},
            {
                "ipAddress": self.pick(["", "192.0.2.9"]),
                "sessionId": self.pick([1, []]),
            },
            {"USERID": None, "page.url": {"inner": 1}},
        ]
        return {
            "userId": self.hot("guest", USERS),
            "eventType": self.pick(EVENT_TYPES),
            "source": "web",
            "eventTime": self.pick(
                [iso_time, iso_time + "999Z", iso_time[:19], iso_time[:21] + "Z"]
            ),
            "eventData": self.payload(),
        } | self.pick([{}] * 10 + overrides)

    def topic_records(self):
        messages = [json.dumps(self.wire_event()) for _ in range(120)]
        rows = [
            {
                "topic": topic,
                "partition_no": partition_no,
                "offset_no": offset_no,
                "logged_at": self.time(),
                "msg_key": self.pick([None, "key"]),
                "msg_value": self.hot(messages[0], messages + INVALID_MESSAGES),
            }
            for topic, partition_no in PARTITIONS
            for offset_no in self.chance.sample(range(2**40 + 100, 2**40 + 250), 80)
        ]
        return self.with_copies(rows)

    def offset_commits(self):
        rows = [
            {
                "topic": topic,
                "partition_no": partition_no,
                "next_offset": 2**40 + self.pick(range(120, 200)),
                "committed_at": committed_at,
            }
            for topic, partition_no in [*PARTITIONS[1:], ("search", 9)]
            for committed_at in [self.time() for _ in range(5)] * 2
        ]
        return self.with_copies(rows)

    def collect_requests(self):
        rows = []
        for request_id in range(-5, 150):
            batch = [
                self.pick([self.wire_event()] * 12 + [None, 3, []])
                for _ in range(self.pick(range(6)))
            ]
            suffix, body = self.pick(
                [("", self.wire_event()), ("/batch", batch)] * 8 + [("", batch)]
            )
            body_json = json.dumps(body, indent=self.pick([None, 1]))
            rows.append(
                {
                    "request_id": request_id,
                    "received_at": self.time(),
                    "endpoint": self.pick(["/collect", "/collect", "/api/events"])
                    + suffix,
                    "forwarded_for": self.pick(
                        [None, "", " ", ",x", "\t192.0.2.5 , 192.0.2.6", "junk"]
                    ),
                    "remote_addr": "192.0.2.1",
                    "body": self.pick(
                        [body_json] * 60 + [body_json + "]", *INVALID_MESSAGES]
                    ),
                }
            )
        return self.with_copies(rows)

    def send_receipts(self, requests):
        rows = []
        for _ in range(900):
            sent_at = self.time()
            latency_micros = self.pick([0, 40_000, 5_000_000, 5_000_001])
            rows.append(
                {
                    "request_id": self.pick(requests)["request_id"],
                    "event_pos": self.pick([0, 0, 1, 1, 2, 3, 9]),
                    "event_type": self.pick(EVENT_TYPES),
                    "sent_at": sent_at,
                    "finished_at": sent_at + timedelta(microseconds=latency_micros),
                    "error_text": self.pick([None, None, None, "", "timeout"]),
                }
            )
        return self.with_copies(rows)

    def query_requests(self):
        rows = []
        for request_id, kind in enumerate(QUERY_KINDS * 45):
            start, end = sorted([self.time(), self.time()])
            ranges = [(start, end)] * 6 + [
                (start, start),
                (end, start),
                (None, end),
                (start, None),
            ]
            start, end = self.hot((DST_GAP_START, datetime(2040, 1, 1)), ranges)
            periods = [
                None,
                "",
                "hour",
                "WEEK",
                "month",
                " week",
                "2025-02-30",
                "2025-03-09-24",
                "2025-3-9",
            ]
            bucket_keys = [f"{self.time():%Y-%m-%d-%H}", f"{self.time():%Y-%m-%d}"]
            offset_hours = self.pick([0, 0, 1, 24, 24 * 7, -24 * 7])
            rows.append(
                {
                    "request_id": request_id,
                    "requested_at": self.time() + timedelta(hours=offset_hours),
                    "kind": kind,
                    "user_id": self.hot("guest", [None, "nobody", "u", "gu", *USERS]),
                    "event_type": self.hot(
                        None, [None] * 8 + ["NOTHING", *EVENT_TYPES]
                    ),
                    "start_time": start,
                    "end_time": end,
                    "period_text": self.pick(
                        periods + bucket_keys * (15 if kind == "period_stats" else 0)
                    ),
                    "row_limit": self.pick(LIMITS),
                    "page_no": self.pick([None, 0, 1, 2, 17, -1, 2**31 - 1]),
                }
            )
        return rows

    def cursor_requests(self, events):
        rows = []
        for request_id in range(120):
            cursor_event = self.pick(events)
            event_time = cursor_event["event_time"]
            id_ = cursor_event["id"]
            out_of_range_cursors = [
                (datetime(1900, 1, 1), 0),
                (datetime(2040, 1, 1), 0),
            ]
            unmatched_cursors = [
                (self.time(), id_),
                (event_time, -999),
                *out_of_range_cursors,
            ]
            cursors = (
                [(event_time, id_)] * 6
                + unmatched_cursors
                + [(event_time, None), (None, id_)]
            )
            after_time, after_id = self.hot((None, None), cursors)
            rows.append(
                {
                    "request_id": request_id,
                    "requested_at": self.time(),
                    "event_type": self.hot(
                        None,
                        [cursor_event["event_type"]] * 9 + ["NOTHING", *EVENT_TYPES],
                    ),
                    "after_time": after_time,
                    "after_id": after_id,
                    "row_limit": self.pick(LIMITS),
                }
            )
        return rows
