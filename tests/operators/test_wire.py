"""Tests for decoding and encoding wire events. The corrupted inputs are synthetic."""

import json
import random
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, when

from footfall.functions.json_scan import truncate_nesting
from footfall.operators import intake
from footfall.operators.payload import with_payload_fields
from footfall.operators.wire import (
    TEXT_FIELDS,
    WHOLE_BODY_INDEX,
    decode_messages,
    with_wire_json,
)
from footfall.sources.schemas import EVENT_COLUMNS
from tests.support.corruption import (
    DEEP_PAYLOAD,
    EDGE_CASE_PAYLOADS,
    corrupt_text,
    strict_loads,
)
from tests.support.rows import (
    at,
    event,
    make_events_df,
    make_table_df,
    log_record,
    make_collect_request,
    values,
    make_wire_event,
)


def decoded(spark, *messages):
    records_df = make_table_df(
        spark, "topic_records", map(log_record, range(len(messages)), messages)
    )
    return intake.decode_records(records_df).collect()


def make_event_with_raw_field(field_name, raw_value):
    """Serialize a valid event, inserting `raw_value` verbatim as the value of `field_name`."""
    return json.dumps(make_wire_event(**{field_name: "@"})).replace('"@"', raw_value)


def test_only_strict_and_complete_json_is_accepted(spark):
    valid_json = json.dumps(make_wire_event())
    malformed = [
        valid_json[:-1],
        valid_json + "}",
        valid_json + "]",
        valid_json + " x",
        valid_json + "," + valid_json,
        valid_json + ",1] ",
        valid_json.replace('"', "'"),
        valid_json[:-1] + ",}",
        f"[{valid_json}]",
        make_event_with_raw_field("extra", "NaN"),
        make_event_with_raw_field("extra", "01"),
        make_event_with_raw_field("extra", '"tab\there"'),
    ]
    assert [row.outcome for row in decoded(spark, *malformed)] == ["rejected"] * len(
        malformed
    )
    assert decoded(spark, f"\n {valid_json}\r\n")[0].outcome == "stored"


def test_null_and_empty_messages_are_dropped(spark):
    outcomes = [
        row.outcome for row in decoded(spark, None, "", "null", " null\n", " ", "NULL")
    ]
    assert outcomes == ["dropped"] * 4 + ["rejected"] * 2


def test_duplicate_json_keys_are_accepted(spark):
    (row,) = decoded(
        spark,
        make_event_with_raw_field("eventData", '{"a": 1, "a": 2}, "source": "app"'),
    )
    assert (row.outcome, row.source, row.event_data) == ("stored", "app", '{"a":2}')


def test_numeric_and_boolean_literals_are_preserved_verbatim(spark):
    literals = [
        "12345678901234567890123456789012345678901",
        "1.50",
        "1.0",
        "1e3",
        "-0",
        "-7",
        "true",
    ]
    rows = decoded(
        spark, *(make_event_with_raw_field("userId", literal) for literal in literals)
    )
    assert [row.user_id for row in rows] == literals


def test_payload_numbers_are_preserved_even_when_keys_match_wire_fields(spark):
    payload = '{"source": 1.50, "exact": 1234567890.12345678901234567891, "list": [1, {"a": null}]}'
    (row,) = decoded(spark, make_event_with_raw_field("eventData", payload))
    assert json.loads(row.event_data, parse_float=Decimal) == json.loads(
        payload, parse_float=Decimal
    )


@pytest.mark.parametrize(
    "payload", EDGE_CASE_PAYLOADS, ids=lambda payload: payload[:20]
)
def test_payloads_spark_would_round_or_reject_are_preserved_verbatim(spark, payload):
    (row,) = decoded(spark, make_event_with_raw_field("eventData", payload))
    assert (row.outcome, row.user_id, row.event_data) == ("stored", "ann", payload)


def test_deeply_nested_and_long_values_are_strictly_validated(spark):
    digits = "7" * 2000
    messages = [
        make_event_with_raw_field("userId", digits),
        make_event_with_raw_field("unknown", DEEP_PAYLOAD),
        make_event_with_raw_field("userId", DEEP_PAYLOAD),
        make_event_with_raw_field("eventData", f"[{DEEP_PAYLOAD}]"),
        make_event_with_raw_field("eventData", DEEP_PAYLOAD.replace("[1]", "[1,]")),
    ]
    rows = decoded(spark, *messages)
    assert [row.outcome for row in rows] == ["stored"] * 2 + ["rejected"] * 3
    assert rows[0].user_id == digits


def test_json_scanner_accepts_same_inputs_as_python_parser():
    rng = random.Random(9)
    for _ in range(20_000):
        text = corrupt_text(
            '[{"a": {"b": [1.5e3, "\\u00e9", {}]}, "c": null}, -0, [[true]]]', rng
        )
        try:
            strict_loads(text)
        except ValueError:
            assert truncate_nesting(text, "seal") is None
        else:
            assert len(json.loads(truncate_nesting(text, "seal"))) == len(
                json.loads(text)
            )


def test_timestamp_format_is_strictly_validated(spark):
    valid_times = [
        "2025-05-19T19:00:00Z",
        "2025-05-19T19:00:00.1234569",
        "2025-03-09T02:30:00",
        None,
    ]
    invalid_times = [
        "2025-05-19 19:00:00",
        "2025-05-19T19:00",
        "2025-05-19T19:00:00+01:00",
        "2025-05-19T19:00:60",
        "2025-02-29T00:00:00",
        "2025-05-19T19:00:00.",
        "2025-05-19T19:00:00.1234567890",
        "2025-05-19T19:00:00\n",
        "",
        1747681200000,
    ]
    rows = decoded(
        spark,
        *(make_wire_event(eventTime=time) for time in valid_times + invalid_times),
    )
    assert [row.event_time for row in rows if row.well_formed] == [
        datetime(2025, 5, 19, 19),
        datetime(2025, 5, 19, 19, 0, 0, 123456),
        datetime(2025, 3, 9, 2, 30),
        at(seconds=2),
    ]


def test_invalid_field_types_mark_event_as_malformed(spark):
    invalid_fields = [
        {"userId": {}},
        {"sessionId": []},
        {"eventData": "{}"},
        {"eventData": [1]},
    ]
    valid_fields = [{"userId": "{}"}, {"eventData": None}, {"USERID": {}}]
    rows = decoded(
        spark, *(make_wire_event(**fields) for fields in invalid_fields + valid_fields)
    )
    assert [row.well_formed for row in rows] == [False] * 4 + [True] * 3


def test_request_validation_errors_report_event_index_and_field(spark):
    rows = [
        make_collect_request(1, {"invalidField": "value"}),
        make_collect_request(
            2, [make_wire_event(), 5, make_wire_event(userId="   "), None]
        ),
        make_collect_request(3, []),
        make_collect_request(4, "{oops"),
        make_collect_request(5, make_wire_event(), endpoint="/api/events/batch"),
    ]
    requests_df = make_table_df(spark, "collect_requests", rows)
    rejected_df = intake.get_rejected_requests(
        requests_df, intake.decode_requests(requests_df), require_time=True
    )
    assert dict(values(rejected_df, "request_id", "errors")) == {
        1: [
            (0, "eventTime", "Event time cannot be null"),
            (0, "eventType", "Event type cannot be empty"),
            (0, "source", "Source cannot be empty"),
            (0, "userId", "User ID cannot be empty"),
        ],
        2: [
            (1, "event", "Malformed"),
            (2, "userId", "User ID cannot be empty"),
            (3, "event", "Malformed"),
        ],
        4: [(-1, "body", "Unreadable")],
        5: [(-1, "body", "Unreadable")],
    }


def test_payload_fields_are_top_level_scalars(spark):
    cases = {
        '{"page": "/a"}': "/a",
        '{"page": 2.50}': "2.50",
        '{"page": false}': "false",
        '{"page": "[1]"}': "[1]",
        '{"page": [1]}': None,
        '{"page": null}': None,
        '{"Page": "/a", "inner": {"page": "/b"}}': None,
        '[{"page": "/a"}]': None,
        '{"page": "/a"} and more': None,
    }
    events_df = make_events_df(spark, [event(event_data=text) for text in cases])
    assert (
        dict(values(with_payload_fields(events_df, "page"), "event_data", "page"))
        == cases
    )


def parse_batch_in_python(body):
    """Return (index, text fields) for each event in a batch; the fields are None if it is malformed."""
    try:
        events = strict_loads(body, parse_int=str, parse_float=str)
    except ValueError:
        events = None
    if not isinstance(events, list):
        return [(WHOLE_BODY_INDEX, None)]

    def extract_text_fields(raw_event):
        if not isinstance(raw_event, dict) or not isinstance(
            raw_event.get("eventData"), dict | None
        ):
            return None
        fields = [raw_event.get(name) for name in TEXT_FIELDS.values()]
        if any(isinstance(field, dict | list) for field in fields):
            return None
        return [
            json.dumps(field) if isinstance(field, bool) else field for field in fields
        ]

    return list(enumerate(map(extract_text_fields, events)))


def test_corrupted_batch_decoding_matches_python_parser(spark):
    rng = random.Random(7)
    elements = [
        '{"userId":"a","source":15,"eventData":{"n":[2]}}',
        '{"sessionId":true,"deviceInfo":"[x]","other":{}}',
        '{"ipAddress":"\\u00e9","eventType":null}',
        "3",
    ]
    bodies = [
        corrupt_text(f"[{','.join(rng.choices(elements, k=2))}]", rng)
        for _ in range(4000)
    ]
    rows = [
        make_collect_request(request_id, body, "/collect/batch")
        for request_id, body in enumerate(bodies)
    ]
    events_df = intake.decode_requests(make_table_df(spark, "collect_requests", rows))
    text_fields = when(col("well_formed"), array(*TEXT_FIELDS))
    assert values(events_df, "request_id", "event_pos", text_fields) == [
        (request_id, *parsed)
        for request_id, body in enumerate(bodies)
        for parsed in parse_batch_in_python(body)
    ]


def test_json_wrapper_injection_is_rejected(spark):
    valid_json = json.dumps(make_wire_event())
    injections = [
        f'{valid_json}],"":[{valid_json}',
        f'{valid_json}],"x":[',
        f"{valid_json}]}}}}",
        f'{valid_json}]}},"x":{{"":[',
    ]
    assert [row.outcome for row in decoded(spark, *injections)] == ["rejected"] * len(
        injections
    )


TEXTS = st.text(st.characters(codec="utf-8"), max_size=8)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**30), 10**30) | TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXTS, children, max_size=3),
    max_leaves=6,
)
EVENTS = st.builds(
    event,
    user_id=TEXTS,
    event_type=TEXTS,
    time=st.datetimes(),
    payload=st.none() | st.dictionaries(TEXTS, JSON_VALUES, max_size=3),
    session_id=st.none() | TEXTS,
)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(EVENTS, min_size=10, max_size=20))
def test_encode_decode_round_trip_preserves_events(spark, rows):
    events_df = make_events_df(spark, rows)
    decoded_df = decode_messages(
        with_wire_json(events_df, "msg_value").select("id", "msg_value")
    )

    def collect_normalized(df):
        records = (
            row.asDict()
            for row in df.select("id", *EVENT_COLUMNS).orderBy("id").collect()
        )
        return [
            row | {"event_data": json.loads(row["event_data"] or "null")}
            for row in records
        ]

    assert collect_normalized(decoded_df) == collect_normalized(events_df)
