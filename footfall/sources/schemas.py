"""Schemas of the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the named columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A single user action, as reported by the client.
EVENT_SCHEMA = build_schema(
    user_id=TEXT,
    event_type=TEXT,
    source=TEXT,
    event_time=TIME,
    event_data=TEXT,
    session_id=TEXT,
    device_info=TEXT,
    ip_address=TEXT,
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)

# A record's position in the message log.
LOG_POSITION_SCHEMA = build_schema(topic=TEXT, partition_no=INT, offset_no=BIGINT)
LOG_POSITION_COLUMNS = tuple(LOG_POSITION_SCHEMA.names)
LOG_PARTITION_COLUMNS = ("topic", "partition_no")

STORED_EVENTS_SCHEMA = build_schema(
    build_schema(id=BIGINT),
    EVENT_SCHEMA,
    build_schema(processed_time=TIME),
    LOG_POSITION_SCHEMA,
)
REQUIRED_COLUMNS = (
    "id",
    "user_id",
    "event_type",
    "source",
    "event_time",
    "processed_time",
)

# Maximum length of each text column in the serving database, in code points.
TEXT_LIMITS = {
    "user_id": 100,
    "event_type": 50,
    "source": 50,
    "session_id": 100,
    "device_info": 255,
    "ip_address": 50,
}

TABLE_SCHEMAS = {
    "stored_events": STORED_EVENTS_SCHEMA,
    "legacy_events": build_schema(
        build_schema(id=BIGINT), EVENT_SCHEMA, created_at=TIME, updated_at=TIME
    ),
    "topic_records": build_schema(
        LOG_POSITION_SCHEMA, logged_at=TIME, msg_key=TEXT, msg_value=TEXT
    ),
    "offset_commits": build_schema(
        topic=TEXT, partition_no=INT, next_offset=BIGINT, committed_at=TIME
    ),
    "collect_requests": build_schema(
        request_id=BIGINT,
        received_at=TIME,
        endpoint=TEXT,
        forwarded_for=TEXT,
        remote_addr=TEXT,
        body=TEXT,
    ),
    "send_receipts": build_schema(
        request_id=BIGINT,
        event_pos=INT,
        event_type=TEXT,
        sent_at=TIME,
        finished_at=TIME,
        error_text=TEXT,
    ),
    "query_requests": build_schema(
        request_id=BIGINT,
        requested_at=TIME,
        kind=TEXT,
        user_id=TEXT,
        event_type=TEXT,
        start_time=TIME,
        end_time=TIME,
        period_text=TEXT,
        row_limit=INT,
        page_no=INT,
    ),
    "cursor_requests": build_schema(
        request_id=BIGINT,
        requested_at=TIME,
        event_type=TEXT,
        after_time=TIME,
        after_id=BIGINT,
        row_limit=INT,
    ),
}
