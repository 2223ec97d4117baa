"""The event wire format: one JSON object per event, used in client requests and topic messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    exists,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    size,
    substr,
    to_json,
    try_variant_get,
    when,
    zip_with,
)

from footfall.functions import strict_json
from footfall.functions.columns import (
    MICROSECOND_JSON_OPTIONS,
    ColumnOrName,
    any_of,
    to_column,
    with_columns_no_pushdown,
    bind_once,
    record,
)
from footfall.functions.text import is_blank

# Maps each event text column to its wire field name.
TEXT_FIELDS = {
    "user_id": "userId",
    "event_type": "eventType",
    "source": "source",
    "session_id": "sessionId",
    "device_info": "deviceInfo",
    "ip_address": "ipAddress",
}
_SCALAR_WIRE_FIELDS = (*TEXT_FIELDS.values(), "eventTime")
WIRE_FIELDS = (*_SCALAR_WIRE_FIELDS, "eventData")
_EVENT_SCHEMA = strict_json.build_object_schema(_SCALAR_WIRE_FIELDS, ["eventData"])

# Maps each required column to the error returned to the client when it is blank.
REQUIRED_TEXT_ERRORS = {
    "user_id": "User ID cannot be empty",
    "event_type": "Event type cannot be empty",
    "source": "Source cannot be empty",
}
MISSING_TIME_ERROR = "Event time cannot be null"

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?\z"

# Sentinel `event_pos` for a request body that cannot be parsed into events.
WHOLE_BODY_INDEX = -1


def decode_messages(df: DataFrame, message_col: str = "msg_value") -> DataFrame:
    """Decode one wire event per row, adding the event columns and `well_formed`."""
    parsed = _with_parsed_events(df, _wrap_in_json_array(message_col))
    event = when(size("_events") == 1, get("_events", 0))
    return _with_event_columns(parsed.select(*df.columns, event.alias("_event")))


def decode_request_bodies(df: DataFrame, body_col: str, is_batch: Column) -> DataFrame:
    """Decode request bodies and explode them into one row per event.

    A body must be a JSON array if `is_batch` is true, otherwise a single JSON object. `event_pos`
    is the event's index in the body. Any other body yields one malformed row at `WHOLE_BODY_INDEX`.
    """
    parsed = _with_parsed_events(
        df, when(is_batch, col(body_col)).otherwise(_wrap_in_json_array(body_col))
    )
    is_single_object = (size("_events") == 1) & col(body_col).rlike(r"\A\s*\{")
    is_parseable = isnotnull("_events") & (is_batch | is_single_object)
    bodies = parsed.select(
        *df.columns, when(is_parseable, col("_events")).alias("_events")
    )
    events = bodies.withColumn("_unreadable", isnull("_events")).select(
        *df.columns,
        "_unreadable",
        posexplode_outer("_events").alias("event_pos", "_event"),
    )
    event_pos = when(col("_unreadable"), WHOLE_BODY_INDEX).otherwise(col("event_pos"))
    indexed_events = events.select(*df.columns, event_pos.alias("event_pos"), "_event")
    return _with_event_columns(indexed_events.filter(isnotnull("event_pos")))


def is_valid_event() -> Column:
    """Check that a decoded event is well-formed and has a non-blank user ID, type and source."""
    return col("well_formed") & ~any_of(map(is_blank, REQUIRED_TEXT_ERRORS))


def build_error(field: str, message: str) -> Column:
    """Build a (field, message) validation error struct."""
    return record(field=lit(field), message=lit(message))


def errors(require_time: bool = False) -> Column:
    """Return all validation errors for a decoded event as an array of (field, message) structs."""
    checks = [
        when(is_blank(name), build_error(TEXT_FIELDS[name], message))
        for name, message in REQUIRED_TEXT_ERRORS.items()
    ]
    if require_time:
        checks.append(
            when(
                col("event_time").isNull(), build_error("eventTime", MISSING_TIME_ERROR)
            )
        )
    malformed = array(build_error("event", "Malformed"))
    return when(col("well_formed"), array_compact(array(*checks))).otherwise(malformed)


def is_empty_message(message: ColumnOrName) -> Column:
    """Check whether a message is null, empty or the JSON literal null."""
    return to_column(message).isNull() | to_column(message).rlike(
        r"\A([ \t\r\n]*null[ \t\r\n]*)?\z"
    )


def encode_event(payload: ColumnOrName = "event_data") -> Column:
    """Serialize the row's event as wire JSON. `payload` must be a JSON object string or null.

    The payload is inserted verbatim to preserve numeric precision.
    """
    fields = {wire_name: name for name, wire_name in TEXT_FIELDS.items()}
    options = {**MICROSECOND_JSON_OPTIONS, "ignoreNullFields": "false"}
    scalars_json = to_json(record(**fields, eventTime="event_time"), options)
    return concat(
        lit('{"eventData":'),
        coalesce(to_column(payload), lit("null")),
        lit(","),
        substr(scalars_json, lit(2)),
    )


def with_wire_json(events: DataFrame, output_col: str) -> DataFrame:
    """Add each stored event's wire JSON. Payloads that are not JSON objects are encoded as null."""
    payload = strict_json.sanitize_for_parsing("event_data")
    parsed_payload = strict_json.parse(payload, strict_json.build_object_schema())
    flagged = strict_json.with_parsed_column(
        events, "_is_object", parsed_payload.isNotNull()
    )
    valid_payload = when(col("_is_object"), col("event_data"))
    return flagged.withColumn(output_col, encode_event(valid_payload)).drop(
        "_is_object"
    )


def _wrap_in_json_array(json_col: str) -> Column:
    return concat(lit("["), json_col, lit("]"))


def _with_parsed_events(df: DataFrame, json_array: Column) -> DataFrame:
    """Parse a JSON array into an `_events` column, which is null for any other input.

    An element is null if it is not an object, or if a scalar field contains an object or array.
    """
    sanitized = strict_json.sanitize_for_parsing("_sent", exact=True)
    json_df = with_columns_no_pushdown(
        df.withColumn("_sent", json_array), _text=sanitized
    ).drop("_sent")
    quoted = strict_json.quote_numbers("_text", list(TEXT_FIELDS.values()))
    json_df = with_columns_no_pushdown(json_df, _quoted=quoted)
    fast_path = when(col("_quoted") == col("_text"), _parse_fast_path("_text"))
    parsed_events = coalesce(fast_path, _parse_fallback("_text", "_quoted"))
    return strict_json.with_parsed_column(json_df, "_events", parsed_events).drop(
        "_text", "_quoted"
    )


def _parse_fast_path(json_col: str) -> Column:
    """Parse the common case; return null unless all elements are objects with unambiguous scalars."""

    def has_ambiguous_scalar(event: Column) -> Column:
        return any_of(
            strict_json.looks_nested(event[name]) for name in _SCALAR_WIRE_FIELDS
        )

    events = strict_json.parse(json_col, f"array<{_EVENT_SCHEMA}>")
    return bind_once(
        events, lambda parsed: when(~exists(parsed, has_ambiguous_scalar), parsed)
    )


def _parse_fallback(json_col: str, quoted_col: str) -> Column:
    """Parse events as variants, reading scalars from `quoted_col` to keep numeric IDs verbatim.

    The payload is read from `json_col`, because payload fields with the same names must stay numeric.
    """

    def build_event(value: Column, quoted_value: Column) -> Column:
        scalars = array(
            *(strict_json.member(value, name) for name in _SCALAR_WIRE_FIELDS)
        )
        fields = try_variant_get(coalesce(quoted_value, value), "$", _EVENT_SCHEMA)
        payload = strict_json.member(value, "eventData")
        event = bind_once(fields, lambda parsed: parsed.withField("eventData", payload))
        return when(~exists(scalars, strict_json.is_container), event)

    values = strict_json.parse(json_col, "array<variant>")
    quoted_values = strict_json.parse(nullif(quoted_col, json_col), "array<variant>")
    return zip_with(values, coalesce(quoted_values, array()), build_event)


def _with_event_columns(df: DataFrame) -> DataFrame:
    """Flatten the `_event` struct into the event columns and add `well_formed`."""
    event = col("_event")
    raw_time = event["eventTime"]
    payload = event["eventData"]
    parsed = with_columns_no_pushdown(
        df,
        event_time=when(
            raw_time.rlike(_TIMESTAMP_PATTERN), raw_time.try_cast("timestamp_ntz")
        ),
        _has_payload=strict_json.is_object(payload),
    )
    well_formed = (
        event.isNotNull()
        & (raw_time.isNull() | isnotnull("event_time"))
        & (col("_has_payload") | strict_json.is_absent(payload))
    )
    return parsed.select(
        *(name for name in df.columns if name != "_event"),
        *(event[wire_name].alias(name) for name, wire_name in TEXT_FIELDS.items()),
        "event_time",
        when(col("_has_payload"), strict_json.object_text(payload)).alias("event_data"),
        well_formed.alias("well_formed"),
    )
