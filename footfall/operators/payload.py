"""Field extraction from the free-form payload of stored events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_parse_json, when

from footfall.functions import strict_json
from footfall.functions.columns import with_columns_no_pushdown


def with_payload_fields(
    events: DataFrame, *names: str, as_json: Sequence[str] = ()
) -> DataFrame:
    """Add one string column per named top-level field of `event_data`, parsing it only once.

    A field is null unless the payload is a JSON object and the field is a string, number or
    boolean. The fields in `as_json` are added as variants, for callers that need their JSON type.
    """
    events = with_columns_no_pushdown(
        events, _payload=strict_json.sanitize_for_parsing("event_data")
    )
    quoted_json = strict_json.quote_numbers("_payload", names)
    parse_expr = strict_json.parse(
        quoted_json, strict_json.build_object_schema(names, as_json)
    )
    fields = {name: col("_fields")[name] for name in (*names, *as_json)}
    for name in names:
        fast_path = fields[name]
        fallback = strict_json.scalar_text(
            strict_json.member(try_parse_json("_payload"), name)
        )
        fields[name] = when(strict_json.looks_nested(fast_path), fallback).otherwise(
            fast_path
        )
    parsed_events = strict_json.with_parsed_column(events, "_fields", parse_expr)
    return parsed_events.withColumns(fields).drop("_payload", "_fields")


def filter_by_payload_fields(events: DataFrame, *names: str) -> DataFrame:
    """Return the events that have all the named payload fields, with a string column for each."""
    return with_payload_fields(events, *names).dropna(subset=list(names))
