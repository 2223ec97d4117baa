"""Profile the structure of schemaless JSON payloads."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace

from footfall.catalog import job
from footfall.functions import json_scan
from footfall.functions.columns import alias_columns
from footfall.operators.ranking import count_by
from footfall.session import register_module_by_value
from footfall.sources.event_table import read_events
from footfall.sources.schemas import BIGINT, TEXT, build_schema

PROFILE_SCHEMA = build_schema(
    event_type=TEXT,
    json_path=TEXT,
    json_kind=TEXT,
    value_count=BIGINT,
    event_count=BIGINT,
)

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

# Reduce a payload to its shape: keep keys, empty other strings and cut numbers to their first digit.
# Only valid JSON content is removed, so a shape is invalid if and only if its payload is.
_STRING_CONTENT_PATTERN = r"""(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"""
_SHAPE_TOKEN_PATTERN = rf'(")(?:{_STRING_CONTENT_PATTERN}(")(?!\s*+:)|({_STRING_CONTENT_PATTERN}"))|([1-9])\d*+'


@job
def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON paths and value types in each event type's payloads, at any depth."""
    return profile_payloads(read_events(spark, data_dir))


def profile_payloads(events: DataFrame) -> DataFrame:
    """Count values, and the events containing them, per event type, JSON path and JSON type.

    Payloads are first reduced to their shapes and counted in the JVM. Column expressions cannot
    recurse to arbitrary depth, so the much smaller set of distinct shapes is traversed in Python.
    """
    register_module_by_value(__name__)
    register_module_by_value(json_scan.__name__)
    shape = regexp_replace("event_data", _SHAPE_TOKEN_PATTERN, "$1$2$3$4").alias(
        "shape"
    )
    return (
        count_by(events, "event_type", shape)
        .mapInArrow(_count_paths, PROFILE_SCHEMA)
        .groupBy("event_type", "json_path", "json_kind")
        .agg(
            *alias_columns(
                value_count=F.sum("value_count"), event_count=F.sum("event_count")
            )
        )
    )


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_refuse)
    for batch in batches:
        value_counts, event_counts = Counter(), Counter()
        for event_type, shape, count in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            for (path, json_type), occurrences in Counter(
                _iter_json_paths(shape, decoder)
            ).items():
                value_counts[event_type, path, json_type] += occurrences * count
                event_counts[event_type, path, json_type] += count
        rows = [(*key, total, event_counts[key]) for key, total in value_counts.items()]
        if rows:
            yield pa.record_batch(list(zip(*rows)), names=PROFILE_SCHEMA.names)


def _iter_json_paths(
    text: str | None, decoder: json.JSONDecoder
) -> Iterator[tuple[str, str]]:
    """Yield the path and JSON type of every value in a payload."""
    if text is None:
        yield "$", "absent"
        return
    try:
        stack = [("$", _decode_json(text, decoder))]
    except ValueError:
        yield "$", "invalid"
        return
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPE_NAMES[type(value)]
        if isinstance(value, dict):
            stack.extend((f"{path}.{key}", child) for key, child in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", element) for element in value)


def _decode_json(text: str, decoder: json.JSONDecoder) -> object:
    """Decode JSON text. If nesting exceeds the recursion limit, scalars keep only their types."""
    with suppress(RecursionError):
        return decoder.decode(text)
    constructors = {"{": dict, "[": list} | {
        json_type: type_ for type_, json_type in _JSON_TYPE_NAMES.items()
    }
    parents, key = [[]], None
    for token_type, depth, start, end in json_scan.scan(text):
        if token_type == "name":
            key = decoder.decode(text[start:end])
        elif token_type in constructors:
            parent = parents[depth]
            value = constructors[token_type]()
            if isinstance(parent, dict):
                parent[key] = value
            else:
                parent.append(value)
            parents[depth + 1 :] = [value]
    return parents[0][0]


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
