"""Parse free-form payloads into typed tables, one per event family."""

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    regexp_replace,
    size,
    substring_index,
    when,
)

from footfall.catalog import job
from footfall.functions.columns import record
from footfall.functions.text import is_event_type
from footfall.operators.payload import with_payload_fields
from footfall.operators.reports import union_sections
from footfall.sources.event_table import (
    DATED_EVENTS_SCHEMA,
    FILE_SORT_COLUMNS,
    read_events,
)
from footfall.sources.storage import Folder, resolve_output_dir
from footfall.sources.tables import (
    prepare_partitioned_write,
    write_partitioned,
    write_table,
)

_INTEGER_PATTERN = r"-?[0-9]{1,9}"


class FieldSpec(NamedTuple):
    """A payload field's optional validation regex and a parser for each of its output columns."""

    form: str | None
    columns: Mapping[str, Callable[[Column], Column]]


def _text(name: str) -> FieldSpec:
    return FieldSpec(None, {name: lambda text: text})


def _make_integer_field(name: str) -> FieldSpec:
    return FieldSpec(_INTEGER_PATTERN, {name: lambda text: text.cast("int")})


def _make_coordinate_parser(part_index: int) -> Callable[[Column], Column]:
    return lambda text: substring_index(text, ",", part_index).cast("int")


def _parse_decimal_amount(text: Column) -> Column:
    # The input can have any number of decimal places. Truncate to three, which is all rounding needs.
    return regexp_replace(text, r"(\.\d{3})\d+", "$1").cast("decimal(12,2)")


FIELD_SPECS = {
    "page": _text("page"),
    "referrer": _text("referrer"),
    "duration": _make_integer_field("duration"),
    "element": _text("element"),
    "position": FieldSpec(
        f"{_INTEGER_PATTERN},{_INTEGER_PATTERN}",
        {"x": _make_coordinate_parser(1), "y": _make_coordinate_parser(-1)},
    ),
    "query": _text("query"),
    "results": _make_integer_field("results"),
    "product_id": _text("product_id"),
    "amount": FieldSpec(
        rf"{_INTEGER_PATTERN}(?:\.[0-9]++)?", {"amount": _parse_decimal_amount}
    ),
    "action": _text("action"),
}

# Maps each family to its event types and payload fields. "other" is the catch-all.
EVENT_FAMILIES = {
    "pageview": (["PAGE_VIEW"], ["page", "referrer", "duration"]),
    "click": (["CLICK", "BUTTON_CLICK", "LINK_CLICK"], ["element", "position"]),
    "search": (["SEARCH"], ["query", "results"]),
    "purchase": (["PURCHASE"], ["product_id", "amount"]),
    "other": ([], ["action"]),
}


@job
def typed_payload_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the events with typed payload fields to `pageview_events`, `click_events` and so on.

    Values that fail validation become null, and their raw text is written to `unconverted_values`.
    A rerun overwrites the tables. Returns every event with the columns of all families.
    """
    output_folder = Folder(spark, resolve_output_dir(spark, out_dir, "typed-payloads"))
    # Parse the payloads once and stage them by family, so each table reads only its own partition.
    staging_folder = Folder(spark, resolve_output_dir(spark, None, "typed-payloads"))
    typed_events = with_typed_fields(read_events(spark, data_dir))
    typed_events = write_partitioned(
        typed_events, staging_folder.claim("typed"), "family"
    )
    write_table(
        typed_events.select("id", inline("unconverted")),
        output_folder / "unconverted_values",
    )
    tables = {}
    for family, (_, fields) in EVENT_FAMILIES.items():
        family_events = typed_events.filter(col("family") == family)
        projected = family_events.select(
            *DATED_EVENTS_SCHEMA.names, *_get_field_columns(fields), "bad_values"
        )
        partitioned = prepare_partitioned_write(
            projected, "event_date", FILE_SORT_COLUMNS
        )
        tables[family] = write_partitioned(
            partitioned, output_folder / f"{family}_events", "event_date"
        )
    staging_folder.release("typed")
    return union_sections("family", **tables).select(
        "id",
        "family",
        "user_id",
        "event_time",
        *_get_field_columns(FIELD_SPECS),
        "bad_values",
    )


def with_typed_fields(events: DataFrame) -> DataFrame:
    """Add `family`, typed columns, invalid values (`unconverted`) and their count (`bad_values`)."""
    family = lit("other")
    for family_name, (event_types, _) in EVENT_FAMILIES.items():
        family = when(is_event_type(*event_types), family_name).otherwise(family)
    typed_columns, parse_errors = {}, []
    for family_name, (_, fields) in EVENT_FAMILIES.items():
        for field in fields:
            pattern, parsers = FIELD_SPECS[field]
            text = when(col("family") == family_name, col(field))
            if pattern:
                is_valid = text.rlike(rf"\A{pattern}\z")
                parse_errors.append(
                    when(~is_valid, record(field=lit(field), original_text=text))
                )
                text = when(is_valid, text)
            typed_columns |= {column: parse(text) for column, parse in parsers.items()}
    return (
        with_payload_fields(events.withColumn("family", family), *FIELD_SPECS)
        .withColumns(
            {**typed_columns, "unconverted": array_compact(array(*parse_errors))}
        )
        .select(*events.columns, "family", *typed_columns, "unconverted")
        .withColumn("bad_values", size("unconverted"))
    )


def _get_field_columns(fields: Iterable[str]) -> list[str]:
    return [column for field in fields for column in FIELD_SPECS[field].columns]
