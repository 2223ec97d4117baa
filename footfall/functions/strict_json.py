"""Strict reading of JSON text inside the JVM.

Reading an object straight into a struct of strings is fast, but hides whether a member was a
string at all. Reading it as a variant tells everything and costs several times as much. Callers
take the first way, and the second only for the texts that the first leaves in doubt.

Spark's parser refuses very deep texts and very long numbers, and rounds some numbers. Callers pass
a text through `within_limits` first, which sends just the few such texts to Python.
"""

import re
import secrets
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    is_variant_null,
    lit,
    make_valid_utf8,
    map_keys,
    octet_length,
    regexp_count,
    regexp_replace,
    schema_of_variant,
    to_json,
    try_variant_get,
    when,
)

from footfall.functions import json_scan
from footfall.functions.columns import (
    ColumnOrName,
    to_column,
    with_columns_no_pushdown,
    bind_once,
)
from footfall.session import register_module_by_value

# The parser stops at 1,000 levels, at 1,000 digits and at names of 50,000 characters.
_SAFE_DEPTH = 500
_LONG_NUMBER_OR_KEY_PATTERN = r'(?<!\d)\d{300}|"[^"]{50000}'

# What a variant may not give back with the same value: an exponent, many digits, a surrogate.
_LOSSY_VALUE_PATTERN = r"[:,\[\\](?:\s*+-?(?:[\d.]{38}|[\d.]++[eE])|u[dD][89a-fA-F])"

# A member whose number Spark may write back differently: any but a short, plain integer.
_REFORMATTED_NUMBER_PATTERN = r":(?<!\d:)\s*+(?:-0|-?\d++[.eE]|-?\d{19})"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# A name that no sender can know. It never reaches a result.
_RAW_JSON_KEY = f"seal_{secrets.token_hex(8)}"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Let the last value count where a name repeats in an object. Only a setting can do that."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def sanitize_for_parsing(text: str, exact: bool = False) -> Column:
    """The text of a column in a form that `parse` can read, whatever its depth and its numbers.

    The outer two levels read as in the text itself. With `exact`, `object_text` gives each object
    just below them back with the very value that it had.
    """
    register_module_by_value(json_scan.__name__)
    text, seal = col(text), _RAW_JSON_KEY

    def outlines(texts: pa.Array) -> pa.Array:
        found = (
            one and json_scan.truncate_nesting(one, seal) for one in texts.to_pylist()
        )
        return texts if texts.null_count == len(texts) else pa.array(found, texts.type)

    is_long = octet_length(text) >= 2 * _SAFE_DEPTH
    doubtful = is_long & (_may_be_deep(text) | text.rlike(_LONG_NUMBER_OR_KEY_PATTERN))
    if exact:
        doubtful |= text.rlike(_LOSSY_VALUE_PATTERN)
    outlined = arrow_udf(outlines, "string")(when(doubtful, make_valid_utf8(text)))
    return coalesce(outlined, text)


def parse(text: ColumnOrName, kind: str = "variant") -> Column:
    """The text as a value of the given type; null unless it is exactly one such JSON value.

    Spark's parser ignores whatever follows the first value. The text is therefore parsed as the
    first member of an object, and counts only if the seal comes back as the second and last.
    """

    def unsealed(parsed: Column) -> Column:
        is_whole = parsed["fault"].isNull() & (
            map_keys(parsed[_RAW_JSON_KEY]) == lit(["", _RAW_JSON_KEY])
        )
        return when(is_whole, parsed[_RAW_JSON_KEY][""])

    sealed = concat(
        lit(f'{{"{_RAW_JSON_KEY}":{{"":'),
        to_column(text),
        lit(f',"{_RAW_JSON_KEY}":null}}}}'),
    )
    schema = f"{_RAW_JSON_KEY} map<string, {kind}>, fault string"
    return bind_once(from_json(sealed, schema, _STRICT_JSON_OPTIONS), unsealed)


def with_parsed_column(rows: DataFrame, name: str, reading: Column) -> DataFrame:
    """Add a column that is made with `parse`, so that each text is parsed only once."""
    allow_duplicate_keys(rows.sparkSession)
    return with_columns_no_pushdown(
        rows.withColumn("_reading", reading), **{name: "_reading"}
    ).drop("_reading")


def with_json(rows: DataFrame, name: str, text: str) -> DataFrame:
    """Add column `name`: the text as a variant, or null unless it is exactly one JSON value."""
    return with_parsed_column(rows, name, parse(sanitize_for_parsing(text)))


def build_object_schema(
    as_text: Sequence[str] = (), as_json: Sequence[str] = ()
) -> str:
    """The type that reads some members of an object as strings and others as variants."""
    kinds = dict.fromkeys(as_text, "string") | dict.fromkeys(as_json, "variant")
    return f"struct<{', '.join(f'`{name}`: {kind}' for name, kind in kinds.items())}>"


def looks_nested(text: Column) -> Column:
    """Whether a member that was read as a string may really be an object or an array."""
    return text.isNotNull() & (text.startswith("{") | text.startswith("["))


def elements(value: ColumnOrName) -> Column:
    """The elements of a JSON array; null for any other value."""
    return try_variant_get(value, "$", "array<variant>")


def member(value: ColumnOrName, name: str, kind: str = "variant") -> Column:
    """One member of a JSON object; null if it is missing or the value is no object."""
    return try_variant_get(value, f"$['{name}']", kind)


def object_keys(value: ColumnOrName) -> Column:
    """The distinct top-level names of a JSON object; null for any other value."""
    return map_keys(try_variant_get(value, "$", "map<string, variant>"))


def is_object(value: ColumnOrName) -> Column:
    """Whether the value is a JSON object."""
    return try_variant_get(value, "$", build_object_schema()).isNotNull()


def is_container(value: ColumnOrName) -> Column:
    """Whether the value is a JSON object or array."""
    return is_object(value) | elements(value).isNotNull()


def is_string(value: ColumnOrName) -> Column:
    """Whether the value is a JSON string."""
    return schema_of_variant(value) == "STRING"


def is_absent(value: ColumnOrName) -> Column:
    """Whether the value is missing or JSON null."""
    return to_column(value).isNull() | is_variant_null(value)


def scalar_text(value: ColumnOrName) -> Column:
    """A string, number or boolean as its text; null for any other value."""
    return when(~is_container(value), try_variant_get(value, "$", "string"))


def object_text(value: ColumnOrName) -> Column:
    """An object as JSON text; as it was written, if `within_limits` has set it aside."""
    return coalesce(member(value, _RAW_JSON_KEY, "string"), to_json(value))


def quote_numbers(text: ColumnOrName, names: Sequence[str]) -> Column:
    """JSON text in which the numbers under the given names are sure to read as they are written.

    Spark keeps a number's value but not its spelling, and would make one id of 1.5 and 1.50.
    In the few texts that hold such a number, those under the names are turned into strings.
    """
    text = to_column(text)
    alternatives = "|".join(map(re.escape, names))
    numbers = rf'("(?:{alternatives})"\s*:\s*)({json_scan.NUMBER_PATTERN})'
    quoted = regexp_replace(text, numbers, '$1"$2"')
    return when(text.rlike(_REFORMATTED_NUMBER_PATTERN), quoted).otherwise(text)


def _may_be_deep(text: Column) -> Column:
    """Whether many brackets are left once the innermost few levels have been taken away."""
    opening = regexp_count(text, lit(r"[\[{]"))
    brackets = regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"?|[^\[\]{}"]++', "")
    for _ in range(6):
        brackets = regexp_replace(brackets, r"\[\]|\{\}", "")
    return (opening >= _SAFE_DEPTH) & (octet_length(brackets) >= 2 * _SAFE_DEPTH)
