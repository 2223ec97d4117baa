"""String comparison helpers. Text is normalized for matching only; stored values never change."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    regexp_replace,
    rtrim,
    substring,
    trim,
    upper,
)

from footfall.functions.columns import ColumnOrName, to_column


def is_blank(text: ColumnOrName) -> Column:
    """Check for null, empty or only characters up to U+0020. A no-break space is not blank."""
    return to_column(text).isNull() | ~to_column(text).rlike(r"[^\x00-\x20]")


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that `text` is neither null nor empty."""
    return to_column(text).isNotNull() & (to_column(text) != "")


def normalize_event_type(event_type: ColumnOrName = "event_type") -> Column:
    """Return the canonical event type used for matching: upper-cased but not trimmed."""
    return upper(event_type)


def is_event_type(*event_types: str) -> Column:
    """Check whether the row's `event_type` is one of the given canonical types."""
    return normalize_event_type().isin(*event_types)


def fold_case(text: ColumnOrName) -> Column:
    """Upper-case and right-trim `text` to emulate a case-insensitive PAD SPACE collation."""
    return upper(rtrim(text))


def trim_blanks(text: ColumnOrName) -> Column:
    """Strip leading and trailing characters up to U+0020."""
    return btrim(to_column(text), lit("".join(map(chr, range(0x21)))))


def normalize_search_query(query: ColumnOrName) -> Column:
    """Lower-case and trim a search query, collapsing whitespace to single spaces."""
    return trim(regexp_replace(lower(query), r"[\x00-\x20]+", " "))


def hex_sample(text: ColumnOrName, length: int) -> Column:
    """Hex-encode the UTF-8 bytes of the first `length` code points, to inspect the encoding."""
    return F.hex(substring(text, 1, length))
