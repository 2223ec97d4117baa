"""Column expressions that split text into words, lines and n-grams. Null is treated as empty."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    greatest,
    lit,
    regexp_extract_all,
    split,
    translate,
)

from footfall.functions.columns import ColumnOrName, to_column

# Matches any character except ASCII whitespace.
NON_SPACE_PATTERN = r"[^\x20\x09-\x0D]"

# Word characters for punctuation-insensitive matching: a-z, 0-9 or any non-ASCII character.
WORD_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return coalesce(to_column(text), lit(""))


def split_on_whitespace(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace, preserving case and punctuation."""
    return regexp_extract_all(null_to_empty(text), lit(f"{NON_SPACE_PATTERN}+"), 0)


def split_normalized_words(text: ColumnOrName) -> Column:
    """Lowercase A-Z and split text into words on non-alphanumeric ASCII characters."""
    lowercased = translate(
        null_to_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(f"{WORD_CHAR_PATTERN}+"), 0)


def split_lines(text: ColumnOrName) -> Column:
    """Split text on line feeds. Joining the result with line feeds restores the text."""
    return split(null_to_empty(text), "\n")


def has_word(text: ColumnOrName) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return null_to_empty(text).rlike(NON_SPACE_PATTERN)


def grams(words: Column, size: int) -> Column:
    """Return all n-grams of `size` words in order, as structs with fields `w0`, `w1`, ..."""
    num_ngrams = greatest(F.size(words) - size + 1, lit(0))
    return arrays_zip(
        *(F.slice(words, n + 1, num_ngrams).alias(f"w{n}") for n in range(size))
    )
