"""Line-level quality filtering, using only built-in Spark functions.

Lines that fail the punctuation, navigation or boilerplate rules are removed. A document is rejected
if this removes too much of its text, so a good article with menus is kept while a page made up of
menus is dropped. Very short and highly repetitive texts are also rejected.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.arguments import require_fraction, require_positive
from footfall.functions.columns import with_columns_no_pushdown, bind_once, record
from footfall.llm.corpus import temp_column_name, with_struct_fields, with_text
from footfall.llm.words import (
    grams,
    has_word,
    split_lines,
    null_to_empty,
    split_on_whitespace,
)

# Navigation link labels, matched against the whole line.
NAVIGATION_LINES = (
    "back to top",
    "home",
    "log in",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)

# Phrases that mark a short line as site boilerplate.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
    "we use cookies",
)

_POSITION_BITS = 31

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SEPARATOR_PATTERN = r"[|•·›→]|\s[>»/]\s"
_REPEATED_PUNCTUATION_PATTERN = r"[!?#*$%&~^=]{2,}"
_SENTENCE_END_PATTERN = r"[.!?…。！？؟।][\"'”’»)\]]*+"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality checks."""

    min_words: int = 10
    max_repeat_percent: int = 20
    repeat_window: int = 5
    max_lost_share: float = 0.4
    max_marks_per_word: float = 0.25
    short_line_chars: int = 120

    def __post_init__(self):
        require_positive(repeat_window=self.repeat_window)
        require_fraction(max_lost_share=self.max_lost_share)


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics, the cleaned text and pass/fail flags for each full `text`.

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` (words in n-grams
      that occur more than once) are computed on the original text;
    - `base_failed` is true if it has too few words or too many repeated words;
    - `failed_lines` holds the `line_no` and `rule` of each line omitted from `clean_text`, and
      `lost_share` is the fraction of characters removed;
    - `kept` is true if the text passed the base checks and `lost_share` is within the limit.

    A null text is treated as empty and has no words, so it is rejected. Blank lines are preserved.
    Rows are assessed independently, and existing columns with these names are overwritten.
    """
    return with_struct_fields(docs, _assess_text(null_to_empty("text"), rules))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with their input columns and cleaned `text`."""
    temp_col = temp_column_name(docs)
    assessed = with_columns_no_pushdown(
        docs, **{temp_col: _assess_text(null_to_empty("text"), rules)}
    )
    return with_text(
        assessed.filter(col(temp_col).kept), col(temp_col).clean_text
    ).drop(temp_col)


def _assess_text(text: Column, rules: QualityRules) -> Column:
    def assess_line(line: Column, line_no: Column) -> Column:
        return record(line=line, line_no=line_no, rule=_first_failed_rule(line, rules))

    def compute_metrics(parsed: Column) -> Column:
        non_blank_lines = F.filter(parsed.lines.line, lambda line: has_word(line))
        passed_lines = F.filter(parsed.lines, lambda line: line.rule.isNull())
        failed_lines = F.filter(parsed.lines, lambda line: line.rule.isNotNull())
        counts = dict(
            n_words=size(parsed.words),
            word_chars=length(array_join(parsed.words, "")),
            n_symbols=regexp_count(text, lit(_SYMBOL_PATTERN)),
            n_dup_lines=bind_once(non_blank_lines, _count_duplicates),
            n_repeat_words=_count_repeated_words(parsed.words, rules.repeat_window),
        )
        return record(
            **{name: count.cast("bigint") for name, count in counts.items()},
            clean_text=array_join(passed_lines.line, "\n"),
            failed_lines=transform(failed_lines, lambda line: line.dropFields("line")),
        )

    def apply_thresholds(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
        )
        base_failed = (metrics.n_words < rules.min_words) | is_repetitive
        removed_chars = length(text) - length(metrics.clean_text)
        removed_fraction = zeroifnull(try_divide(removed_chars, length(text)))
        return (
            metrics.withField("lost_share", removed_fraction)
            .withField("base_failed", base_failed)
            .withField(
                "kept", ~base_failed & (removed_fraction <= rules.max_lost_share)
            )
        )

    parsed = record(
        words=split_on_whitespace(text), lines=transform(split_lines(text), assess_line)
    )
    return bind_once(bind_once(parsed, compute_metrics), apply_thresholds)


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes."""

    def exceeds_max_density(pattern: str) -> Column:
        max_matches = rules.max_marks_per_word * size(split_on_whitespace(line))
        return bind_once(
            regexp_count(line, lit(pattern)), lambda n: (n > 1) & (n > max_matches)
        )

    is_short = length(line) <= rules.short_line_chars
    is_nav_link = is_short & line.rlike(
        rf"(?iU)^\W*+(?:{_build_alternation_pattern(NAVIGATION_LINES)})\W*$"
    )
    is_boilerplate = is_short & line.rlike(
        rf"(?i)\b(?:{_build_alternation_pattern(BOILERPLATE_PHRASES)})\b"
    )
    # Long lines may have text after their last sentence; short lines need terminal punctuation.
    is_prose = when(
        is_short, line.rlike(rf"(?:{_SENTENCE_END_PATTERN}|:)\s*$")
    ).otherwise(line.rlike(rf"{_SENTENCE_END_PATTERN}(?![\x21-\x7E])"))
    return (
        when(~has_word(line), None)
        .when(is_nav_link | exceeds_max_density(_SEPARATOR_PATTERN), "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(
            ~is_prose | exceeds_max_density(_REPEATED_PUNCTUATION_PATTERN),
            "punctuation",
        )
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams of `ngram_size` words that occur more than once.

    Each n-gram's hash (high bits) and position (low bits) are packed into an integer, and sorting
    these finds the few candidate duplicates. Only the candidates are sorted and compared by text.
    """

    def pack_ngram(ngram: Column, position: Column) -> Column:
        return shiftleft(xxhash64(ngram), _POSITION_BITS).bitwiseOR(position)

    def unpack_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return record(
            text=array_join(F.slice(words, position + 1, ngram_size), " "),
            place=position,
        )

    packed_ngrams = transform(grams(words, ngram_size), pack_ngram)
    candidates = _keep_duplicates(
        packed_ngrams, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    duplicates = _keep_duplicates(
        transform(candidates, unpack_ngram), lambda ngram: ngram.text
    )
    positions = transform(
        duplicates.place, lambda start: sequence(start, start + ngram_size - 1)
    )
    return size(array_distinct(flatten(positions)))


def _keep_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the values whose `key` occurs more than once. `key` must be their leading sort key."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_adjacent_duplicate(value: Column, index: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, index - 1)), key(get(sorted_values, index + 1))
            )

        return F.filter(sorted_values, has_adjacent_duplicate)

    return bind_once(sort_array(values), filter_sorted)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _build_alternation_pattern(phrases: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, phrases))
