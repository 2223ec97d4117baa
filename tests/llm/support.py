"""Helpers for building small test corpora. All test texts, pages and addresses are synthetic."""

import re
import string

from tests.support.rows import table

DOCUMENT_COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, texts):
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def collect_sorted(df, key="doc_id"):
    """Collect the DataFrame and return its rows sorted by the key column."""
    return sorted(df.collect(), key=lambda row: row[key])


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def words(rng, count, alphabet=string.ascii_lowercase):
    """Generate random words from a vocabulary large enough to avoid accidental 5-gram repeats."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_sentence(rng, word_count=30):
    return " ".join(words(rng, word_count)).capitalize() + "."


def edit_distance(source, target):
    current_row = list(range(len(target) + 1))
    for i, source_item in enumerate(source, start=1):
        previous_row, current_row = current_row, [i]
        for j, target_item in enumerate(target):
            substitution_cost = previous_row[j] + (source_item != target_item)
            current_row.append(
                min(previous_row[j + 1] + 1, current_row[-1] + 1, substitution_cost)
            )
    return current_row[-1]
