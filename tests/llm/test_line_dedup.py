"""Test line deduplication against a brute-force pairwise comparison."""

import random

import pytest

from footfall.arguments import ArgumentError
from footfall.llm.line_dedup import drop_repeated_lines, find_repeated_lines
from footfall.operators import joins
from tests.llm.support import (
    DOCUMENT_COLUMNS,
    documents,
    edit_distance,
    random_sentence,
)
from tests.support.rows import table, values

LINE = "A line that is long enough to be matched loosely."


def brute_force_duplicates(texts, max_edits, min_fuzzy_length):
    first_seen, duplicates = {}, []
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate(text.split("\n")):
            if line in first_seen:
                duplicates.append((doc_id, line_no, *first_seen[line], 0))
            elif line:
                fuzzy_matches = (
                    (doc_id, line_no, *position, edits)
                    for earlier_line, position in first_seen.items()
                    if min(len(line), len(earlier_line)) >= min_fuzzy_length
                    and (edits := edit_distance(line, earlier_line)) <= max_edits
                )
                duplicates += filter(None, [next(fuzzy_matches, None)])
                first_seen[line] = doc_id, line_no
    return duplicates


@pytest.mark.parametrize(("max_edits", "broadcast_rows"), [(0, 0), (1, 0), (2, 10_000)])
def test_duplicate_lines_match_brute_force(
    monkeypatch, spark, max_edits, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(11)
    texts = [
        "\n".join("".join(rng.choices("aé🙂", k=rng.randrange(12))) for _ in range(6))
        for _ in range(60)
    ]
    duplicates_df = find_repeated_lines(
        documents(spark, texts), max_edits, fuzzy_from=4
    )
    assert values(duplicates_df.drop("doc_key")) == brute_force_duplicates(
        texts, max_edits, 4
    )


def test_long_lines_are_compared_without_truncation(spark):
    line = random_sentence(random.Random(12), 30_000)
    texts = [
        line,
        line[:-1] + "!",
        line[1:],
        line[:-2] + "??",
        line[:999] + "é" + line[999:],
    ]
    duplicates_df = find_repeated_lines(documents(spark, texts))
    assert values(duplicates_df, "doc_id", "earlier_doc_id", "edits") == [
        (1, 0, 1),
        (2, 0, 1),
        (4, 0, 1),
    ]


def test_keeps_first_occurrence_and_drops_emptied_documents(spark):
    rows = [
        (None, f"{LINE}\nNameless.", "en", "a", 0),
        (7, f"  {LINE[:-1]}\r\n\nOwn.\nOwn.\nOwl.", "en", "a", 0),
        (3, f"{LINE}\n\n", "en", "a", 0),
        (8, f"{LINE}\n ", "en", "a", 0),
        (9, None, None, None, None),
        (10, "", "en", "a", 0),
    ]
    docs = table(spark, DOCUMENT_COLUMNS, rows)
    assert values(drop_repeated_lines(docs), "doc_id", "text", "n_chars") == [
        (None, "Nameless.", 9),
        (3, f"{LINE}\n\n", len(LINE) + 2),
        (7, "\nOwn.\nOwl.", 10),
        (9, None, None),
        (10, "", 0),
    ]
    counts_df = drop_repeated_lines(docs, count_as="removed")
    assert dict(values(counts_df, "doc_id", "removed")) == {
        None: 1,
        3: 0,
        7: 2,
        8: 1,
        9: 0,
        10: 0,
    }


def test_rejects_max_edits_that_would_match_all_short_lines(spark):
    with pytest.raises(ArgumentError):
        find_repeated_lines(documents(spark, []), max_edits=3, fuzzy_from=3)
