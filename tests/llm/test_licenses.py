"""Test license scanning: exact phrases against brute force, and fuzzy matches of edited notices."""

import random

import pytest

from footfall.arguments import ArgumentError
from footfall.llm.jobs import document_licenses
from footfall.llm.license_templates import BASE_PHRASES, TEMPLATES, Template
from footfall.llm.licenses import scan_licenses
from tests.llm.support import (
    collect_sorted,
    documents,
    edit_distance,
    split_normalized_words,
    words,
)
from tests.support.rows import read_rows


def brute_force_base_matches(text):
    doc_words = split_normalized_words(text)
    matches = [
        (start, phrase.label)
        for phrase in BASE_PHRASES
        for phrase_words in [split_normalized_words(phrase.text)]
        for start in range(len(doc_words))
        if doc_words[start : start + len(phrase_words)] == phrase_words
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(doc_words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_all_base_phrase_occurrences(spark, usual_dir, tmp_path):
    rng = random.Random(4)
    parts = [
        "cc",
        "BY",
        "cc-by",
        "All rights",
        "reserved.",
        "general",
        "Public\nLicense",
        "ǅ",
        "",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(300)]
    texts += [None, *(row["text"] for row in read_rows(usual_dir, "documents"))]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    results = collect_sorted(document_licenses(spark, str(tmp_path)))
    assert [row[1:6] for row in results] == [
        brute_force_base_matches(text) for text in texts
    ]
    for row in results:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == (1 if row.labels else 0)


def test_templates_match_own_text_and_distinguish_versions(spark):
    texts = [f"Preamble: {template.text}. The end." for template in TEMPLATES]
    variants = [
        "GNU General Public License, version 3",
        "Apache License, Version 1.1",
        "mit Lizenz",
    ]
    results = collect_sorted(scan_licenses(documents(spark, texts + variants)))
    for index, template in enumerate(TEMPLATES):
        end = 1 + len(split_normalized_words(template.text))
        assert (1, end, index, template.label, 1.0) in results[index].matches
    labels = [{match.label for match in row.matches} for row in results[len(texts) :]]
    assert labels == [{"gpl", "gpl-3.0"}, set(), set()]


def test_fuzzy_matching_merges_adjacent_diagonals_and_verifies_spans(spark):
    notice = words(random.Random(5), 40)
    mixed_edits = [
        *notice[:10],
        "added",
        "words",
        *notice[10:20],
        *notice[21:30],
        "x",
        *notice[31:],
    ]
    first_word_changed = ["y", *notice[1:]]
    over_edit_limit = [*notice[:10], *["z"] * 9, *notice[19:]]
    swapped_halves = notice[20:] + notice[:20]
    variants = [
        mixed_edits,
        first_word_changed,
        over_edit_limit,
        swapped_halves,
        notice * 2,
    ]
    docs = documents(
        spark, [" ".join(["a", "b", *variant, "c"]) for variant in variants]
    )
    results = collect_sorted(
        scan_licenses(docs, [Template("own", " ".join(notice), 0.8)])
    )
    assert [
        [(match.start, match.end, match.similarity) for match in row.matches]
        for row in results
    ] == [
        [(2, 43, 1 - edit_distance(mixed_edits, notice) / 40)],
        [(2, 42, 1 - 1 / 40)],
        [],
        [],
        [(2, 42, 1.0), (42, 82, 1.0)],
    ]


@pytest.mark.parametrize(
    "templates", [[], [Template("a", "?!")], [Template("a", "b c", 0.2)]]
)
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ArgumentError):
        scan_licenses(documents(spark, []), templates)
