"""Tests for quality filtering: metrics against a Python reference, individual rules, and label agreement."""

import random
import re
from collections import Counter

from footfall.llm.jobs import document_quality
from footfall.llm.quality import QualityRules, assess_quality, filter_by_quality
from tests.llm.support import (
    DOCUMENT_COLUMNS,
    collect_sorted,
    documents,
    random_sentence,
    split_on_whitespace,
    words,
)
from tests.support.rows import read_rows, table, values


def compute_reference_metrics(text):
    tokens = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(tokens[n : n + 5]) for n in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 10
        or 100 * len(repeated_positions) > 20 * len(tokens),
    }


def test_full_text_metrics_match_reference(spark):
    rng = random.Random(7)
    fragments = [
        "a ",
        "a ",
        "b ",
        "a\n",
        "🙂#\t",
        "\n",
        " \n",
        "\xa0",
        "b\r\n",
        "|\x0b",
    ]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(400)),
    ]
    for text, row in zip(
        texts, collect_sorted(assess_quality(documents(spark, texts))), strict=True
    ):
        expected = compute_reference_metrics(text)
        assert {name: row[name] for name in expected} == expected
        assert not (row.kept and row.base_failed)


def test_each_line_reports_first_failed_rule(spark):
    long_sentence = random_sentence(random.Random(8), 40)
    failed_rule_by_line = {
        "A sentence ends.": None,
        "They asked: “Is it so?” \r": None,
        "这是一个句子。": None,
        "These follow:": None,
        " ": None,
        f"{long_sentence} trailing words": None,
        f"{long_sentence} A | in it, and the privacy policy is discussed.": None,
        "Home | News | Contact.": "navigation",
        "Start > Shop > Shoes": "navigation",
        "« Previous page": "navigation",
        "© Us. All Rights Reserved.": "boilerplate",
        "An unfinished line": "punctuation",
        long_sentence[:-1]: "punctuation",
        "BUY!! THIS!! NOW!!": "punctuation",
    }
    (row,) = assess_quality(
        documents(spark, ["\n".join(failed_rule_by_line)])
    ).collect()
    assert row.failed_lines == [
        (n, rule) for n, rule in enumerate(failed_rule_by_line.values()) if rule
    ]
    assert row.clean_text == "\n".join(
        line for line, rule in failed_rule_by_line.items() if not rule
    )


def test_documents_are_rejected_just_past_each_threshold(spark):
    tokens = words(random.Random(9), 45)
    valid_line = "a b c d e f g h i " + "j" * 41 + "."
    texts = [
        *(" ".join(tokens[:count]) + "." for count in (10, 9)),
        *(" ".join(tokens[:5] + tokens[:count]) + "." for count in (45, 44)),
        *(valid_line + "\n" + "x" * count for count in (39, 40)),
    ]
    docs_df = documents(spark, texts)
    assert [row.kept for row in collect_sorted(assess_quality(docs_df))] == [
        True,
        False,
    ] * 3
    lenient_rules = QualityRules(min_words=9, max_repeat_percent=21, max_lost_share=0.5)
    assert filter_by_quality(docs_df, lenient_rules).count() == 6


def test_filter_returns_cleaned_text_and_updated_length(spark):
    valid_line = random_sentence(random.Random(10))
    rows = [(1, f"Home\n{valid_line}", "en", None, None), (2, "Home", "en", "web", 4)]
    filtered_df = filter_by_quality(table(spark, DOCUMENT_COLUMNS, rows))
    assert values(filtered_df) == [(1, valid_line, "en", None, len(valid_line))]


def test_quality_predictions_agree_with_labels(spark, usual_dir):
    labels = {
        row["doc_id"]: bool(row["quality"]) for row in read_rows(usual_dir, "labels")
    }
    predictions = document_quality(spark, usual_dir).filter("NOT base_failed").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept) for row in predictions if row.doc_id in labels
    )
    assert confusion_matrix[True, False] <= 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.1 * confusion_matrix[False, False]
