"""Edge case tests for every operator and pipeline stage.

Covers nulls, duplicates, ties, very long texts, column name collisions and empty input.
"""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, expr, lit

from corpus_pipeline import STAGES
from footfall.llm.decontamination import find_benchmark_overlap
from footfall.llm.language import fit_language_model, identify_languages
from footfall.llm.licenses import scan_licenses
from footfall.llm.line_dedup import drop_repeated_lines
from footfall.llm.main_text import extract_main_text, fit_content_model, label_by_markup
from footfall.llm.mixing import plan_mixture
from footfall.llm.quality import assess_quality
from footfall.llm.simhash import group_near_duplicates
from footfall.llm.tokens import count_tokens, load_vocabulary
from footfall.llm.url_lists import classify_captures
from tests.llm.support import DOCUMENT_COLUMNS, random_sentence
from tests.support.rows import table, values

_rng = random.Random(17)
SHARED, LEAKED, OTHER, NAMELESS = (random_sentence(_rng) for _ in range(4))
ROWS = [
    (1, SHARED, "en", "a", 1),
    (1, SHARED, "en", "a", 1),
    (1, OTHER, None, None, None),
    (2, SHARED, "en", "a", 1),
    (3, None, "en", "a", 1),
    (4, "", "", "", 0),
    (5, f"{random_sentence(_rng, 150_000)}\nCC BY {LEAKED}", "de", "b", 1),
    (None, NAMELESS, "en", "a", 1),
    (None, None, None, None, None),
]

# The operators' output and intermediate column names, plus some that are hard to quote.
CONFLICTING_COLUMNS = """_ ________ a.b action blocked capture copies copy_no count doc_key fingerprint group
    kept key label lang_pred line line_no N_TOKENS n_words place rule score size words""".split()


def judged(docs):
    pages_df = docs.withColumns({"url": col("source"), "fetched_at": col("doc_id")})
    rules_df = pages_df.withColumns(
        dict(pattern="url", action=lit("block"), effective_at=lit(2))
    )
    return classify_captures(pages_df, rules_df)


def extracted(docs):
    pages_df = docs.withColumn(
        "html", concat(lit("<article>"), "text", lit("</article>"))
    )
    return extract_main_text(pages_df, fit_content_model(label_by_markup(pages_df)))


def overlap(docs):
    benchmark_df = docs.filter("doc_id = 2").withColumn("item_id", col("doc_id"))
    return find_benchmark_overlap(docs, benchmark_df)


# Each OPERATORS entry is (operator, SQL predicate on its output, expected matching doc IDs).
IDS_WITH_WORDS = [None, 1, 1, 1, 2, 5]
OPERATORS = {
    "language": (
        lambda docs: identify_languages(docs, fit_language_model(docs)),
        "lang_pred != 'und'",
        IDS_WITH_WORDS,
    ),
    "overlap": (overlap, "n_hit = 30", [1, 1, 2]),
    "licenses": (scan_licenses, "matches.start = array(150000)", [5]),
    "url_lists": (judged, "blocked", [2, 3, 5]),
    "main_text": (extracted, "n_chars > 0", IDS_WITH_WORDS),
    "quality": (assess_quality, "kept", IDS_WITH_WORDS),
    "lines": (
        lambda docs: drop_repeated_lines(docs, count_as="count"),
        "count = 1",
        [2],
    ),
    "mixing": (lambda docs: plan_mixture(docs, [1]), "copies > 0", IDS_WITH_WORDS),
    "simhash": (group_near_duplicates, "component_id = 3", [None, 3, 4]),
    "tokens": (
        lambda docs: count_tokens(docs, load_vocabulary()),
        "n_tokens > 0",
        IDS_WITH_WORDS,
    ),
}

# Expected output doc IDs for each stage when run on ROWS.
RETAINED_IDS = {
    "quality_rules": IDS_WITH_WORDS,
    "line_dedup": [None, None, 1, 1, 1, 3, 4, 5],
    "simhash_near_dedup": [None, 1, 1, 3, 5],
    "benchmark_decontamination": [None, None, 1, 1, 1, 2, 3, 4],
    "source_mixing": [None] * 3 + [1] * 9 + [2] * 3 + [5],
}


def make_edge_case_documents(spark, rows):
    return table(spark, DOCUMENT_COLUMNS, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("own"))
    )


@pytest.fixture(scope="module")
def benchmark_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("benchmark")
    benchmark_df = table(
        spark, "item_id bigint, text string", [(1, LEAKED), (None, None)]
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row(request, side_by_side, spark, name):
    def check(name):
        operator, predicate, expected_ids = OPERATORS[name]
        result_df = operator(make_edge_case_documents(spark, ROWS))
        results = values(result_df, "doc_id", expr(predicate))
        assert Counter(doc_id for doc_id, _ in results) == Counter(
            row[0] for row in ROWS
        )
        assert [doc_id for doc_id, is_match in results if is_match] == expected_ids
        empty_df = operator(make_edge_case_documents(spark, []))
        assert (empty_df.collect(), empty_df.dtypes) == ([], result_df.dtypes)

    side_by_side(request, check)


@pytest.mark.parametrize("name", RETAINED_IDS)
def test_stage_retains_expected_rows_and_preserves_columns(
    request, side_by_side, spark, benchmark_dir, name
):
    def check(name):
        docs = make_edge_case_documents(spark, ROWS)
        result_df = dict(STAGES)[name](spark, docs, benchmark_dir)
        rows = result_df.collect()
        assert result_df.columns == docs.columns
        assert Counter(row.doc_id for row in rows) == Counter(RETAINED_IDS[name])
        assert {
            row[column]
            for row in rows
            for column in CONFLICTING_COLUMNS
            if column != "copy_no"
        } == {"own"}
        assert (
            dict(STAGES)[name](
                spark, make_edge_case_documents(spark, []), benchmark_dir
            ).collect()
            == []
        )

    side_by_side(request, check)
