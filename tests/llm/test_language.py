"""Test language identification against the closed-form solution and on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from footfall.arguments import ArgumentError
from footfall.llm import language
from footfall.llm.jobs import document_languages
from footfall.llm.language import fit_language_model, identify_languages
from footfall.llm.sampling import sample_per_label
from tests.llm.support import DOCUMENT_COLUMNS, collect_sorted, documents, words
from tests.support.rows import read_rows, table, values

ALPHABETS = {"cy": "абвгде", "la": "abcdef", "lb": "defghi"}


def generate_labeled_texts(rng, texts_per_language):
    return [
        (" ".join(words(rng, 12, alphabet)), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(texts_per_language)
    ]


EXAMPLES = generate_labeled_texts(random.Random(1), 8)


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "la"), ("abc", None), ("123", "digits")]
    return fit_language_model(
        table(spark, "text string, lang string", EXAMPLES * 2 + invalid_rows)
    )


def kernel(left, right):
    def extract_char_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    left_ngrams = extract_char_ngrams(left)
    right_ngrams = extract_char_ngrams(right)
    return len(left_ngrams & right_ngrams) / np.sqrt(
        len(left_ngrams) * len(right_ngrams)
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark, model
):
    texts = [text for text, _ in generate_labeled_texts(random.Random(2), 3)] + [
        "DEF fed",
        "a",
        "abc где",
    ]
    gram_matrix = np.array(
        [[kernel(left, right) for right, _ in EXAMPLES] for left, _ in EXAMPLES]
    )
    targets = np.array(
        [[lang == label for label in ALPHABETS] for _, lang in EXAMPLES], float
    )
    dual_coefs = np.linalg.solve(gram_matrix + 0.1 * np.eye(len(gram_matrix)), targets)
    outputs = (
        np.array([[kernel(text, example) for example, _ in EXAMPLES] for text in texts])
        @ dual_coefs
    )
    results = collect_sorted(identify_languages(documents(spark, texts), model))
    assert [row.lang_pred for row in results] == [
        list(ALPHABETS)[i] for i in outputs.argmax(axis=1)
    ]
    expected_scores = (outputs.max(axis=1) + (1 - outputs.sum(axis=1)) / 3).clip(0, 1)
    assert [row.score for row in results] == pytest.approx(expected_scores, abs=1e-5)


def test_texts_without_letters_are_undetermined(spark, model):
    result_df = identify_languages(
        documents(spark, [None, "", " 12 !? ½", "🙂"]), model
    )
    assert set(values(result_df, "lang_pred", "score")) == {("und", 0.0)}


def test_model_without_training_examples_predicts_undetermined(spark):
    empty_model = fit_language_model(
        table(spark, "text string, lang string", [("abc", None)])
    )
    assert values(identify_languages(documents(spark, ["abc"]), empty_model)) == [
        (0, "abc", "und", 0)
    ]


def test_prediction_uses_full_text_regardless_of_chunk_size(monkeypatch, model):
    texts = pa.array(["abc " * 5000 + EXAMPLES[0][0]])
    baseline = model.predict(texts)
    monkeypatch.setattr(language, "_STRETCH", 7)
    assert model.predict(texts) == baseline
    assert baseline[0]["lang_pred"].as_py() == "cy"


def test_rejects_fewer_landmarks_than_languages(spark):
    with pytest.raises(ArgumentError, match="more languages"):
        fit_language_model(
            table(spark, "text string, lang string", EXAMPLES), landmarks=2
        )


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    rows = [("common", str(n)) for n in range(3000)] + [("rare", "x"), ("rare", "y")]
    examples_df = table(
        spark, "label string, text string", rows + [("copied", "z")] * 2000
    )
    sample_df = sample_per_label(examples_df, 20)
    assert values(sample_df.groupBy("label").count()) == [
        ("common", 20),
        ("copied", 1),
        ("rare", 2),
    ]
    assert values(sample_per_label(examples_df.repartition(7), 20)) == values(sample_df)


def test_held_out_documents_are_classified_without_label_leakage(
    spark, usual_dir, tmp_path
):
    rows = read_rows(usual_dir, "documents")
    results = collect_sorted(document_languages(spark, usual_dir))
    held_out = {
        row["doc_id"]: zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2 for row in rows
    }
    assert {row.doc_id: row.held_out for row in results} == held_out
    true_labels = {row["doc_id"]: row["lang"] for row in rows}
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in results
                if row.held_out
            ]
        )
        > 0.98
    )

    mislabeled_rows = [
        (row | {"lang": "xx"} if held_out[row["doc_id"]] else row).values()
        for row in rows
    ]
    table(spark, DOCUMENT_COLUMNS, mislabeled_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted(document_languages(spark, str(tmp_path))) == results
