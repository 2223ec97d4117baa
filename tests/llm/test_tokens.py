"""Tests for token counts against the reference tokenizer libraries."""

import os
import random
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from footfall.arguments import ArgumentError
from footfall.llm import tokens
from footfall.llm.jobs import document_token_counts
from footfall.llm.tokens import DEFAULT_MODEL, load_vocabulary
from tests.llm.support import collect_sorted, documents
from tests.support.rows import read_rows

TEXT_FRAGMENTS = [*" ▁\n\r;a=-é語\0", "  ", "the", "ing", "<s>", "<0x41>"]
BYTE_LEVEL_FRAGMENTS = [
    *TEXT_FRAGMENTS,
    "<|endoftext|>",
    "<|startoftext|>",
    "'s",
    "The",
    "12",
    "e\u0301",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def byte_model(request):
    """Return the model path, its vocabulary, and a function that computes reference token counts."""
    path = str(Path(os.environ["TOKENIZER_DIR"], request.param))
    tokenizer = Tokenizer.from_file(path)

    def compute_reference_counts(texts):
        return [
            len(tokenizer.encode(text or "", add_special_tokens=False))
            for text in texts
        ]

    return path, load_vocabulary(path), compute_reference_counts


def assert_token_counts_match(vocabulary, tokenizer, texts):
    assert vocabulary.count(pa.array(texts)).to_pylist() == list(
        map(len, tokenizer.encode(texts))
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_token_counts_match_sentencepiece_for_arbitrary_text(
    vocabulary, library, texts
):
    assert_token_counts_match(vocabulary, library, texts)


@pytest.mark.parametrize("longest_in_step", [0, 256])
def test_both_merge_strategies_match_sentencepiece_on_vocabulary_pieces(
    monkeypatch, vocabulary, library, longest_in_step
):
    monkeypatch.setattr(tokens, "_LONGEST_IN_STEP", longest_in_step)
    rng = random.Random(16)
    pieces = library.id_to_piece(list(range(len(library))))
    texts = ["".join(rng.choices(pieces, k=10)) for _ in range(2000)]
    char_runs = [char * count for char in " =a" for count in range(70)]
    assert_token_counts_match(vocabulary, library, texts + char_runs)


def test_token_counts_are_exact_for_long_words_and_character_runs(vocabulary, library):
    assert_token_counts_match(
        vocabulary, library, [fragment * 50_000 for fragment in ("a", " ", "the", "語")]
    )


def test_document_tokens_are_counted_without_truncation(
    spark, library, usual_dir, tmp_path
):
    edge_cases = [None, "", *(" ".join(["a"] * count) for count in (4096, 4097))]
    texts = edge_cases + [row["text"] for row in read_rows(usual_dir, "documents")]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted(document_token_counts(spark, str(tmp_path))) == [
        (doc_id, len((text or "").encode()), count, count > 4096)
        for doc_id, text in enumerate(texts)
        for count in [len(library.encode(text or ""))]
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(BYTE_LEVEL_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_byte_level_token_counts_match_reference(byte_model, texts):
    _, vocabulary, compute_reference_counts = byte_model
    assert vocabulary.count(pa.array(texts)).to_pylist() == compute_reference_counts(
        texts
    )


def test_byte_level_tokens_are_counted_without_truncation(
    spark, byte_model, data_root, tmp_path
):
    path, _, compute_reference_counts = byte_model
    rows = read_rows(str(data_root / "sf0.001"), "documents")
    texts = [None, "", "a" * 20_000, "語" * 5000, *(row["text"] for row in rows)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted(document_token_counts(spark, str(tmp_path), path))
    assert [row.n_tokens for row in actual] == compute_reference_counts(texts)


@pytest.mark.parametrize("model", [models.BPE(), models.WordPiece()])
def test_unsupported_tokenizer_types_are_rejected(tmp_path, model):
    path = str(tmp_path / "other.json")
    Tokenizer(model).save(path)
    with pytest.raises(ArgumentError, match="byte-level"):
        load_vocabulary(path)


def test_token_counter_unpickles_on_executors_without_footfall(vocabulary):
    script = "import pickle, sys; sys.modules['footfall'] = None; pickle.load(sys.stdin.buffer)"
    serialized = cloudpickle.dumps(vocabulary.count)
    subprocess.run([sys.executable, "-c", script], input=serialized, check=True)


def test_default_model_requires_tokenizer_dir(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ArgumentError, match="TOKENIZER_DIR"):
        load_vocabulary()
