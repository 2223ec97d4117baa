"""Language identification with a string kernel.

The kernel counts the character n-grams, of every length up to a limit, that two texts share,
normalized so that a text's kernel with itself is 1 (the blended spectrum kernel of Shawe-Taylor
and Cristianini, 2004). Kernel ridge regression fits a one-vs-rest function per language, with
target 1 for that language and 0 otherwise. Each function is a weighted sum of kernels with a few
hundred landmarks (the Nystroem method), which limits the linear system to that size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    xxhash64,
)

from footfall.arguments import ArgumentError, require_positive
from footfall.functions.columns import alias_columns
from footfall.llm.batches import iter_chunks, map_texts, combine_hashes, is_run_start
from footfall.llm.corpus import with_struct_fields
from footfall.llm.sampling import sample_per_label
from footfall.operators.ranking import top_n_per_group

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_LANDMARK_CHARS = 2000
_FITTING_TASKS = 12

# A chunk's presence matrix has a row per text and a column per n-gram that occurs in the chunk.
_CHUNK_BYTES = 2**17
_CHUNK_ROWS = 128
_ROW_INDEX_MASK = np.uint64(_CHUNK_ROWS - 1)

# N-grams are extracted from longer chunks in segments of this many characters.
_STRETCH = 2**20


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language classifier with one weight per landmark n-gram and language."""

    languages: list[str]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return `lang_pred` and `score` for each text."""
        raw_scores = _project(
            texts, self.longest_gram, self.grams, self.weights.__getitem__
        )
        # The residual from a total of 1 is not evidence for any language, so split it evenly.
        top_scores = raw_scores.max(axis=1) + (1 - raw_scores.sum(axis=1)) / len(
            self.languages
        )
        predictions = pa.array(self.languages).take(raw_scores.argmax(axis=1))
        can_predict = pc.and_(
            pc.match_substring_regex(texts, _LETTER_PATTERN), len(self.grams) > 0
        )
        scores = pc.if_else(can_predict, top_scores.clip(0, 1).round(6), 0.0)
        return pa.StructArray.from_arrays(
            [pc.if_else(can_predict, predictions, UNDETERMINED), scores],
            ["lang_pred", "score"],
        )


def fit_language_model(
    labelled_docs: DataFrame,
    texts_per_language: int = 2000,
    landmarks: int = 512,
    longest_gram: int = 4,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model to predict `lang` from `text`, on up to `texts_per_language` full texts each.

    Rows with a null text or language are dropped, duplicates count once, and no other column is
    read. With no training examples, the model predicts `und` for every text.
    """
    require_positive(
        texts_per_language=texts_per_language,
        landmarks=landmarks,
        longest_gram=longest_gram,
    )
    if ridge <= 0:
        raise ArgumentError(f"ridge must be above 0, not {ridge}.")
    examples = labelled_docs.dropna(subset=["text", "lang"]).select(
        *alias_columns(label=col("lang").cast("string"), text=make_valid_utf8("text"))
    )
    sample = sample_per_label(examples, texts_per_language).filter(
        col("text").rlike(_LETTER_PATTERN)
    )
    labels = sample.select("label").distinct().limit(landmarks + 1).collect()
    if len(labels) > landmarks:
        raise ArgumentError(f"There are more languages than the {landmarks} landmarks.")
    if not labels:
        return LanguageModel(
            [UNDETERMINED], longest_gram, np.zeros(0, np.uint64), np.zeros((0, 1))
        )
    languages = sorted(row.label for row in labels)
    basis = _Landmarks(_sample_landmark_passages(sample, landmarks), longest_gram)
    coefficients = basis.solve(_normal_equations(sample, basis, languages), ridge)
    return LanguageModel(
        languages, longest_gram, basis.grams, basis.per_gram(coefficients)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` from 0 to 1, using the full `text` as the only input.

    A text that is null or has no letters gets `und` and 0. Ties go to the language that sorts
    first. Each row is scored independently, and existing columns with these names are replaced.
    """
    return with_struct_fields(
        docs, map_texts("text", model.predict, "lang_pred string, score double")
    )


class _Landmarks:
    """Reference texts that form the kernel basis, stored as one bit per n-gram and landmark."""

    def __init__(self, passages: pa.Array, longest_gram: int):
        self._passages = passages
        self._longest_gram = longest_gram
        spectra = [
            _ngram_spectrum(chunk, longest_gram)[0]
            for chunk in iter_chunks(passages, _CHUNK_BYTES, 1)
        ]
        self.grams = np.unique(np.concatenate(spectra))
        self._norms = np.sqrt([len(spectrum) for spectrum in spectra])
        self._bits = np.zeros((len(self.grams), -(-len(spectra) // 8)), np.uint8)
        for i, spectrum in enumerate(spectra):
            self._bits[np.searchsorted(self.grams, spectrum), i // 8] |= 128 >> i % 8

    def kernels(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return (
            _project(texts, self._longest_gram, self.grams, self._presence)
            / self._norms
        )

    def solve(self, equations: np.ndarray, ridge: float) -> np.ndarray:
        """Solve for the landmark-by-language coefficients, with a kernel-norm ridge penalty."""
        ktk, kty = np.hsplit(equations, [len(self._norms)])
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernels(self._passages))
        is_nonzero = eigenvalues > 1e-8
        whitening = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
        system = whitening.T @ ktk @ whitening + ridge * np.eye(whitening.shape[1])
        return whitening @ np.linalg.solve(system, whitening.T @ kty)

    def per_gram(self, coefficients: np.ndarray) -> np.ndarray:
        """Precompute n-gram weights from the coefficients to avoid repeating the work per batch."""
        scaled = coefficients / self._norms[:, None]
        blocks = np.array_split(np.arange(len(self.grams)), 1 + len(self.grams) // 4096)
        return np.concatenate([self._presence(block) @ scaled for block in blocks])

    def _presence(self, gram_indices: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(self._bits[gram_indices], axis=1, count=len(self._norms))
        return bits.astype(np.float32)


def _sample_landmark_passages(sample: DataFrame, count: int) -> pa.Array:
    """Sample bounded-length passages from anywhere in the texts, round-robin across languages."""
    passages = regexp_extract_all("text", lit(f"(?s).{{1,{_LANDMARK_CHARS}}}"), 0)
    candidates = sample.select("label", explode(passages).alias("passage")).withColumn(
        "draw", xxhash64("passage")
    )
    selected = (
        top_n_per_group(candidates, ["label"], ["draw"], count)
        .orderBy("rank", "label")
        .limit(count)
    )
    return pa.array([row.passage for row in selected.collect()])


def _normal_equations(
    sample: DataFrame, basis: _Landmarks, languages: list[str]
) -> np.ndarray:
    """Compute [K^T K | K^T Y] from per-partition sums, for kernels K and one-vs-rest targets Y."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            kernels = basis.kernels(batch["text"])
            label_indices = pc.index_in(batch["label"], pa.array(languages)).to_numpy()
            total += kernels.T @ np.hstack(
                [kernels, np.eye(len(languages))[label_indices]]
            )
        if np.ndim(total):
            yield pa.record_batch({"height": [len(total)], "total": [total.tobytes()]})

    partial_sums = sample.repartition(_FITTING_TASKS).mapInArrow(
        sum_partition, "height bigint, total binary"
    )
    return sum(
        np.frombuffer(row.total).reshape(row.height, -1)
        for row in partial_sums.collect()
    )


def _project(
    texts: pa.Array,
    longest_gram: int,
    vocabulary: np.ndarray,
    get_rows: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Multiply each text's unit-norm presence vector by a matrix indexed by vocabulary n-gram."""
    projections = []
    for chunk in iter_chunks(texts, _CHUNK_BYTES, _CHUNK_ROWS):
        grams, row_ids = _ngram_spectrum(chunk, longest_gram)
        is_new_gram = is_run_start(grams)
        vocab_indices = np.searchsorted(vocabulary, grams[is_new_gram])
        in_vocab = (
            np.searchsorted(vocabulary, grams[is_new_gram], "right") > vocab_indices
        )
        presence = np.zeros((len(in_vocab), len(chunk)), bool)
        presence[np.cumsum(is_new_gram) - 1, row_ids] = True
        matrix = get_rows(vocab_indices[in_vocab])
        norms = np.sqrt(np.bincount(row_ids))
        projections.append(
            presence[in_vocab].T.astype(matrix.dtype) @ matrix / norms[:, None]
        )
    return np.concatenate(projections)


def _ngram_spectrum(
    texts: pa.Array, longest_gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (n-gram hash, row index) pairs of the padded, lowercased texts."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    all_codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    all_row_ids = np.repeat(
        np.arange(len(padded), dtype=np.uint8), list(map(len, padded))
    )
    pairs = np.zeros(0, np.uint64)
    for start in range(0, len(all_codepoints), _STRETCH):
        segment = slice(start, start + _STRETCH + longest_gram - 1)
        codepoints = all_codepoints[segment]
        row_ids = all_row_ids[segment]
        hashes = np.ones(len(codepoints) + 1, np.uint64)
        pair_arrays = [pairs]
        for offset in range(min(longest_gram, len(codepoints))):
            hashes = combine_hashes(hashes[:-1], codepoints[offset:])
            in_same_text = row_ids[offset:] == row_ids[: len(hashes)]
            pair_arrays.append(
                (hashes & ~_ROW_INDEX_MASK | row_ids[offset:])[in_same_text]
            )
        pairs = np.sort(np.concatenate(pair_arrays))
        pairs = pairs[is_run_start(pairs)]
    return pairs & ~_ROW_INDEX_MASK, (pairs & _ROW_INDEX_MASK).astype(np.intp)
