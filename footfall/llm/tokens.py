"""Vectorised BPE token counting over batches of text.

The distinct pre-tokens of a batch are concatenated into one symbol array. In each step, every
pre-token merges its lowest-ranked pair (the leftmost on ties), and those with no merges left are
counted and removed. The tokenizer library does none of this merging: it loads the vocabulary and,
for a byte-level model, pre-tokenizes the texts.
"""

import heapq
import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from footfall.arguments import ArgumentError
from footfall.functions.columns import record
from footfall.llm.batches import map_texts, is_run_start, get_utf8_buffers
from footfall.llm.corpus import with_struct_fields

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece encodes a space as this character.
_SPACE_MARKER = "▁"

_NO_MERGE = np.iinfo(np.int32).max
_CHUNK_BYTES = 2**22

# Vectorised merging takes one step per merge, so a few long sequences (e.g. a repeated character)
# would stall the batch. Above this length, a heap applies the same merges in the same order.
_LONGEST_IN_STEP = 256

# Texts whose token counts reveal a model that normalises or splits text differently.
_PROBE_TEXTS = (
    "",
    " ",
    "The  quick\tbrown fox\n",
    "ﬁ Ⅻ ①② é \U0010ffff\U0010fffe",
    "<s>12345</s>",
)


class Vocabulary(ABC):
    """Base BPE vocabulary: symbol ids, the token count of each symbol, and the merge table."""

    def __init__(
        self, token_counts: Sequence[int], merges: Iterable[tuple[int, int, int, int]]
    ):
        """Index `merges`, given as (left id, right id, rank, merged id). Symbol 0 is reserved."""
        self._costs = np.array(token_counts)
        rows = (
            (self._key(left, right), rank, merged)
            for left, right, rank, merged in merges
        )
        # A failed pair lookup returns index -1, which selects the trailing sentinel row.
        pair_keys, self._ranks, self._merged = np.array(
            [*rows, (-1, _NO_MERGE, 0)]
        ).T.copy()
        self._pairs = pd.Index(pair_keys)

    @abstractmethod
    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text."""

    @abstractmethod
    def _count_pre_tokens(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Count the tokens in each segment of `code_points` delimited by `offsets`."""

    def _count_texts(
        self, pre_tokens: pa.Array, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Count tokens per text, delimited by `text_offsets`. Duplicate pre-tokens are merged once."""
        encoded = pre_tokens.dictionary_encode()
        distinct = encoded.dictionary
        code_points = np.frombuffer(
            get_utf8_buffers(distinct)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = np.append(0, np.cumsum(pc.utf8_length(distinct).to_numpy()))
        return _segment_sums(
            self._count_pre_tokens(code_points, offsets)[encoded.indices.to_numpy()],
            text_offsets,
        )

    def _key(self, left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
        return left * len(self._costs) + right

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges to the sequences concatenated in `symbols` and return their token counts."""
        offsets = np.append(0, np.cumsum(lengths))
        is_short = lengths <= _LONGEST_IN_STEP
        counts = np.zeros(len(lengths), np.int64)
        counts[is_short] = self._merge_in_step(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        for i in np.flatnonzero(~is_short):
            counts[i] = self._merge_alone(symbols[offsets[i] : offsets[i + 1]])
        return counts

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count tokens per sequence, applying one merge to every active sequence in each step."""
        counts = np.zeros(len(lengths), np.int64)
        active = np.arange(len(lengths))
        while len(active):
            ends = np.cumsum(lengths)
            pair_idx = np.append(
                self._pairs.get_indexer(self._key(symbols[:-1], symbols[1:])), -1
            )
            pair_idx[ends - 1] = -1
            sort_keys = self._ranks[pair_idx] << 32 | np.arange(len(symbols))
            ranks, positions = np.divmod(
                np.minimum.reduceat(sort_keys, ends - lengths), 2**32
            )
            can_merge = ranks != _NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            finished_offsets = np.append(0, np.cumsum(lengths[~can_merge]))
            counts[active[~can_merge]] = _segment_sums(
                self._costs[symbols[~keep_mask]], finished_offsets
            )
            positions = positions[can_merge]
            symbols[positions] = self._merged[pair_idx[positions]]
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            lengths = lengths[can_merge] - 1
            active = active[can_merge]
        return counts

    def _merge_alone(self, sequence: np.ndarray) -> int:
        """Count one long sequence's tokens using a heap. 0 marks removed symbols and both ends."""
        symbols = [0, *sequence.tolist(), 0]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap = []

        def push_candidate(pos: int) -> None:
            if (key := self._key(symbols[pos], symbols[next_pos[pos]])) in self._pairs:
                pair_idx = self._pairs.get_loc(key)
                rank = int(self._ranks[pair_idx])
                merged = int(self._merged[pair_idx])
                heapq.heappush(heap, (rank, pos, key, merged))

        for pos in range(1, len(sequence)):
            push_candidate(pos)
        while heap:
            _, pos, key, merged = heapq.heappop(heap)
            if key == self._key(symbols[pos], symbols[next_pos[pos]]):
                symbols[pos], symbols[next_pos[pos]] = merged, 0
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return self._costs[symbols].sum()


class PieceVocabulary(Vocabulary):
    """SentencePiece BPE vocabulary. Merges that produce higher-scoring pieces are applied first."""

    def __init__(self, scores: dict[str, float]):
        """Assign symbol ids and build the token count and merge tables.

        Symbols 1 to 4 represent unknown characters of that many UTF-8 bytes.
        """
        chars = sorted(set("".join(scores)))
        symbol_ids = {
            piece: n
            for n, piece in enumerate(dict.fromkeys([*chars, *scores]), start=5)
        }
        token_counts = (
            1 if piece in scores else len(piece.encode()) for piece in symbol_ids
        )
        self._chars = pd.Index(np.array(list(map(ord, chars)), np.uint32))
        ranks = {
            score: rank
            for rank, score in enumerate(sorted({*scores.values()}, reverse=True))
        }
        merges = [
            (
                symbol_ids[piece[:split]],
                symbol_ids[piece[split:]],
                ranks[score],
                symbol_ids[piece],
            )
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        ]
        super().__init__([*range(5), *token_counts], merges)
        bigrams = {pair for piece in scores for pair in zip(piece, piece[1:])}
        self._touching = pd.Index(
            sorted(self._key(symbol_ids[a], symbol_ids[b]) for a, b in bigrams)
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text. Special token strings are treated as ordinary text."""
        return pa.array(self._count_texts(*_pre_tokenize(texts)))

    def _count_pre_tokens(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        char_idx = self._chars.get_indexer(code_points)
        byte_lengths = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
        symbols = np.where(char_idx < 0, byte_lengths, char_idx + 5)
        # No merge can span a character bigram that appears in no piece, so split there too.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._touching.get_indexer(self._key(symbols[:-1], symbols[1:])) < 0
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return _segment_sums(
            self._merge(symbols, np.diff(boundaries)),
            np.searchsorted(boundaries, offsets),
        )


class ByteVocabulary(Vocabulary):
    """Byte-level BPE vocabulary in `tokenizers` JSON format. Executors need that package too."""

    def __init__(self, tokenizer: Tokenizer):
        """Load the merges in rank order. A token's symbol id is its token id plus one."""
        description = json.loads(tokenizer.to_str())
        if not _is_plain_byte_bpe(description):
            raise ArgumentError("The tokenizer is no plain byte-level BPE model.")
        model = description["model"]
        symbol_ids = {token: token_id + 1 for token, token_id in model["vocab"].items()}
        merges = (
            (symbol_ids[left], symbol_ids[right], rank, symbol_ids[left + right])
            for rank, (left, right) in enumerate(model["merges"])
        )
        super().__init__([0] + [1] * max(symbol_ids.values()), merges)
        alphabet = sorted(ByteLevel.alphabet())
        word_suffix = model["end_of_word_suffix"] or ""
        self._alphabet = np.array(list(map(ord, alphabet)), np.uint32)
        self._inner, self._final = (
            np.array([symbol_ids[char + suffix] for char in alphabet])
            for suffix in ("", word_suffix)
        )
        added_tokens = sorted(
            (token["content"] for token in description["added_tokens"]), reverse=True
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text. A special token string counts as one token."""
        split_texts = list(map(self._added.split, texts.to_pylist()))
        words = pa.array(
            map(self._words, split_texts), pa.large_list(pa.large_string())
        )
        counts = self._count_texts(words.values, words.offsets.to_numpy())
        return pa.array(counts + [len(parts) - 1 for parts in split_texts])

    def _words(self, parts: Iterable[str]) -> list[str]:
        if self._normalizer is not None:
            parts = map(self._normalizer.normalize_str, parts)
        return [
            word for part in parts for word, _ in self._splitter.pre_tokenize_str(part)
        ]

    def _count_pre_tokens(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        char_idx = np.searchsorted(self._alphabet, code_points)
        last_positions = offsets[1:] - 1
        symbols = self._inner[char_idx]
        symbols[last_positions] = self._final[char_idx[last_positions]]
        return self._merge(symbols, np.diff(offsets))


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a BPE model from a local path, defaulting to `DEFAULT_MODEL` in `TOKENIZER_DIR`.

    A `.json` file must contain a byte-level model. Any other file must contain a SentencePiece
    model with byte fallback and no text normalisation. Other models are rejected.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ArgumentError("Name a tokenizer model, or set TOKENIZER_DIR.")
    path = path or str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    if path.endswith(".json"):
        return ByteVocabulary(Tokenizer.from_file(path))
    model = SentencePieceProcessor(model_file=path)
    scores = {
        model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): model.get_score(
            piece_id
        )
        for piece_id in range(len(model))
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    }
    vocabulary = PieceVocabulary(scores)
    spans_words = any(re.search("[^ ] ", piece) for piece in scores)
    expected_counts = [len(model.encode(probe)) for probe in _PROBE_TEXTS]
    if (
        spans_words
        or vocabulary.count(pa.array(_PROBE_TEXTS)).to_pylist() != expected_counts
    ):
        raise ArgumentError(f"{path} is no plain BPE model with byte fallback.")
    return vocabulary


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`, the token count of the full `text`, without adding BOS or EOS tokens.

    Null and empty texts have zero tokens, and special token strings are counted as in the model's
    own library. Rows are counted independently, and an existing `n_tokens` column is overwritten.
    """
    counts = map_texts("text", vocabulary.count, "bigint", _CHUNK_BYTES)
    return with_struct_fields(docs, record(n_tokens=counts))


def _is_plain_byte_bpe(description: dict) -> bool:
    """Return whether a tokenizer is byte-level BPE with no options that would change a count."""
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    if model["type"] != "BPE" or steps[-1].get("type") != "ByteLevel":
        return False
    suffixes = ("", model["end_of_word_suffix"] or "")
    flags = ["lstrip", "rstrip", "single_word"] + ["normalized"] * bool(
        description["normalizer"]
    )
    return (
        all(
            char + suffix in model["vocab"]
            for char in ByteLevel.alphabet()
            for suffix in suffixes
        )
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            token[flag] for token in description["added_tokens"] for flag in flags
        )
    )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading spaces, and the word offsets that delimit each text.

    As in SentencePiece, a space is prepended to each non-empty text.
    """
    data, offsets = get_utf8_buffers(pc.replace_substring(texts, _SPACE_MARKER, " "))
    is_non_empty = is_run_start(offsets)[1:]
    data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
    offsets = offsets + np.append(0, np.cumsum(is_non_empty))
    is_space = np.append(data == ord(" "), True)
    is_boundary = is_space & is_run_start(is_space)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
    )
    return words, np.searchsorted(boundaries, offsets)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` delimited by `offsets`."""
    return np.diff(np.append(0, np.cumsum(values))[offsets])
