"""Benchmark decontamination of training text using winnowing (Schleimer et al., SIGMOD 2003).

A window's fingerprint is the minimum hash of its word k-grams. Identical windows have identical
fingerprints, so joining on them finds every shared passage that is at least one window long.
Each candidate match is then expanded into its windows and verified by exact word comparison.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    zeroifnull,
    zip_with,
)

from footfall.arguments import require_positive
from footfall.functions.columns import bind_once, alias_columns, integer_divide, record
from footfall.llm.batches import (
    map_texts,
    combine_hashes,
    is_run_start,
    get_utf8_buffers,
)
from footfall.llm.corpus import document_key, exclude_documents
from footfall.llm.words import null_to_empty, split_normalized_words
from footfall.operators.joins import lookup_join, never_broadcast
from footfall.sources.storage import materialise

# Translates UTF-8 bytes into space-separated words, matching `split_normalized_words`.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256)
).lower()
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# Each task holds a bitmap of the benchmark fingerprints, capped at 16 MB regardless of data size.
_BITMAP_BYTES_PER_FINGERPRINT = 128
_MOST_BITMAP_BYTES = 2**24

_WINNOWING_SCHEMA = """n_words bigint,
    marks array<struct<fingerprint bigint, width bigint, start bigint, passage string>>"""
_FINGERPRINT_STRUCT = pa.struct(
    dict(
        fingerprint=pa.int64(), width=pa.int64(), start=pa.int64(), passage=pa.string()
    )
)


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Return, for each row of `docs`, the spans that match a window of a `benchmark` item.

    A window is `window_words` consecutive words of an item's `text`, or the whole item if it is
    shorter. Case (A-Z) and ASCII punctuation are ignored. `gram_words` only affects performance.

    The output columns are `doc_id`, `doc_key`, `n_words`, `n_hit` (words in matching windows),
    `spans` (merged word ranges, `start` inclusive and `end` exclusive) and `item_ids` (sorted
    as strings; a null id becomes the empty string). Null and empty texts have no words and match
    nothing. Duplicate rows get identical results, duplicate items count once, and other columns
    of either table are not read.
    """
    require_positive(window_words=window_words, gram_words=gram_words)
    items = benchmark.select(
        "text",
        null_to_empty(col("item_id").cast("string")).alias("item_id"),
        least(size(split_normalized_words("text")), lit(window_words)).alias(
            "own_width"
        ),
    ).filter("own_width > 0")
    widths = sorted(
        row.own_width for row in items.select("own_width").distinct().collect()
    )
    winnower = _Winnower(widths, gram_words)
    fingerprints_col = map_texts("text", winnower, _WINNOWING_SCHEMA)["marks"]
    item_fingerprints = items.select("item_id", "own_width", inline(fingerprints_col))
    item_windows = materialise(
        _explode_windows(item_fingerprints.filter("width = own_width"))
        .groupBy("fingerprint", "window")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    fingerprints = materialise(item_windows.select("fingerprint").distinct())

    winnowed_col = map_texts(
        "text", replace(winnower, bitmap=_build_bitmap(fingerprints)), _WINNOWING_SCHEMA
    )
    winnowed_docs = materialise(
        docs.select(document_key().alias("doc_key"), inline(array(winnowed_col)))
    )
    doc_fingerprints = winnowed_docs.select("doc_key", inline("marks"))
    candidates = lookup_join(
        doc_fingerprints, fingerprints, ["fingerprint"], ["doc_key"], "left_semi"
    )
    matches = lookup_join(
        _explode_windows(candidates),
        item_windows,
        ["fingerprint", "window"],
        ["doc_key"],
    )
    return winnowed_docs.join(
        never_broadcast(_merge_spans_per_document(matches)), "doc_key", "left"
    ).select(
        "doc_key.doc_id",
        "doc_key",
        "n_words",
        *alias_columns(
            n_hit=zeroifnull("n_hit").cast("bigint"),
            spans=coalesce("spans", array()),
            item_ids=coalesce("item_ids", array()),
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_benchmark_overlap` finds no match."""
    return exclude_documents(
        docs, find_benchmark_overlap(docs, benchmark, window_words).filter("n_hit > 0")
    )


@dataclass(frozen=True)
class _Winnower:
    """Computes window fingerprints for each width, optionally prefiltered by `bitmap`."""

    widths: Sequence[int]
    gram_words: int
    bitmap: np.ndarray | None = None

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        """Return `n_words` and `marks` (each fingerprint with the passage its windows cover)."""
        data, offsets = get_utf8_buffers(texts)
        normalized = (
            np.insert(data, offsets, ord(" ")).tobytes().translate(_NORMALIZATION_TABLE)
            + b" " * 8
        )
        in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        row_ids = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
        word_hashes = _hash_words(normalized, starts, ends)
        fingerprints = [[] for _ in texts]
        for width in self.widths:
            for fingerprint, first, last in self._runs(word_hashes, row_ids, width):
                passage = normalized[starts[first] : ends[last + width - 1]]
                row_id = row_ids[first]
                fingerprints[row_id].append(
                    (fingerprint, width, first - word_offsets[row_id], passage)
                )
        return pa.StructArray.from_arrays(
            [
                np.diff(word_offsets),
                pa.array(fingerprints, pa.list_(_FINGERPRINT_STRUCT)),
            ],
            ["n_words", "marks"],
        )

    def _runs(
        self, words: np.ndarray, row_ids: np.ndarray, width: int
    ) -> Iterator[tuple]:
        """Return (fingerprint, first window, last window) for each run of equal fingerprints."""
        n_windows = max(len(words) - width + 1, 0)
        gram_words = min(self.gram_words, width)
        gram_hashes = np.zeros(len(words) + 1, np.uint64)
        for offset in range(gram_words):
            gram_hashes = combine_hashes(gram_hashes[:-1], words[offset:])
        min_hashes = reduce(
            np.minimum,
            (gram_hashes[i : i + n_windows] for i in range(width - gram_words + 1)),
        )
        keep_mask = row_ids[:n_windows] == row_ids[width - 1 :]
        if self.bitmap is not None:
            bit_indices = min_hashes.view(np.int64) & (8 * len(self.bitmap) - 1)
            keep_mask &= (
                self.bitmap[bit_indices >> 3] >> (bit_indices & 7) & 1
            ).astype(bool)
        windows = np.flatnonzero(keep_mask)
        gaps = windows - np.arange(len(windows))
        starts_run = (
            is_run_start(min_hashes[windows])
            | is_run_start(row_ids[windows])
            | is_run_start(gaps)
        )
        first_windows = windows[starts_run]
        last_windows = windows[np.roll(starts_run, -1)]
        return zip(
            min_hashes.view(np.int64)[first_windows].tolist(),
            first_windows.tolist(),
            last_windows.tolist(),
        )


def _hash_words(normalized: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word from its length and its first and last eight bytes."""
    uint64_view = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=1)
    lengths = ends - starts
    masks = _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    prefixes = uint64_view[starts] & masks
    suffixes = uint64_view[np.maximum(starts, ends - 8)] & masks
    return combine_hashes(combine_hashes(lengths.astype(np.uint64), prefixes), suffixes)


def _build_bitmap(fingerprints: DataFrame) -> np.ndarray:
    """Build a fingerprint bitmap. An undersized one adds false positives, never false negatives."""
    target_bytes = _BITMAP_BYTES_PER_FINGERPRINT << fingerprints.count().bit_length()
    bitmap = np.zeros(min(target_bytes, _MOST_BITMAP_BYTES) // 8, "<i8")
    bit_index = col("fingerprint").bitwiseAND(64 * len(bitmap) - 1)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    blocks = (
        fingerprints.groupBy(integer_divide(bit_index, 64))
        .agg(bit_or(bit_mask))
        .toArrow()
    )
    bitmap[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bitmap.view(np.uint8)


def _explode_windows(passages: DataFrame) -> DataFrame:
    """Explode each passage into one row per sliding `window`, with that window's `start`."""

    def build_windows(words: Column) -> Column:
        return transform(
            sequence(lit(0), size(words) - col("width")),
            lambda offset: array_join(F.slice(words, offset + 1, "width"), " "),
        )

    exploded = posexplode(bind_once(split("passage", " +"), build_windows)).alias(
        "skipped", "window"
    )
    other_cols = (name for name in passages.columns if name != "passage")
    return passages.select(*other_cols, exploded).withColumn(
        "start", col("start") + col("skipped")
    )


def _merge_spans_per_document(matches: DataFrame) -> DataFrame:
    """Merge each document's matching windows into maximal spans and collect their item ids."""
    grouped = matches.groupBy("doc_key").agg(
        collect_set(record(start="start", width="width")).alias("windows"),
        _sorted_union(collect_set("item_ids")).alias("item_ids"),
    )
    positions = transform("windows", lambda w: sequence(w.start, w.start + w.width - 1))
    first_positions = F.filter(
        "hit", lambda pos, i: ~get("hit", i - 1).eqNullSafe(pos - 1)
    )
    last_positions = F.filter(
        "hit", lambda pos, i: ~get("hit", i + 1).eqNullSafe(pos + 1)
    )
    spans = zip_with(
        first_positions,
        last_positions,
        lambda first, last: record(start=first, end=last + 1),
    )
    return grouped.withColumn("hit", _sorted_union(positions)).select(
        "doc_key", "item_ids", *alias_columns(n_hit=size("hit"), spans=spans)
    )


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(arrays)))
