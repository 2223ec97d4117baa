"""Helpers for vectorized text processing, chunked to bound memory usage."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from footfall.functions.columns import ColumnOrName
from footfall.llm.words import null_to_empty

CHUNK_BYTES = 2**20


def map_texts(
    text: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of a text column in an Arrow UDF, passing nulls as empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    return arrow_udf(apply_in_chunks, return_type)(make_valid_utf8(null_to_empty(text)))


def iter_chunks(
    texts: pa.Array, max_bytes: int, max_rows: int | None = None
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole strings. A string over `max_bytes` gets its own chunk."""
    _, offsets = get_utf8_buffers(texts)
    start = 0
    while start < len(texts):
        rows_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
            - 1
            - start
        )
        num_rows = max(1, min(rows_within_limit, max_rows or rows_within_limit))
        yield texts.slice(start, num_rows)
        start += num_rows


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets (each string's start, then the end)."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix `values` into the 64-bit `hashes` element-wise and return the new hashes."""
    # The multiplier is 2**64 divided by the golden ratio.
    mixed = (hashes + values) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed
