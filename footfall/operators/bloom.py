"""A distributed Bloom filter, stored as a table so that no single task has to build all of it.

Each key sets a few bits in one 64-bit word. The filter is built with a grouped `bit_or` and probed
with a join on the word index.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Gives a false positive rate of about 0.1%.
DEFAULT_BITS_PER_KEY = 24
_NUM_HASHES = 7

# Maximum number of 16-byte rows in a broadcast filter, regardless of input size.
BROADCAST_WORDS = 2**21
_NUM_BROADCAST_HASHES = 2


def build_filter(
    df: DataFrame, key: str, bits_per_key: int = DEFAULT_BITS_PER_KEY
) -> DataFrame:
    """Build a Bloom filter on `key`, as rows of `word_no`, `bits` and the filter's `word_count`."""
    num_keys = df.agg(approx_count_distinct(key)).first()[0]
    word_count = max(1, math.ceil(num_keys * bits_per_key / 64))
    words = _words(df, _word_index([key], word_count), _bits([key], _NUM_HASHES))
    return words.withColumn("word_count", lit(word_count).cast("bigint"))


def probe_filter(df: DataFrame, key: str, words: DataFrame, name: str) -> DataFrame:
    """Add boolean column `name`, false if the row's key is definitely not in the filter `words`."""
    first_row = words.select("word_count").first()
    probes = df.withColumn(
        "word_no", _word_index([key], first_row[0] if first_row else 1)
    )
    might_contain = _all_bits_set(_bits([key], _NUM_HASHES))
    return probes.join(words, "word_no", "left").select(
        *df.columns, might_contain.alias(name)
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop most rows whose keys are not in `keys_df`, without shuffling `df`.

    This is only an optimisation ahead of an exact match. There are no false negatives. The filter
    has a fixed maximum size: it rejects 98% of non-matching rows with 10 million keys and 40% with
    100 million. Beyond that, it saturates and all rows pass.
    """
    word_index = _word_index(keys_df.columns, BROADCAST_WORDS)
    bitmask = _bits(keys_df.columns, _NUM_BROADCAST_HASHES)
    # Align the key types, because equal numbers of different types hash differently.
    keys = keys_df.select(
        *(col(name).cast(df.schema[name].dataType) for name in keys_df.columns)
    )
    words = broadcast(_words(keys, word_index, bitmask))
    return df.join(
        words, (word_index == col("word_no")) & _all_bits_set(bitmask), "left_semi"
    )


def _words(df: DataFrame, word_index: Column, bitmask: Column) -> DataFrame:
    return df.groupBy(word_index.alias("word_no")).agg(bit_or(bitmask).alias("bits"))


def _all_bits_set(bitmask: Column) -> Column:
    return col("bits").bitwiseAND(bitmask).eqNullSafe(bitmask)


def _word_index(keys: Sequence[str], word_count: int) -> Column:
    return pmod(xxhash64(*keys), lit(word_count))


def _bits(keys: Sequence[str], count: int) -> Column:
    # Each bit position uses only six bits of the hash, so one hash is enough for all of them.
    key_hash = xxhash64(lit("bits"), *keys)
    one = lit(1).cast("bigint")
    bits = (
        call_function(
            "shiftleft", one, shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        )
        for n in range(count)
    )
    return reduce(Column.bitwiseOR, bits)
