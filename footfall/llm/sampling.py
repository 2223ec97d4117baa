"""Deterministic, size-bounded sampling for model fitting.

Rows are sampled by a hash of their content, so the sample is independent of partitioning and row
order, and duplicates count once. A hash threshold limits the shuffle to about twice the requested
number of rows, so a heavily skewed label does not overload a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from footfall.operators.joins import lookup_join
from footfall.operators.ranking import top_n_per_group
from footfall.sources.storage import materialise

_HASH_RANGE = 2**53

# Oversample by this many rows so that even a small sample almost always reaches its target size.
_OVERSAMPLE_ROWS = 50


def sample_rows(examples: DataFrame, sample_size: int) -> DataFrame:
    """Sample at most `sample_size` distinct rows."""
    hashed = _with_sampling_hash(examples)
    candidates = hashed.filter(
        col("draw") < hashed.agg(_sampling_fraction(sample_size)).first().chance
    )
    return materialise(
        candidates.distinct().orderBy("draw").limit(sample_size).drop("draw")
    )


def sample_per_label(examples: DataFrame, sample_size: int) -> DataFrame:
    """Take a stratified sample of at most `sample_size` distinct rows per `label`."""
    hashed = _with_sampling_hash(examples)
    fractions = materialise(
        hashed.groupBy("label").agg(_sampling_fraction(sample_size))
    )
    candidates = lookup_join(hashed, fractions, ["label"], ["draw"]).filter(
        "draw < chance"
    )
    sample = top_n_per_group(candidates.distinct(), ["label"], ["draw"], sample_size)
    return materialise(sample.select(*examples.columns))


def _with_sampling_hash(examples: DataFrame) -> DataFrame:
    return examples.withColumn(
        "draw", pmod(xxhash64(*examples.columns), _HASH_RANGE) / _HASH_RANGE
    )


def _sampling_fraction(sample_size: int) -> Column:
    oversampled_size = lit(2 * sample_size + _OVERSAMPLE_ROWS)
    return try_divide(oversampled_size, approx_count_distinct("draw")).alias("chance")
