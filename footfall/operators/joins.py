"""Skew-tolerant joins that stay parallel when one key holds a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from footfall.session import get_shuffle_partitions

# A join side is broadcast only if its measured size is within both limits.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 * 2**20

_SAMPLES_PER_TASK = 100


class HotKeys:
    """The skewed join keys of `rows`: those with more rows than an average shuffle partition.

    Hot keys are detected by sampling, and there are fewer of them than shuffle partitions.
    Missing one affects performance but not correctness.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        sample_size = _SAMPLES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
        sample = rows.select(*keys).sample(
            min(1.0, sample_size / max(rows.count(), 1)), seed=0
        )
        counts = sample.groupBy(xxhash64(*keys)).count()
        hot_key_counts = counts.filter(col("count") > _SAMPLES_PER_TASK).collect()
        self._ways = {
            key_hash: math.ceil(4 * count / _SAMPLES_PER_TASK)
            for key_hash, count in hot_key_counts
        }

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        salt_cols: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join `rows` to `lookup` on the keys, as an inner, left, semi or anti join.

        The rows of a hot key are salted by the hash of `salt_cols`, and its few lookup rows
        are replicated for each salt value.
        """
        if not self._ways:
            return rows.join(lookup, self._keys, how)
        num_salts = self._ways_to_split()
        salted = rows.withColumn("_salt", pmod(F.hash(*salt_cols), num_salts))
        replicated = lookup.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*self._keys, "_salt"], how).drop("_salt")

    def _ways_to_split(self) -> Column:
        key_hash = xxhash64(*self._keys)
        hot_hashes = lit(list(self._ways)).cast("array<bigint>")
        salt_counts = map_from_arrays(hot_hashes, lit(list(self._ways.values())))
        return when(key_hash.isin(*self._ways), salt_counts[key_hash]).otherwise(1)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a `lookup` with few rows per key, salting any hot keys.

    Adaptive query execution splits a skewed join only between two plain shuffles, not when the
    lookup is an aggregate on the join key, which is the usual case here.
    """
    return HotKeys(rows, keys).join(rows, lookup, salt_cols, how)


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure whether `rows` is within the broadcast row and byte limits."""
    row_sizes = rows.select(octet_length(to_json(struct("*"))).alias("size"))
    row_count, total_bytes = row_sizes.agg(F.count("*"), F.sum("size")).first()
    return row_count <= BROADCAST_ROWS and (total_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if `df` fits, else a shuffle join. Assumes unskewed join keys."""
    return broadcast(df) if fits_broadcast(df) else never_broadcast(df)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a `lookup` that is probably small: broadcast if it fits, else use a salted join."""
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, never_broadcast(lookup), keys, salt_cols, how)


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for a join side that may be far larger than Spark estimates.

    Spark estimates size from the compressed files and ignores the rows that `explode` adds.
    """
    return rows.hint("merge")


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all shuffle partitions before a step multiplies its rows.

    Adaptive query execution sizes partitions by their input and would coalesce them into one.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def union_by_name(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    return first
