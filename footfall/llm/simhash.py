"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and exact tiled comparison.

Distinct fingerprints are bucketed under several blocking masks, chosen so that every pair within
the Hamming radius shares a bucket (Manku, Jain and Das Sarma, WWW 2007). Buckets are hashed into
pools. Each pool is one tile, unless it is oversized, in which case it is sharded per popcount.

Tiles are compared by Hamming distance, skipping ranges that are in different buckets or whose
popcounts differ by more than the radius and so cannot match. Each comparison emits only a spanning
forest of its edges, so a cluster of near-duplicates never expands into all of its pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from footfall.arguments import ArgumentError, require_positive
from footfall.functions.columns import ColumnOrName, alias_columns
from footfall.llm.batches import map_texts
from footfall.llm.corpus import document_key, deduplicate_by_key, exclude_documents
from footfall.operators.components import connected_components
from footfall.operators.joins import (
    lookup_join,
    never_broadcast,
    salted_join,
    repartition_for_fanout,
)
from footfall.sources.storage import materialise

SEED = 42

_TILE_KEYS = ["pool", "ones", "shard"]

# Batch sizes for comparing pairs and counting shingle bits. Each batch takes about 1 MB.
_PAIR_BATCH_SIZE = 2**17
_SHINGLE_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class TilingConfig:
    """Target number of fingerprints per tile and per pool. Affects only speed and memory use."""

    tile_rows: int = 2**14
    pool_rows: int = 2**13

    def __post_init__(self):
        require_positive(tile_rows=self.tile_rows, pool_rows=self.pool_rows)


def simhash(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of `text` as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace and A-Z is lowercased. Repeated shingles count each time, a text shorter than
    `shingle_words` is a single shingle, and a null or blank text has fingerprint 0.
    """
    require_positive(shingle_words=shingle_words)

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_simhash(value, shingle_words) for value in encoded], pa.int64()
        )

    return map_texts(text, compute_fingerprints, "bigint")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Cluster the rows of `docs` by transitively linking fingerprints within Hamming `radius`.

    Returns `doc_id`, `doc_key`, `fingerprint`, and the key and id of the cluster's first document
    as `first_key` and `component_id`. Null and empty texts are clustered like any other text.
    Duplicate rows get identical results, documents without an id sort last, and other columns are
    not read.
    """
    hashed_docs = docs.select(
        *alias_columns(
            doc_key=document_key(), fingerprint=simhash("text", shingle_words)
        )
    )
    hashed_docs = materialise(hashed_docs)
    exact_groups = materialise(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc_key").alias("first_key"))
    )
    labels = connected_components(
        find_spanning_edges(exact_groups.select("fingerprint"), radius, tiling)
    )
    labeled_groups = materialise(
        exact_groups.join(
            never_broadcast(labels.withColumnRenamed("node", "fingerprint")),
            "fingerprint",
        )
    )
    representatives = labeled_groups.groupBy("component").agg(
        F.min("first_key").alias("first_linked")
    )
    merged = salted_join(
        labeled_groups, never_broadcast(representatives), ["component"], ["fingerprint"]
    )
    clusters = exact_groups.join(
        never_broadcast(merged.drop("first_key")), "fingerprint", "left"
    ).select("fingerprint", coalesce("first_linked", "first_key").alias("first_key"))
    return salted_join(
        hashed_docs, never_broadcast(clusters), ["fingerprint"], ["doc_key"]
    ).select(
        "doc_key.doc_id",
        "doc_key",
        "fingerprint",
        "first_key",
        col("first_key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Deduplicate `docs`, keeping one unchanged row for the first document of each cluster."""
    clusters = materialise(group_near_duplicates(docs, shingle_words, radius))
    representatives = exclude_documents(docs, clusters.filter("doc_key != first_key"))
    return deduplicate_by_key(
        representatives, document_key(), clusters.filter("doc_key = first_key")
    )


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return `source`-`target` edges that give the same components as all pairs within `radius`.

    The `fingerprint` values in `fingerprints` must be distinct.
    """
    if not 0 <= radius < 32:
        raise ArgumentError(f"radius must be from 0 to 31, not {radius}.")
    tiles = materialise(_build_tiles(fingerprints, radius, tiling))
    shards = tiles.groupBy("pool", "ones").agg(collect_list("shard").alias("shards"))
    target_popcount = explode(sequence("ones", col("ones") + radius))
    probes = tiles.select(
        "pool",
        *alias_columns(own=struct(*_TILE_KEYS), visitor="tile", ones=target_popcount),
    )
    candidates = (
        lookup_join(probes, materialise(shards), ["pool", "ones"], ["own"])
        .select("pool", "ones", "own", "visitor", explode("shards").alias("shard"))
        .filter(col("own") <= struct(*_TILE_KEYS))
    )
    tile_pairs = repartition_for_fanout(candidates, *_TILE_KEYS).join(
        never_broadcast(tiles), _TILE_KEYS
    )
    return tile_pairs.select("mask", "visitor", "tile").mapInArrow(
        partial(_compare_tiles, radius=radius), "source bigint, target bigint"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, n, None) for n in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()


def _choose_blocking_masks(
    num_fingerprints: int, radius: int, pool_rows: int
) -> list[int]:
    """Choose the cheapest set of bit masks such that any pair within `radius` matches under one.

    With the bits split into `radius + key_blocks` blocks, such a pair matches in at least
    `key_blocks` of them. With zero key blocks, the only mask is empty and all pairs are candidates.
    That takes quadratic time, so it is used only when the input fits in one pool, or when the
    radius is so large that single-block masks would save nothing.
    """

    def estimate_cost(key_blocks: int, min_rows: int = 0) -> float:
        masked_bits = 64 * key_blocks / max(radius + key_blocks, 1)
        return math.comb(radius + key_blocks, key_blocks) * max(
            min_rows, num_fingerprints / 2**masked_bits
        )

    min_key_blocks = (
        1 if num_fingerprints > pool_rows and estimate_cost(1) < estimate_cost(0) else 0
    )
    key_blocks = min(
        range(min_key_blocks, 4), key=partial(estimate_cost, min_rows=pool_rows)
    )
    blocks = [
        sum(1 << bit for bit in range(n, 64, radius + key_blocks))
        for n in range(radius + key_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, key_blocks)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _build_tiles(
    fingerprints: DataFrame, radius: int, tiling: TilingConfig
) -> DataFrame:
    """Collect fingerprints into one `tile` per `mask` and `pool`, splitting oversized pools.

    Oversized pools are split by popcount (`ones`) and `shard`. Both are 0 for a single-tile pool.
    """
    num_fingerprints = fingerprints.count()
    masks = lit(
        _choose_blocking_masks(num_fingerprints, radius, tiling.pool_rows)
    ).cast("array<bigint>")
    blocking_key = col("fingerprint").bitwiseAND(col("mask"))
    pool_index = pmod(
        xxhash64("mask", blocking_key), 1 + num_fingerprints // tiling.pool_rows
    )
    assignments = fingerprints.withColumn("mask", explode(masks)).withColumns(
        {"pool": xxhash64("mask", pool_index), "ones": bit_count("fingerprint")}
    )
    oversized_pools = materialise(
        assignments.groupBy("pool", "ones")
        .count()
        .withColumn("in_pool", F.sum("count").over(Window.partitionBy("pool")))
        .filter(col("in_pool") > tiling.tile_rows)
        .select("pool", "ones", ceil(col("count") / tiling.tile_rows).alias("shards"))
    )
    if oversized_pools.isEmpty():
        assignments = assignments.withColumn("shards", lit(None).cast("bigint"))
    else:
        assignments = lookup_join(
            assignments, oversized_pools, ["pool", "ones"], ["fingerprint"], "left"
        )
    popcount = when(col("shards").isNotNull(), col("ones")).otherwise(0)
    shard = zeroifnull(pmod(xxhash64("fingerprint"), "shards"))
    return assignments.groupBy(
        "mask", "pool", *alias_columns(ones=popcount, shard=shard)
    ).agg(collect_list("fingerprint").alias("tile"))


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        forests = [
            _build_spanning_forest(
                left_tile.values.to_numpy(),
                right_tile.values.to_numpy(),
                mask.as_py(),
                radius,
            )
            for mask, left_tile, right_tile in zip(
                batch["mask"], batch["visitor"], batch["tile"]
            )
        ]
        yield pa.record_batch(
            list(map(np.concatenate, zip(*forests))), ["source", "target"]
        )


def _build_spanning_forest(
    left_tile: np.ndarray, right_tile: np.ndarray, mask: int, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest (sources, targets) of the matching pairs in two tiles' buckets."""
    nodes = (
        left_tile
        if np.array_equal(left_tile, right_tile)
        else np.concatenate([left_tile, right_tile])
    )
    bits = nodes.view(np.uint64)
    roots = np.arange(len(nodes))
    # The bucket stride exceeds any popcount plus the radius, so search ranges stay in one bucket.
    sort_keys = 128 * np.unique(nodes & mask, return_inverse=True)[
        1
    ] + np.bitwise_count(bits)
    for left_idx, right_idx in _iter_comparison_blocks(
        sort_keys, len(left_tile), radius
    ):
        matches = np.flatnonzero(
            np.bitwise_count(bits[left_idx, None] ^ bits[right_idx]) <= radius
        )
        row, column = np.divmod(matches, len(right_idx))
        roots = _union_roots(roots, left_idx[row], right_idx[column])
    is_child = nodes != nodes[roots]
    return nodes[is_child], nodes[roots[is_child]]


def _iter_comparison_blocks(
    sort_keys: np.ndarray, split: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of left node indices, each with the right nodes whose sort keys are in range.

    Left nodes are those before `split`. If there are no right nodes, the left nodes are compared
    with each other.
    """
    left_idx = np.argsort(sort_keys[:split])
    is_self_join = split == len(sort_keys)
    right_idx = left_idx if is_self_join else split + np.argsort(sort_keys[split:])
    left_keys = sort_keys[left_idx]
    right_keys = sort_keys[right_idx]
    starts = (
        np.arange(split)
        if is_self_join
        else np.searchsorted(right_keys, left_keys - radius)
    )
    ends = np.searchsorted(right_keys, left_keys + radius, "right")
    step = max(
        1, _PAIR_BATCH_SIZE // ((ends - starts).max() + math.isqrt(_PAIR_BATCH_SIZE))
    )
    for start in range(0, split, step):
        block = slice(start, start + step)
        yield left_idx[block], right_idx[starts[start] : ends[block][-1]]


def _union_roots(
    roots: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Union the given node pairs and return each node's root (vectorised union-find)."""
    while (is_disjoint := roots[sources] != roots[targets]).any():
        sources = roots[sources[is_disjoint]]
        targets = roots[targets[is_disjoint]]
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
