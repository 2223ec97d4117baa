"""Tests for SimHash against a bitwise reference implementation and brute-force pairwise comparison."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64
from xxhash import xxh64_intdigest

from footfall.llm.jobs import near_duplicate_groups
from footfall.llm.simhash import (
    TilingConfig,
    _choose_blocking_masks,
    drop_near_duplicates,
    simhash,
    find_spanning_edges,
)
from tests.llm.support import (
    ascii_lower,
    collect_sorted,
    documents,
    random_sentence,
    split_on_whitespace,
)
from tests.support.costs import measured
from tests.support.rows import read_rows, table, values


def fingerprint_of(text):
    tokens = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(tokens[n : n + 4]) for n in range(max(len(tokens) - 3, 1)) if tokens
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_and_groups_match_reference(spark, usual_dir, tmp_path):
    edge_cases = [
        None,
        "",
        " \n",
        "one",
        "One\x0bTWO",
        "É é\xa0x",
        "a b c d e",
        "a a a a a a b",
    ]
    texts = edge_cases + [row["text"] for row in read_rows(usual_dir, "documents")]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = list(map(fingerprint_of, texts))
    doc_ids = range(len(texts))
    edges = [
        (a, b)
        for a in doc_ids
        for b in range(a)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    assert collect_sorted(near_duplicate_groups(spark, str(tmp_path))) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in components(doc_ids, edges).items()
    ]


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    hashes_match = simhash("text") == xxhash64("text")
    assert documents(spark, ["just four wörds here"]).filter(hashes_match).count() == 1


@pytest.mark.parametrize(
    ("radius", "tiling"),
    [
        (4, TilingConfig()),
        (4, TilingConfig(8)),
        (3, TilingConfig(5, 20)),
        (0, TilingConfig()),
    ],
)
def test_connected_components_match_brute_force_for_each_tiling(spark, radius, tiling):
    rng = random.Random(13)
    fingerprints = {0, -1, 15, -16}
    for _ in range(40):
        bits = rng.getrandbits(64)
        for _ in range(12):
            bits ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(bits - 2**63)
    edges = values(
        find_spanning_edges(
            table(spark, "fingerprint bigint", zip(fingerprints)), radius, tiling
        )
    )
    reference_edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(a, b) <= radius
    ]
    assert components(fingerprints, edges) == components(fingerprints, reference_edges)


def test_edge_count_is_linear_for_dense_near_duplicate_cluster(spark):
    cluster = [
        (1 << high_bit | 1 << low_bit,)
        for high_bit in range(60)
        for low_bit in range(high_bit)
    ]
    assert (
        find_spanning_edges(table(spark, "fingerprint bigint", cluster), 4).count()
        == len(cluster) - 1
    )


def test_default_blocking_finds_all_near_duplicate_pairs_at_scale(spark):
    rng, count = random.Random(17), 100_000
    assert len(_choose_blocking_masks(count, 4, TilingConfig().pool_rows)) > 1
    fingerprints = [rng.getrandbits(64) for _ in range(count)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), 1 + n % 5)) for n in range(5000)
    )
    pairs = [
        (bits - 2**63, (bits ^ mask) - 2**63)
        for bits, mask in zip(fingerprints, flip_masks)
    ]
    rows = [bits - 2**63 for bits in fingerprints] + [variant for _, variant in pairs]
    edges = values(
        find_spanning_edges(spark.createDataFrame(pa.table({"fingerprint": rows})), 4)
    )
    assert set(map(frozenset, edges)) == {
        frozenset(pair) for pair in pairs if hamming_distance(*pair) <= 4
    }


def test_intermediate_row_count_scales_at_most_linearly(spark):
    def measure_peak_rows(count):
        with measured(spark) as metrics:
            find_spanning_edges(
                spark.range(count).selectExpr("xxhash64(id) AS fingerprint"), 4
            ).count()
        return metrics.most_rows_made

    assert 100_000 <= measure_peak_rows(100_000) <= 5 * measure_peak_rows(20_000)


def test_skewed_buckets_preserve_connected_components(spark):
    rng = random.Random(19)
    fingerprints = {rng.getrandbits(64) - 2**63 for _ in range(1000)}
    fingerprints |= {
        bits ^ 15 << rng.randrange(60) for bits in sorted(fingerprints)[::4]
    }
    fingerprints |= {rng.getrandbits(64) & 0x6318C6318C6318C6 for _ in range(1500)}
    fingerprints_df = table(spark, "fingerprint bigint", zip(fingerprints))
    edges = values(find_spanning_edges(fingerprints_df, 4, TilingConfig(1200, 800)))
    reference_edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(a, b) <= 4
    ]
    assert components(fingerprints, edges) == components(fingerprints, reference_edges)


def test_blocking_is_used_only_when_it_reduces_comparisons():
    mask_counts = [
        len(_choose_blocking_masks(count, 4, 2**16))
        for count in (0, 10**5, 10**8, 3 * 10**10)
    ]
    assert mask_counts == [1, 5, 5, 15]


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = random_sentence(random.Random(14), 3000)
    rows = [
        (5, long_text),
        (2, long_text + " more"),
        (2, long_text + " more"),
        (None, long_text),
        (7, "x"),
        (8, None),
    ]
    docs_df = table(spark, "doc_id bigint, text string", [*rows, (9, "")])
    assert values(drop_near_duplicates(docs_df), "doc_id") == [(2,), (7,), (8,)]
