"""Tests for top co-occurring items against brute-force pair counts."""

import random
from collections import Counter
from itertools import permutations

import pytest

from footfall.operators import cooccurrence
from footfall.operators.cooccurrence import top_cooccurring_items
from tests.support.costs import measured
from tests.support.rows import table, values


def brute_force_cooccurrence(baskets, top_n):
    pair_counts = Counter(pair for items in baskets for pair in permutations(items, 2))
    item_counts = Counter(item for items in baskets for item in items)
    rows = []
    for item, total in item_counts.items():
        top_items = sorted(
            ((pair_counts[item, other], other) for other in item_counts), reverse=True
        )[:top_n]
        rows += [
            (item, rank, other, n, total)
            for rank, (n, other) in enumerate(top_items, 1)
            if n
        ]
    return sorted(rows)


def make_basket_items_df(spark, baskets):
    rows = [
        (f"b{basket_id}", item)
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    return table(spark, "basket string, item string", rows + rows[:5])


@pytest.mark.parametrize("narrow", [0, 4, 1000])
def test_results_are_independent_of_basket_size_threshold(monkeypatch, spark, narrow):
    monkeypatch.setattr(cooccurrence, "KINDS_PER_BLOCK", 8)
    rng = random.Random(5)
    items = ["", "😀", "～", *(f"i{i}" for i in range(70))]
    basket_sizes = [73, 60, 45, 12, 12, 9, 6, 5] + [1, 2, 3, 4] * 15
    baskets = [rng.sample(items, size) for size in basket_sizes] + [
        ["alone"],
        ["x", "y"],
    ]
    result_df = top_cooccurring_items(make_basket_items_df(spark, baskets), 3, narrow)
    actual = values(result_df, "item", "rank", "partner", "shared", "baskets")
    assert actual == brute_force_cooccurrence(baskets, 3)


def test_very_large_baskets_avoid_pair_explosion(spark):
    items = [f"{i:05d}" for i in range(60_000)]
    result_df = top_cooccurring_items(
        make_basket_items_df(spark, [items, items[:50_000], items[:2]]), 2
    )
    actual = values(result_df, "item", "rank", "partner", "shared")
    assert len(actual) == 2 * len(items)
    assert actual[:2] == [("00000", 1, "00001", 3), ("00000", 2, "49999", 2)]
    assert actual[-2:] == [("59999", 1, "59998", 1), ("59999", 2, "59997", 1)]


def test_overlapping_large_baskets_do_not_shuffle_all_pairs(spark):
    rng = random.Random(6)
    items = [f"i{i}" for i in range(600)]
    baskets = [rng.sample(items, 300) for _ in range(20)]
    with measured(spark) as metrics:
        result_df = top_cooccurring_items(make_basket_items_df(spark, baskets), 10)
        actual = values(result_df, "item", "rank", "partner", "shared", "baskets")
    assert actual == brute_force_cooccurrence(baskets, 10)
    assert metrics.rows_shuffled < len(items) ** 2 / 3
