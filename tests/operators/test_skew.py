"""Tests that skew-aware operators match their standard Spark equivalents and distribute hot keys."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lag,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from footfall.operators import bloom, joins, ordering
from footfall.operators.ordering import SlicedWindow
from footfall.operators.ranking import top_n, top_n_per_group
from tests.support.rows import at, get_physical_plan, table, values

ROWS = 900


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    keys = ["hot"] * 12 + [None, "", "😀", "～", *"abcdefgh"]
    timestamps = [at()] * 8 + [None, *(at(microseconds=n) for n in range(-5, 6))]
    records = [
        (rng.choice(keys), rng.choice(timestamps), row_id, rng.choice([None, -3, 1, 8]))
        for row_id in range(ROWS)
    ]
    return table(
        spark, "key string, time timestamp_ntz, id bigint, amount bigint", records
    )


def max_partition_size(df):
    return max(
        Counter(
            row[0] for row in df.select(spark_partition_id(), "*").collect()
        ).values()
    )


@pytest.mark.parametrize("rows_per_slice", [ordering.ROWS_PER_SLICE, 20])
@pytest.mark.parametrize(
    ("keys", "descending"), [(["key"], False), (["key"], True), ([], True)]
)
def test_sliced_window_matches_standard_window(
    monkeypatch, rows, keys, descending, rows_per_slice
):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", rows_per_slice)
    sliced_window = SlicedWindow(rows, keys, ["time", "id"], descending)
    standard_window = Window.partitionBy(*keys).orderBy(
        *map(desc if descending else asc, ["time", "id"])
    )
    running_df = sliced_window.running(
        sums={"n": lit(1), "total": "amount"}, maxima={"peak": "id"}
    )
    expected_cols = [
        row_number().over(standard_window),
        zeroifnull(F.sum("amount").over(standard_window)),
        F.max("id").over(standard_window),
    ]
    assert values(running_df) == values(
        rows.select("*", *expected_cols).toDF(*running_df.columns)
    )
    lagged_df = sliced_window.preceding("amount", "one", "two", "three")
    expected_cols = [
        lag("amount", offset).over(standard_window) for offset in (1, 2, 3)
    ]
    assert values(lagged_df) == values(
        rows.select("*", *expected_cols).toDF(*lagged_df.columns)
    )


def test_lag_values_propagate_across_single_row_slices(spark):
    df = table(spark, "id bigint", [(row_id,) for row_id in range(6)])
    lagged_df = SlicedWindow(df, [], ["id"]).preceding("id", "one", "two", "three")
    assert values(lagged_df)[2:] == [
        (2, 1, 0, None),
        (3, 2, 1, 0),
        (4, 3, 2, 1),
        (5, 4, 3, 2),
    ]


def test_sliced_window_distributes_skewed_keys_and_timestamps(rows):
    assert (
        max_partition_size(SlicedWindow(rows, ["key"], ["time", "id"]).numbered("n"))
        < ROWS / 5
    )


def test_small_groups_skip_slicing_and_summary_join(spark):
    df = spark.range(20_000).withColumn("key", col("id") % 5000)
    numbered_df = SlicedWindow(df, ["key"], ["id"]).numbered("n")
    assert "Join" not in get_physical_plan(numbered_df)
    assert values(numbered_df, "id", "n") == [
        (id_, id_ // 5000 + 1) for id_ in range(20_000)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, rows, how):
    lookup_df = table(
        spark, "key string, tag int", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )
    salted_df = joins.salted_join(rows, lookup_df, ["key"], ["id"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert values(salted_df) == values(rows.join(lookup_df, "key", how))


@pytest.mark.parametrize("limit", ["BROADCAST_ROWS", "BROADCAST_BYTES"])
def test_lookup_join_uses_salting_above_broadcast_threshold(
    monkeypatch, spark, rows, limit
):
    lookup_df = table(spark, "key string", [("hot",), ("a",)])
    assert "_salt" not in get_physical_plan(
        joins.lookup_join(rows, lookup_df, ["key"], ["id"])
    )
    monkeypatch.setattr(joins, limit, 1)
    assert "_salt" in get_physical_plan(
        joins.lookup_join(rows, lookup_df, ["key"], ["id"])
    )


@pytest.mark.parametrize(
    ("words", "most_kept"), [(bloom.BROADCAST_WORDS, 1000), (200, 2000), (1, 20_000)]
)
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    monkeypatch, spark, words, most_kept
):
    monkeypatch.setattr(bloom, "BROADCAST_WORDS", words)
    df = spark.range(20_000).withColumn("key", nullif("id", lit(0)))
    keys_df = df.filter("id < 1000").select(col("key").cast("int"))
    retained_ids = {id_ for (id_,) in values(bloom.bloom_prefilter(df, keys_df), "id")}
    assert retained_ids >= set(range(1000))
    assert len(retained_ids) <= most_kept


def test_top_n_applies_limit_before_shuffle(spark):
    df = spark.range(5000).withColumn("key", col("id") % 2)
    assert ", Partial" in get_physical_plan(top_n_per_group(df, ["key"], ["id"], 1000))
    assert "TakeOrderedAndProject" in get_physical_plan(top_n(df, ["id"], 5))


def test_top_n_rejects_zero_limit(rows):
    with pytest.raises(ValueError, match="at least 1"):
        top_n(rows, ["id"], 0)
