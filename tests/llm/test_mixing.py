"""Test source mixing: target sizes, sampling rates and rounding."""

import math
import random
from itertools import groupby

import pytest

from footfall.arguments import ArgumentError
from footfall.llm.jobs import source_mixture
from footfall.llm.mixing import TOLERANCE, mix_sources, plan_mixture
from footfall.operators import joins
from tests.llm.support import split_on_whitespace
from tests.support.rows import read_rows, table, values


def corpus(spark, sizes):
    """Create a documents DataFrame from a mapping of source to per-document word counts."""
    rows = [
        ("w " * size, source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return table(spark, "doc_id bigint, text string, source string", rows_with_ids)


def group_by_source(plan_df):
    rows = sorted(
        plan_df.collect(), key=lambda row: (row.source is None, row.source or "")
    )
    return {
        source: list(group) for source, group in groupby(rows, lambda row: row.source)
    }


def test_assigns_weights_in_code_point_order_and_redistributes_excess(spark):
    sizes = {"B": [900], "a": [10], "é": [60], "￿": [0], "🙂": [130], None: [100, 0]}
    plan = group_by_source(plan_mixture(corpus(spark, sizes), (1, 2, 3)))
    targets = {source: rows[0].target for source, rows in plan.items()}
    assert targets == {"B": 300, "a": 30, "é": 180, "￿": 0, "🙂": 390, None: 300}
    assert sorted(row.copies for row in plan[None]) == [0, 3]


@pytest.mark.parametrize("tilt", [0, 1])
def test_sampling_rates_are_exponentially_tilted_and_meet_targets(
    monkeypatch, spark, tilt
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10_000 * tilt)
    rng = random.Random(15)
    doc_counts = {"hot": 700, "even": 200, "scarce": 100, "unwanted": 9}
    sizes = {
        source: [1 + int(rng.lognormvariate(3, 1.2)) for _ in range(count)]
        for source, count in doc_counts.items()
    }
    sizes["hot"] += [20] * 500
    plan_df = plan_mixture(
        corpus(spark, sizes), {"hot": 5, "even": 3, "scarce": 2}, length_tilt=tilt
    )
    for source, rows in group_by_source(plan_df).items():
        target = rows[0].target
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=TOLERANCE
        )
        multipliers = [
            math.log(row.rate) / row.size**tilt for row in rows if 0 < row.rate < 3
        ]
        assert multipliers == pytest.approx(multipliers[:1] * len(multipliers))
        assert all(
            row.copies in (math.floor(row.rate), math.ceil(row.rate)) for row in rows
        )
        assert sum(row.copies * row.size for row in rows) == pytest.approx(
            target, rel=0.005
        )
        assert (target == 0) == (source == "unwanted")


def test_mixture_has_one_row_per_copy_and_is_independent_of_partitioning(spark):
    docs = corpus(spark, {"big": [10] * 30, "small": [10] * 10})
    mixed_df = mix_sources(docs, [1])
    assert values(mixed_df.groupBy("source", "copy_no").count()) == [
        ("big", 1, 20),
        ("small", 1, 10),
        ("small", 2, 10),
    ]
    assert values(mix_sources(docs.repartition(5), [1])) == values(mixed_df)


@pytest.mark.parametrize("weights", [[], [-1], {"a": math.nan}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ArgumentError):
        plan_mixture(corpus(spark, {}), weights)


def test_sampled_source_sizes_are_within_tolerance_of_targets(spark, usual_dir):
    rows = read_rows(usual_dir, "documents")
    sizes = {row["doc_id"]: len(split_on_whitespace(row["text"])) for row in rows}
    plan = group_by_source(source_mixture(spark, usual_dir))
    assert {row.doc_id: row.size for group in plan.values() for row in group} == sizes
    assert sum(group[0].target for group in plan.values()) == pytest.approx(
        sum(sizes.values())
    )
    for group in plan.values():
        assert group[0].source_size == sum(row.size for row in group)
        assert sum(row.taken for row in group) == pytest.approx(
            group[0].target, rel=0.02
        )
        assert all(row.taken <= 3 * row.size for row in group)
