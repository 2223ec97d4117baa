"""Tests for range joins between spans and numbered list entries."""

from pyspark.sql.functions import col

from footfall.operators import ranges
from tests.support.rows import table, values


def test_range_join_matches_entries_across_blocks_and_block_groups(monkeypatch, spark):
    monkeypatch.setattr(ranges, "_BLOCKS_PER_STRETCH", 3)
    bounds = [(1, 200), (11, 12), (12, 48), (5, 4), (190, 999), *[(1, 2)] * 300]
    rows = [(span_id, *span) for span_id, span in enumerate(bounds)]
    spans_df = table(spark, "span int, first_no bigint, last_no bigint", rows)
    entries_df = spark.range(1, 201).select(col("id").alias("list_no"))
    assert values(
        ranges.join_span_entries(spans_df, entries_df, [], block=4), "span", "list_no"
    ) == [
        (span_id, position)
        for span_id, first, last in rows
        for position in range(first, min(last, 200) + 1)
    ]
