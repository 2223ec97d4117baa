"""Tests for the deduplication ledger, which tracks the rows a stream has processed."""

from footfall.sources.schemas import LOG_POSITION_SCHEMA
from footfall.streaming.memory import DeduplicationLedger
from tests.support.rows import at, make_table_df, log_record, get_physical_plan, values


def make_sparse_records(spark, offsets):
    """Build increasingly sparse records covering far more hours than a lookup has time ranges."""
    rows = [
        log_record(offset, "text", logged_at=at(hours=offset**2)) for offset in offsets
    ]
    return make_table_df(spark, "topic_records", rows)


def test_detects_duplicates_across_full_history(spark, tmp_path):
    ledger = DeduplicationLedger(spark, str(tmp_path), LOG_POSITION_SCHEMA, "logged_at")
    ledger.record(make_sparse_records(spark, range(0, 100, 2)), 0)
    unseen_df = ledger.unseen(make_sparse_records(spark, [*range(100), 1]), 1)
    assert values(unseen_df, "offset_no") == [(offset,) for offset in range(1, 100, 2)]


def test_lookup_reads_only_batch_hours_and_pushes_down_time_filters(spark, tmp_path):
    ledger = DeduplicationLedger(spark, str(tmp_path), LOG_POSITION_SCHEMA, "logged_at")
    ledger.record(make_sparse_records(spark, [1, 2]), 0)
    assert "GreaterThanOrEqual(_time," in get_physical_plan(
        ledger.unseen(make_sparse_records(spark, [2]), 1)
    )
    assert len(ledger.unseen(make_sparse_records(spark, [2]), 1).inputFiles()) == 1
    assert ledger.unseen(make_sparse_records(spark, [3]), 1).inputFiles() == []


def test_ledger_is_append_only(spark, tmp_path):
    ledger = DeduplicationLedger(spark, str(tmp_path), LOG_POSITION_SCHEMA, "logged_at")
    for batch_id in range(9):
        ledger.record(make_sparse_records(spark, [batch_id]), batch_id)
    assert spark.read.parquet(str(tmp_path)).count() == 9
    assert values(
        ledger.unseen(make_sparse_records(spark, range(9)), 8), "offset_no"
    ) == [(8,)]
