"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, run
from tests.llm.support import split_normalized_words, split_on_whitespace
from tests.support.faults import Crash, inject_crash, losing_executors
from tests.support.rows import get_data_file_mtimes, read_rows, values


@pytest.fixture(scope="module")
def finished(spark, usual_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("pipeline")
    return output_dir, run(spark, usual_dir, str(output_dir))


def windows(text):
    words = split_normalized_words(text)
    return {tuple(words[start : start + 10]) for start in range(len(words) - 9)}


def test_each_stage_processes_previous_stage_output(finished, usual_dir):
    raw = read_rows(usual_dir, "documents")
    *filter_outputs, mixed = (
        pq.read_table(finished[0] / name).to_pylist() for name, _ in STAGES
    )
    for input_rows, output_rows in zip(
        [raw, *filter_outputs], [*filter_outputs, mixed]
    ):
        assert {row["doc_id"] for row in output_rows} <= {
            row["doc_id"] for row in input_rows
        }
        assert all(row["n_chars"] == len(row["text"]) for row in output_rows)
    assert all(list(rows[0]) == list(raw[0]) for rows in filter_outputs)

    quality_filtered, line_deduped, near_deduped, decontaminated = filter_outputs
    assert (
        0.7 * len(raw)
        < len(decontaminated)
        < len(near_deduped)
        <= len(line_deduped)
        < len(quality_filtered)
        < len(raw)
    )
    assert min(len(split_on_whitespace(row["text"])) for row in quality_filtered) >= 6
    line_counts = Counter(
        line for row in line_deduped for line in row["text"].split("\n") if line
    )
    assert set(line_counts.values()) == {1}
    benchmark_ngrams = set().union(
        *(windows(item["text"]) for item in read_rows(usual_dir, "benchmark"))
    )
    uncontaminated_ids = {
        row["doc_id"]
        for row in near_deduped
        if not windows(row["text"]) & benchmark_ngrams
    }
    assert {row["doc_id"] for row in decontaminated} == uncontaminated_ids
    assert {row["copy_no"] for row in mixed} == {1, 2, 3}


def test_pipeline_resumes_after_crash_and_tolerates_executor_loss(
    spark, finished, usual_dir, tmp_path
):
    with losing_executors(spark, first_pause=3):
        with inject_crash(corpus_pipeline, "drop_contaminated"), pytest.raises(Crash):
            run(spark, usual_dir, str(tmp_path))
        mtimes_before_resume = get_data_file_mtimes(tmp_path)
        mixed_df = run(spark, usual_dir, str(tmp_path))
    assert (
        mtimes_before_resume
        and mtimes_before_resume.items() <= get_data_file_mtimes(tmp_path).items()
    )
    assert values(mixed_df) == values(finished[1])
