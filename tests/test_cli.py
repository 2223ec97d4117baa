"""Tests for the command-line interface."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.catalog import all_jobs
from footfall.cli import build_parser, main
from tests.support.rows import at, event, write_tables


@pytest.fixture(autouse=True)
def shared_session(monkeypatch, spark):
    monkeypatch.setattr("footfall.cli.build_session", lambda master: spark)


def test_every_job_has_help_text(capsys):
    jobs = all_jobs()
    parser = build_parser(jobs)
    assert all(name in parser.format_help() for name in jobs)
    for name in jobs:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_options_are_passed_to_job(tmp_path):
    rows = [
        event(event_type="A"),
        event(event_type="B"),
        event(event_type="C", time=at(days=1)),
    ]
    data_dir = write_tables(tmp_path, stored_events=rows)
    result_dir = str(tmp_path / "result")
    options = [
        "--size",
        "1",
        "--end",
        at().isoformat(),
        "--hot",
        "1",
        "--save",
        result_dir,
    ]
    assert main(["top_event_types", data_dir, *options]) == 0
    assert pq.read_table(result_dir).to_pylist() == [
        {"rank": 1, "event_type": "B", "event_count": 1, "level": "HOT"}
    ]


def test_default_flush_interval_is_per_stream():
    parser = build_parser(all_jobs())
    assert (
        parser.parse_args(["consume_to_event_table", "data", "--follow"]).flush_seconds
        == 10
    )
    assert (
        parser.parse_args(
            ["stream_hot_data_analysis", "data", "--follow"]
        ).flush_seconds
        == 300
    )


def test_invalid_schema_returns_nonzero_exit_code(tmp_path, capsys):
    pq.write_table(pa.table({"id": [1]}), tmp_path / "stored_events.parquet")
    assert main(["storage_validation_report", str(tmp_path)]) == 1
    assert "user_id should be string but is missing" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (
            ["maintain_live_boards", "--flush-seconds", "0"],
            "flush_seconds must be at least 1",
        ),
        (
            ["click_position_grid", "--cell-pixels", "0"],
            "cell_pixels must be at least 1",
        ),
        (["page_importance", "--damping", "1"], "damping must lie between 0 and 1"),
    ],
)
def test_error_message_names_invalid_option(awkward_dir, capsys, arguments, complaint):
    assert main([*arguments, awkward_dir]) == 1
    assert complaint in capsys.readouterr().err


def test_logs_output_directory(awkward_dir, caplog):
    assert main(["known_user_filter", awkward_dir]) == 0
    (message,) = caplog.messages
    assert Path(message.split()[-1].removeprefix("file:"), "known_users").is_dir()
