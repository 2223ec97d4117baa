"""Job-level tests for query plans, SQL parity and the CLI."""

import ast
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import footfall
from footfall.cli import main
from footfall.llm.jobs import JOBS, benchmark_contamination
from tests.support.costs import measured
from tests.support.oracle import assert_matches_sql

JOBS_WITHOUT_PYTHON_UDFS = {
    "document_licenses",
    "document_quality",
    "deduplicated_lines",
}


@pytest.mark.parametrize("uses_python", [False, True])
def test_plans_have_no_cross_joins_or_unexpected_python_udfs(
    spark, data_root, uses_python
):
    names = (
        JOBS.keys() - JOBS_WITHOUT_PYTHON_UDFS - {"capture_verdicts"}
        if uses_python
        else JOBS_WITHOUT_PYTHON_UDFS
    )
    with measured(spark) as metrics, ThreadPoolExecutor(len(names)) as pool:
        list(
            pool.map(
                lambda name: JOBS[name](spark, str(data_root / "sf0.001")).collect(),
                names,
            )
        )
    assert not any(join in metrics.plans for join in ("Cartesian", "NestedLoop"))
    assert (
        any(node in metrics.plans for node in ("EvalPython", "InPandas", "InArrow"))
        == uses_python
    )


def test_contamination_report_matches_reference_sql(spark, usual_dir):
    result_df = benchmark_contamination(spark, usual_dir)
    assert not result_df.where("contaminated").isEmpty()
    assert_matches_sql(benchmark_contamination, result_df, usual_dir)


def test_cli_passes_options_to_job(monkeypatch, spark, usual_dir, out):
    monkeypatch.setattr("footfall.cli.build_session", lambda master: spark)
    assert (
        main(
            ["document_quality", usual_dir, "--min-words", "99999", "--save", out], JOBS
        )
        == 0
    )
    assert set(pq.read_table(out)["kept"].to_pylist()) == {False}


def test_core_library_does_not_import_llm_package():
    package_dir = Path(footfall.__file__).parent
    for path in set(package_dir.rglob("*.py")) - set(package_dir.glob("llm/*.py")):
        nodes = ast.walk(ast.parse(path.read_text("utf-8")))
        imports = [
            node for node in nodes if isinstance(node, ast.Import | ast.ImportFrom)
        ]
        assert not any("llm" in ast.unparse(node) for node in imports), path
