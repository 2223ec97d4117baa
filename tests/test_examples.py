"""Test jobs against hand-computed examples that cover boundary conditions and ties."""

from collections import Counter

import pytest

from footfall.catalog import all_jobs
from tests.examples import audits, behaviour, lookups, statistics
from tests.support.rows import values, write_tables

JOBS = all_jobs()
EXAMPLES = audits.EXAMPLES | behaviour.EXAMPLES | lookups.EXAMPLES | statistics.EXAMPLES


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(request, side_by_side, spark, tmp_path, name):
    def check(name):
        tables, expected, columns = EXAMPLES[name]
        result_df = JOBS[name](spark, write_tables(tmp_path / name, **tables))
        assert Counter(values(result_df, *columns.split())) == Counter(expected)

    side_by_side(request, check)
