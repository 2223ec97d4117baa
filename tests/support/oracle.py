"""Compare a job's result with the output of its reference SQL in DuckDB."""

import json
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

from footfall.catalog import get_reference_sql
from footfall.sources.schemas import TABLE_SCHEMAS


def run_sql(sql, data_dir):
    """Run a query against the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "**" / "*.parquet" if path.is_dir() else path
            columns = (
                ", ".join(TABLE_SCHEMAS[path.stem].names)
                if path.stem in TABLE_SCHEMAS
                else "*"
            )
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT {columns} FROM '{files}'"
            )
        result = connection.execute(sql)
        return [entry[0] for entry in result.description], result.fetchall()


def assert_matches_sql(job, df, data_dir):
    """Assert that `df` matches the output of the job's reference SQL on `data_dir`."""
    assert_same_rows(
        df.columns, df.collect(), *run_sql(get_reference_sql(job), data_dir)
    )


def assert_same_rows(columns, rows, expected_columns, expected_rows):
    """Assert that the columns match in order and the rows match in any order."""
    assert columns == expected_columns, f"{columns} != {expected_columns}"
    actual = _count_rows(columns, rows)
    expected = _count_rows(columns, expected_rows)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not (
        extra or missing
    ), f"{len(extra)} surplus rows such as {extra[:3]}, {len(missing)} missing: {missing[:3]}"


def _count_rows(columns, rows):
    return Counter(tuple(map(_normalize_value, columns, row)) for row in rows)


def _normalize_value(column, value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if column == "event_data" and value is not None:
        # Compare JSON payloads by value, ignoring whitespace and key order.
        try:
            parsed = json.loads(value, parse_int=Decimal, parse_float=Decimal)
        except ValueError:
            return value
        return json.dumps(
            parsed, sort_keys=True, default=lambda number: [str(number.normalize())]
        )
    return value
