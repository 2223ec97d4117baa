"""Builders for small test tables. All users, addresses and payloads in the tests are synthetic."""

import json
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.sources.event_table import with_event_date
from footfall.sources.schemas import TABLE_SCHEMAS

NOON = datetime(2025, 3, 10, 12)

_id_counter = count(1)


def at(**offset):
    """Return the timestamp at the given offset from `NOON`."""
    return NOON + timedelta(**offset)


def event(user_id="ann", event_type="PAGE_VIEW", time=NOON, payload=None, **columns):
    """Build a `stored_events` row with a unique id. `processed_time` defaults to the event time."""
    return {
        "id": next(_id_counter),
        "user_id": user_id,
        "event_type": event_type,
        "source": "web",
        "event_time": time,
        "event_data": None if payload is None else json.dumps(payload),
        "processed_time": time,
        **columns,
    }


def make_wire_event(**overrides):
    """Build a valid wire event as a dictionary and apply the given field overrides."""
    defaults = {
        "userId": "ann",
        "eventType": "PAGE_VIEW",
        "source": "web",
        "eventTime": NOON.isoformat(),
    }
    return defaults | overrides


def make_collect_request(request_id, body, endpoint=None, **columns):
    """Build a `collect_requests` row. A list body defaults to the batch endpoint."""
    return {
        "request_id": request_id,
        "received_at": at(seconds=1),
        "endpoint": endpoint
        or ("/collect/batch" if isinstance(body, list) else "/collect"),
        "remote_addr": "192.0.2.1",
        "body": _serialize_if_nested(body),
        **columns,
    }


def log_record(offset_no, value, **columns):
    """Build a `topic_records` row."""
    return {
        "topic": "other",
        "partition_no": 0,
        "offset_no": offset_no,
        "logged_at": at(seconds=2),
        "msg_value": _serialize_if_nested(value),
        **columns,
    }


def make_send_receipt(
    request_id, event_pos=0, latency_seconds=0, sent_at=NOON, **columns
):
    """Build a `send_receipts` row for an attempt that finished after `latency_seconds`."""
    return {
        "request_id": request_id,
        "event_pos": event_pos,
        "event_type": "PAGE_VIEW",
        "sent_at": sent_at,
        "finished_at": sent_at + timedelta(seconds=latency_seconds),
        **columns,
    }


def make_query_request(request_id, kind, requested_at=NOON, **columns):
    """Build a `query_requests` row."""
    return {
        "request_id": request_id,
        "requested_at": requested_at,
        "kind": kind,
        **columns,
    }


def make_table_df(spark, table_name, rows):
    """Create a DataFrame from `rows` using the named table's schema."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def table(spark, columns, rows):
    """Create a DataFrame from tuples using the DDL schema in `columns`."""
    schema = StructType.fromDDL(columns)
    named_rows = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(named_rows, to_arrow_schema(schema)), schema
    )


def read_rows(data_dir, table_name="stored_events"):
    """Read a table's rows as dictionaries."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def get_payload_field(row, field_name):
    """Return a stored row's payload field as text if it is a string or number, otherwise None."""
    try:
        value = json.loads(row["event_data"] or "", parse_int=str, parse_float=str)[
            field_name
        ]
    except (ValueError, TypeError, KeyError):
        return None
    return value if isinstance(value, str) else None


def make_events_df(spark, rows):
    """Create a DataFrame from `rows` with the schema that jobs read from the event table."""
    return with_event_date(make_table_df(spark, "stored_events", rows))


def write_tables(data_dir, **tables):
    """Append one Parquet file to each named table in `data_dir` and return the directory path."""
    for table_name, rows in tables.items():
        path = Path(data_dir, f"{table_name}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        # Write and then rename so that a running stream never reads a partial file.
        pq.write_table(_to_arrow_table(table_name, rows), path / "_incoming")
        (path / "_incoming").rename(path / f"part-{next(_id_counter)}.parquet")
    return str(data_dir)


def values(df, *columns):
    """Collect the given columns (all by default) as sorted tuples with nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_data_file_mtimes(directory):
    """Map each data file under `directory` to its modification time, for detecting writes."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def uncommit_last_batch(out_dir):
    """Delete each checkpoint's last commit to simulate a crash between processing and commit."""
    for commits_dir in Path(out_dir).rglob("_checkpoints/*/commits"):
        batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        for entry in [commits_dir / str(batch_id), *commits_dir.glob(f".{batch_id}.*")]:
            entry.unlink()


def _to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def _serialize_if_nested(value):
    return json.dumps(value) if isinstance(value, dict | list) else value
