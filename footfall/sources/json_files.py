"""Read events that arrive as JSON files instead of through the collector API."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import col, lit, when, xxhash64
from pyspark.sql.streaming import DataStreamReader

from footfall.functions.clock import to_utc_ntz
from footfall.functions.columns import alias_columns


def read_json_requests(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read each JSON file as one `collect_requests` row.

    A file contains one wire-format event or an array of them. `received_at` is the file's
    modification time. `request_id` is a hash of its path, so rereading a file produces a
    duplicate of the same request.
    """
    is_array = col("value").rlike(r"\A\s*\[")
    return reader.text(path, wholetext=True).select(
        *alias_columns(
            request_id=xxhash64("_metadata.file_path"),
            received_at=to_utc_ntz("_metadata.file_modification_time"),
            endpoint=when(is_array, "/api/events/batch").otherwise("/api/events"),
            forwarded_for=lit(None).cast("string"),
            remote_addr=lit(""),
            body="value",
        )
    )
