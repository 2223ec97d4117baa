"""Read input tables and write plain Parquet tables.

A data directory stores each table as `NAME.parquet`, either a single file or a directory of files.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from footfall.functions.clock import is_in_date_range
from footfall.functions.columns import MICROSECOND_JSON_OPTIONS, ColumnOrName
from footfall.session import get_shuffle_partitions
from footfall.sources.schemas import TABLE_SCHEMAS
from footfall.sources.storage import Folder

# Write options for streaming lookup tables: filters on a sorted column can skip whole pages.
SMALL_PAGES = {"parquet.page.row.count.limit": "1000"}


def get_table_dir_name(table_name: str) -> str:
    """Return a table's file or directory name within a data directory."""
    return f"{table_name}.parquet"


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir.rstrip('/')}/{get_table_dir_name(table_name)}"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, to avoid opening files for schema inference."""
    schema = TABLE_SCHEMAS[table_name]
    return (
        spark.read.schema(schema)
        .parquet(get_table_path(data_dir, table_name))
        .select(*schema.names)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that Catalyst can optimise out of joins and unions."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).filter(lit(False))


def write_table(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite a table with `df`, sorting each file by `sort_by`, and read it back."""
    (df.sortWithinPartitions(*sort_by) if sort_by else df).write.mode(
        "overwrite"
    ).parquet(path)
    return _read_back(df, path)


def write_partitioned(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Overwrite an entire table with `df`, partitioned by `partition_by`, and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(partition_by).parquet(path)
    return _read_back(df, path)


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a small report with `df` as JSON Lines, and read it back."""
    df.hint("rebalance").write.mode("overwrite").options(
        **MICROSECOND_JSON_OPTIONS
    ).json(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**MICROSECOND_JSON_OPTIONS)
        .json(path)
    )


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only the table partitions present in `df` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_by).parquet(path)


def replace_dates(
    df: DataFrame,
    path: str,
    date_column: str,
    start_date: date | None,
    end_date: date | None,
) -> DataFrame:
    """Overwrite the partitions from `start_date` through `end_date`, and return the whole table.

    Partitions outside the range are untouched; those in range with no rows in `df` are emptied.
    Writes one file per date, so this is meant for rollups with a bounded number of rows per date.
    """
    table_dir = Folder(df.sparkSession, path)
    df = df.filter(is_in_date_range(date_column, start_date, end_date))
    existing_dates = {
        date.fromisoformat(name.partition("=")[2]) for name in table_dir.names_in("")
    }
    dates_in_range = {
        day
        for day in existing_dates
        if (start_date or date.min) <= day <= (end_date or date.max)
    }
    if dates_in_range:
        for day in dates_in_range - set(collect_distinct_dates(df, date_column)):
            write_table(
                df.drop(date_column).limit(0), table_dir / f"{date_column}={day}"
            )
    repartitioned_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), date_column
    )
    replace_partitions(repartitioned_df, path, date_column)
    return _read_back(df, path)


def collect_distinct_dates(df: DataFrame, date_column: ColumnOrName) -> list[date]:
    """Collect the sorted distinct dates. The result is bounded by date range, not row count."""
    return sorted(row[0] for row in df.select(date_column).distinct().collect())


def prepare_partitioned_write(
    df: DataFrame, partition_by: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance and sort for a partitioned write: one task per small partition, more if large."""
    return df.hint("rebalance", partition_by).sortWithinPartitions(
        partition_by, *sort_by
    )


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
