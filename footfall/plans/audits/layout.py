"""Validate event tables against the schema that the jobs expect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, isnull, lit, when

from footfall.catalog import job
from footfall.functions.columns import record
from footfall.operators.reports import union_sections
from footfall.sources.event_table import TABLE_NAME, create_event_table, has_event_table
from footfall.sources.schemas import REQUIRED_COLUMNS, STORED_EVENTS_SCHEMA
from footfall.sources.storage import Folder
from footfall.sources.tables import get_table_dir_name, get_table_path

EXPECTED_TYPES = {
    field.name: field.dataType.simpleString() for field in STORED_EVENTS_SCHEMA
}


class SchemaValidationError(Exception):
    """Raised when the event table does not exist or has a missing or mistyped column."""


@job
def event_table_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and mistyped columns and not-null violations in both event tables."""
    reports = {
        name: compare_schema(spark.read.parquet(get_table_path(data_dir, name)))
        for name in ("stored_events", "legacy_events")
    }
    return union_sections("table_name", **reports)


def compare_schema(df: DataFrame) -> DataFrame:
    """Return one status row per expected or actual column, counting all nulls in a single scan."""
    actual_types = dict(df.dtypes)
    # Use positional aliases, because external column names may contain dots or backticks.
    aliases = {name: f"column_{index}" for index, name in enumerate(df.columns)}
    null_counts = {name: count_if(isnull(alias)) for name, alias in aliases.items()}
    column_stats = (
        record(
            column_name=lit(name),
            expected_type=lit(EXPECTED_TYPES.get(name)).cast("string"),
            actual_type=lit(actual_types.get(name)).cast("string"),
            null_count=null_counts.get(name, lit(None).cast("bigint")),
        )
        for name in EXPECTED_TYPES | actual_types
    )
    status = (
        when(isnull("actual_type"), "missing")
        .when(isnull("expected_type"), "extra")
        .when(col("actual_type") != col("expected_type"), "wrong_type")
        .when(
            col("column_name").isin(*REQUIRED_COLUMNS) & (col("null_count") > 0),
            "has_nulls",
        )
        .otherwise("ok")
    )
    summary = df.toDF(*aliases.values()).agg(
        count("*").alias("rows"), array(*column_stats).alias("findings")
    )
    return summary.select(inline("findings")).withColumn("status", status)


def require_event_table(
    spark: SparkSession, data_dir: str, create: bool = False
) -> None:
    """Raise `SchemaValidationError` unless the event table exists and has the expected columns.

    If `create` is true, a missing table is created empty. Only a Parquet footer is read.
    """
    if not has_event_table(spark, data_dir):
        if not create:
            raise SchemaValidationError(f"There is no event table in {data_dir}.")
        create_event_table(spark, data_dir)
    if not Folder(spark, data_dir).names_in(get_table_dir_name(TABLE_NAME)):
        return
    actual_types = dict(spark.read.parquet(get_table_path(data_dir, TABLE_NAME)).dtypes)
    mismatches = [
        f"{name} should be {expected} but is {actual_types.get(name, 'missing')}"
        for name, expected in EXPECTED_TYPES.items()
        if actual_types.get(name) != expected
    ]
    if mismatches:
        raise SchemaValidationError(
            f"The event table in {data_dir} is faulty: {'; '.join(mismatches)}."
        )
